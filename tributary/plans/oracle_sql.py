"""Index of the DuckDB statements by query name.

Each statement runs over views named after the tables and states the exact
result of the job of the same name. Jobs whose result is approximate, model-
dependent or an intended failure on dirty data have no statement.
"""

from __future__ import annotations

from tributary.plans import (
    flights_sql, markets_sql, matrices_sql, pageviews_sql, ratings_sql, registrations_sql, weblog_sql, words_sql,
)


def all_queries() -> dict[str, str]:
    return {
        "matrix_product": matrices_sql.MATRIX_PRODUCT,
        "matrix_transpose": matrices_sql.MATRIX_TRANSPOSE,
        "matrix_vector_product": matrices_sql.MATRIX_VECTOR_PRODUCT,
        "movie_pair_sum": ratings_sql.MOVIE_PAIR_SUM,
        "store_visit_events": weblog_sql.STORE_VISIT_EVENTS,
        "app_category_dimension": weblog_sql.APP_CATEGORY_DIMENSION,
        "dedup_access_log": weblog_sql.DEDUP_ACCESS_LOG,
        "category_counts_by_country": weblog_sql.CATEGORY_COUNTS_BY_COUNTRY,
        "streaming_page_view_counts": pageviews_sql.PAGE_VIEW_COUNTS,
        "page_id_binary_codes": pageviews_sql.PAGE_ID_BINARY_CODES,
        "ratings_clean": ratings_sql.RATINGS_CLEAN,
        "bad_user_ids": ratings_sql.BAD_USER_IDS,
        "movie_rating_summary": ratings_sql.MOVIE_RATING_SUMMARY,
        "markets_per_region": markets_sql.MARKETS_PER_REGION,
        "top_markets_per_region": markets_sql.TOP_MARKETS_PER_REGION,
        "market_rows_by_region_market": markets_sql.MARKET_ROWS_BY_REGION_MARKET,
        "market_amount_totals": markets_sql.MARKET_AMOUNT_TOTALS,
        "page_view_counts": pageviews_sql.PAGE_VIEW_COUNTS,
        "page_unique_users": pageviews_sql.PAGE_UNIQUE_USERS,
        "user_distinct_pages": pageviews_sql.USER_DISTINCT_PAGES,
        "daily_page_views": pageviews_sql.DAILY_PAGE_VIEWS,
        "flatten_page_views": pageviews_sql.FLATTEN_PAGE_VIEWS,
        "gpa_by_registration_catalog": registrations_sql.GPA_BY_REGISTRATION,
        "parse_students": registrations_sql.PARSE_STUDENTS,
        "parse_voters": registrations_sql.PARSE_VOTERS,
        "malformed_tsv_lines": registrations_sql.MALFORMED_TSV_LINES,
        "word_count": words_sql.WORD_COUNT,
        "streaming_word_count": words_sql.WORD_COUNT,
        "top_app_categories": weblog_sql.TOP_APP_CATEGORIES,
        "parse_access_log": weblog_sql.PARSE_ACCESS_LOG,
        "parse_app_metadata": weblog_sql.PARSE_APP_METADATA,
        "ip_country_lookup": weblog_sql.IP_COUNTRY_LOOKUP,
        "store_visit_lines": weblog_sql.STORE_VISIT_LINES,
        "unparsed_store_lines": weblog_sql.UNPARSED_STORE_LINES,
        "visits_by_country": weblog_sql.VISITS_BY_COUNTRY,
        "top_apps_per_category": weblog_sql.TOP_APPS_PER_CATEGORY,
        "store_visits_per_day": weblog_sql.STORE_VISITS_PER_DAY,
        "metadata_duplicate_apps": weblog_sql.METADATA_DUPLICATE_APPS,
        "app_visits_with_metadata": weblog_sql.APP_VISITS_WITH_METADATA,
        "apps_without_metadata": weblog_sql.APPS_WITHOUT_METADATA,
        "metadata_apps_visited": weblog_sql.METADATA_APPS_VISITED,
        "app_id_reconciliation": weblog_sql.APP_ID_RECONCILIATION,
        "top_visited_apps": weblog_sql.TOP_VISITED_APPS,
        "top_client_ips": weblog_sql.TOP_CLIENT_IPS,
        "streaming_top_categories": weblog_sql.TOP_APP_CATEGORIES,
        "stream_parse_access_log": weblog_sql.PARSE_ACCESS_LOG,
        "recode_country_names": weblog_sql.RECODE_COUNTRY_NAMES,
        "traffic_report": weblog_sql.TRAFFIC_REPORT,
        "viewer_retention": pageviews_sql.VIEWER_RETENTION,
        "similar_movies": ratings_sql.SIMILAR_MOVIES,
        "visitor_sessions": weblog_sql.VISITOR_SESSIONS,
        "streaming_client_bursts": weblog_sql.CLIENT_BURSTS,
        "category_visits_by_day": weblog_sql.CATEGORY_VISITS_BY_DAY,
        "hourly_store_visits": weblog_sql.HOURLY_STORE_VISITS,
        "category_share_by_country": weblog_sql.CATEGORY_SHARE_BY_COUNTRY,
        "market_amount_totals_by_market": markets_sql.MARKET_AMOUNT_TOTALS_BY_MARKET,
        "client_ip_concentration": weblog_sql.CLIENT_IP_CONCENTRATION,
    }
