"""App-store visit analysis from raw access-log lines, crawler metadata and IP ranges.

An access-log line of an ad-redirect service looks like

    IP - - [dd/Mon/yyyy:HH:MM:SS +zzzz] "GET /r?src=..&url=URL&sig=.. HTTP/1.1" ...

A line *qualifies* as an app-store visit when it contains `&url=` followed by
`http:`, `https:`, `http%3A` or `https%3A` (case-sensitive) and then the store
path. It *parses* when it has a space, later a bracketed time, later `&url=`
followed somewhere by `&` or `%26`: the ip is the text before the first space
and the url runs from that `&url=` to the next `&` or `%26`. The app id
(`address`) is everything after the first `id=` or `id%3D` in the url, with no
decoding. Crawler metadata lines are tab-separated with the page url in field 0
and the category code in field 5.

Countries come from a table of non-overlapping inclusive IPv4 ranges through a
bucketed range join (see `tributary.operators.joins.range_lookup`).

Category reports count distinct (ip, app) visits joined to metadata rows. They
are computed from per-app aggregates on both sides (visits per app times
metadata lines per (app, category)), which gives exactly the number of joined
rows while never joining raw visits: hot apps cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.maps import recode_by_map
from tributary.functions.net import ipv4_to_long
from tributary.functions.text import field_at, literal_pattern, split_dropping_trailing, text_after_first
from tributary.functions.times import parse_log_time, utc_day
from tributary.operators.joins import range_lookup
from tributary.operators.ranking import top_k_per_group, top_n
from tributary.sources.files import CSV_OPTIONS, read_csv_exact, read_lines, read_table
from tributary.sources.sinks import stored

# Default store detail-page path that marks an app-store visit.
STORE_PATH = "//store.appmarket.test/store/apps/details"

# A parsed line: ip before the first space, a bracketed time after it, then the
# url between '&url=' and the next '&' or '%26'. As a regex (leftmost, lazy):

# Scheme spellings that may follow '&url=' in a qualifying line (case-sensitive).
STORE_SCHEMES = ("http:", "https:", "http%3A", "https%3A")


def store_visit_pattern(store_path: str = STORE_PATH) -> str:
    """Regex (searched anywhere in a line) for a redirect to the store path."""
    return r"(?s)&url=(?:https?:|https?%3A)" + literal_pattern(store_path)


def is_store_visit(store_path: str = STORE_PATH) -> Column:
    """A line qualifies when it contains '&url=' + scheme + store path for one of
    the four scheme spellings; four substring tests, no regex."""
    value = F.col("value")
    test = None
    for scheme in STORE_SCHEMES:
        hit = value.contains(f"&url={scheme}{store_path}")
        test = hit if test is None else (test | hit)
    return test


def store_visit_lines(lines: DataFrame, store_path: str = STORE_PATH) -> DataFrame:
    """Raw lines that redirect to an app-store detail page, repeats kept."""
    return lines.where(is_store_visit(store_path))


def _text_after(c: Column, delimiter_regex: str) -> Column:
    """Text after the first match of `delimiter_regex` in `c`; null when there is none."""
    return F.get(F.split(c, delimiter_regex, 2), 1)


def _with_line_parse(df: DataFrame) -> DataFrame:
    """Add the parse of `value`, taking the first of each mark in order: space, brackets, `&url=`, and `&` or `%26`.

    Each lazy step of the pattern takes the first occurrence after the previous
    one, and a later choice can only narrow what follows, so the pattern
    matches exactly when every first occurrence exists in turn: a space, '[',
    ']', '&url=', then '&' or '%26'. Each step splits the remaining text once
    and reads only the previous step, so no step is ever repeated inside
    another, whatever the optimizer inlines.
    """
    return (
        df.withColumn("__rest", _text_after(F.col("value"), " "))
        .withColumn("__bracket", F.split(_text_after(F.col("__rest"), r"\["), "]", 2))
        .withColumn("__tail", F.split(_text_after(F.get(F.col("__bracket"), 1), "&url="), "&|%26", 2))
    )


def parse_store_lines(lines: DataFrame, store_path: str = STORE_PATH) -> DataFrame:
    """Qualifying lines with their parse: value, parsed, ip, time_text, url, address.

    Unparsed lines keep nulls in the parsed fields.
    """
    value = F.col("value")
    parsed = F.get(F.col("__tail"), 1).isNotNull()
    return (
        _with_line_parse(store_visit_lines(lines, store_path))
        .select(
            value,
            parsed.alias("parsed"),
            F.when(parsed, F.substring_index(value, " ", 1)).alias("ip"),
            F.when(parsed, F.get(F.col("__bracket"), 0)).alias("time_text"),
            F.when(parsed, F.get(F.col("__tail"), 0)).alias("url"),
        )
        .withColumn("address", text_after_first("url", ["id=", "id%3D"]))
    )


def parsed_visit_lines(lines: DataFrame, store_path: str = STORE_PATH) -> DataFrame:
    """Parsed store-visit lines only: value, ip, time_text, url, address; repeats kept.

    Filters on the parse first, so the fields need no guard and later
    expressions on them (such as the ip's number) stay small.
    """
    value = F.col("value")
    return (
        _with_line_parse(store_visit_lines(lines, store_path))
        .where(F.get(F.col("__tail"), 1).isNotNull())
        .select(
            value,
            F.substring_index(value, " ", 1).alias("ip"),
            F.get(F.col("__bracket"), 0).alias("time_text"),
            F.get(F.col("__tail"), 0).alias("url"),
        )
        .withColumn("address", text_after_first("url", ["id=", "id%3D"]))
    )


def client_ip(value: Column | None = None) -> Column:
    """Text before the first space of a log line; null when the line has no space."""
    v = F.col("value") if value is None else value
    return F.when(F.instr(v, " ") > 0, F.substring_index(v, " ", 1))


def geolocate(df: DataFrame, ranges: DataFrame, ip_col: str = "ip", country: str | None = None) -> DataFrame:
    """Add `country` to rows with an ip column through the IPv4 ranges.

    Without `country` every row is kept (null country when the ip is malformed
    or in no range). With `country`, only that country's ranges are broadcast
    and rows elsewhere are dropped, which equals filtering afterwards.
    """
    ranges = ranges.select("ip_from", "ip_to", "country")
    if country is not None:
        ranges = ranges.where(F.col("country") == F.lit(country))
    located = range_lookup(df.withColumn("__ip_num", ipv4_to_long(F.col(ip_col))), "__ip_num", ranges)
    if country is not None:
        located = located.where(F.col("country").isNotNull())
    return located.drop("__ip_num")


def geolocated_visits(lines: DataFrame, ranges: DataFrame, store_path: str = STORE_PATH) -> DataFrame:
    """Distinct (ip, country, address) of parsed store visits, every country and none.

    The country is a function of the ip, so distinct (ip, address) pairs are
    found first (combined map-side) and only they are geolocated.
    """
    pairs = parsed_visit_lines(lines, store_path).select("ip", "address").distinct()
    return geolocate(pairs, ranges).select("ip", "country", "address")


def parse_access_log(
    lines: DataFrame, ranges: DataFrame, country: str = "US", store_path: str = STORE_PATH
) -> DataFrame:
    """Distinct geolocated store visits (ip, country, address) for one country."""
    pairs = parsed_visit_lines(lines, store_path).select("ip", "address").distinct()
    return geolocate(pairs, ranges, country=country).select("ip", "country", "address")


def parse_app_metadata(lines: DataFrame) -> DataFrame:
    """(address, category) per crawler line, repeats kept.

    Fields split on tab like Java's split (trailing empties dropped). address is
    the text after the first 'id=' in field 0 (null without one); category is
    field 5 as is, null when the line has fewer than six fields.
    """
    fields = split_dropping_trailing("value", "\t")
    return lines.select(
        text_after_first(field_at(fields, 0), ["id="]).alias("address"),
        field_at(fields, 5).alias("category"),
    )


def _visits_per_app(visits: DataFrame, by: list[str]) -> DataFrame:
    return visits.where(F.col("address").isNotNull()).groupBy(*by, "address").agg(F.count(F.lit(1)).alias("__visits"))


def _metadata_lines(metadata: DataFrame) -> DataFrame:
    return (
        metadata.where(F.col("address").isNotNull())
        .groupBy("address", "category")
        .agg(F.count(F.lit(1)).alias("__lines"))
    )


def category_counts(visits: DataFrame, metadata: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Joined (visit, metadata) rows per category (and optional `by` columns).

    Equals joining distinct visits to metadata rows on address (null never
    matches, repeated metadata multiplies) and counting, computed from per-app
    aggregates so that no raw visit is joined.
    """
    by = list(by or [])
    joined = _visits_per_app(visits, by).join(_metadata_lines(metadata), "address")
    return joined.groupBy(*by, "category").agg(
        F.sum(F.col("__visits") * F.col("__lines")).cast("long").alias("category_count")
    )


def top_app_categories_report(
    lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, country: str = "US", store_path: str = STORE_PATH
) -> DataFrame:
    """(category, category_count) of one country's visits, most first, no limit."""
    visits = parse_access_log(lines, ranges, country, store_path)
    return category_counts(visits, parse_app_metadata(metadata_lines)).orderBy(F.col("category_count").desc())


REPORT_SCHEMA = "category string, category_count bigint"


def write_single_sorted_csv(report: DataFrame, path: str) -> None:
    """Write a small, already aggregated report as one headerless CSV part.

    The sort is global; coalescing to one partition keeps partition order, so
    the file is sorted. Fails if `path` exists.
    """
    report.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).option("header", "false").csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str = REPORT_SCHEMA) -> DataFrame:
    """Read back a report written by `write_single_sorted_csv`."""
    return read_csv_exact(spark, path, header=False, schema=schema)


def top_app_categories_job(
    spark: SparkSession,
    log_path: str,
    metadata_path: str,
    ranges_path: str,
    output_path: str,
    country: str = "US",
    store_path: str = STORE_PATH,
) -> DataFrame:
    """Whole job: raw log and metadata text (gzip read by extension), IP ranges
    as parquet; writes the category report as one sorted headerless CSV file
    and returns what was written."""
    report = top_app_categories_report(
        read_lines(spark, log_path), read_lines(spark, metadata_path), spark.read.parquet(ranges_path), country, store_path
    )
    write_single_sorted_csv(report, output_path)
    return read_report_csv(spark, output_path)


def category_counts_by_country(lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, store_path: str = STORE_PATH) -> DataFrame:
    """(country, category, category_count) for every country, null being a group."""
    visits = geolocated_visits(lines, ranges, store_path)
    return category_counts(visits, parse_app_metadata(metadata_lines), by=["country"]).select(
        "country", "category", "category_count"
    )


def category_share_by_country(
    lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, store_path: str = STORE_PATH
) -> DataFrame:
    """(country, category, category_count, share): each category's part of its country's joined visits.

    The window runs over the already aggregated report, one row per
    (country, category), so each country's partition holds only its categories.
    """
    counts = category_counts_by_country(lines, metadata_lines, ranges, store_path)
    total = F.sum("category_count").over(Window.partitionBy("country"))
    return counts.withColumn("share", (F.col("category_count") / total).cast("double"))


def top_apps_per_category(
    lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, country: str = "US", k: int = 3,
    store_path: str = STORE_PATH,
) -> DataFrame:
    """(category, address, visits, rank): apps ranked by joined visits within a category, ties kept."""
    visits = _visits_per_app(parse_access_log(lines, ranges, country, store_path), [])
    meta = _metadata_lines(parse_app_metadata(metadata_lines)).where(F.col("category").isNotNull())
    per_app = visits.join(meta, "address").groupBy("category", "address").agg(
        F.sum(F.col("__visits") * F.col("__lines")).cast("long").alias("visits")
    )
    return top_k_per_group(per_app, ["category"], [F.col("visits").desc()], k).select(
        "category", "address", "visits", F.col("rank").cast("int")
    )


def category_visitors_approx(
    lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, country: str = "US",
    store_path: str = STORE_PATH, lg_config_k: int = 14,
) -> DataFrame:
    """(category, approx_visitors): estimated distinct ips per category.

    Visitors are first folded into one HyperLogLog sketch per app (map-side,
    so a hot app is one sketch, not many rows); sketches are joined to the
    distinct (app, category) pairs and unioned per category. lg_config_k 14
    gives a relative standard error near 0.8%.
    """
    visits = parse_access_log(lines, ranges, country, store_path).where(F.col("address").isNotNull())
    sketches = visits.groupBy("address").agg(F.hll_sketch_agg("ip", lg_config_k).alias("__sketch"))
    pairs = parse_app_metadata(metadata_lines).where(F.col("address").isNotNull()).select("address", "category").distinct()
    return (
        sketches.join(pairs, "address")
        .groupBy("category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("__sketch", True)).alias("approx_visitors"))
        .select("category", F.col("approx_visitors").cast("long"))
    )


def ip_country_lookup(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """(ip, ip_num, country) for every distinct client ip of the log, matched or not."""
    ips = lines.select(client_ip().alias("ip")).where(F.col("ip").isNotNull()).distinct()
    with_num = ips.withColumn("ip_num", ipv4_to_long("ip"))
    return range_lookup(with_num, "ip_num", ranges.select("ip_from", "ip_to", "country")).select("ip", "ip_num", "country")


def unparsed_store_lines(lines: DataFrame, store_path: str = STORE_PATH) -> DataFrame:
    """(value, line_count): qualifying lines that fail to parse, with their occurrences."""
    return (
        parse_store_lines(lines, store_path)
        .where(~F.col("parsed"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def visits_by_country(lines: DataFrame, ranges: DataFrame, store_path: str = STORE_PATH) -> DataFrame:
    """(country, visit_pairs): distinct (ip, address) per country, most first."""
    return (
        geolocated_visits(lines, ranges, store_path)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("visit_pairs"))
        .orderBy(F.col("visit_pairs").desc())
    )


def timed_visit_lines(lines: DataFrame, store_path: str = STORE_PATH) -> DataFrame:
    """Parsed store-visit lines with event_time (UTC instant) and day; repeats kept.

    Lines whose bracketed time is not 'dd/Mon/yyyy:HH:MM:SS +zzzz' get a null time.
    """
    return (
        parsed_visit_lines(lines, store_path)
        .withColumn("event_time", parse_log_time("time_text"))
        .withColumn("day", utc_day("event_time"))
    )


def category_visits_by_day(
    lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, country: str = "US", store_path: str = STORE_PATH
) -> DataFrame:
    """(day, category, category_count): the category report per UTC day.

    Each day counts its own distinct (ip, app) visits from `country` (a pair
    seen on two days counts on both), joined to metadata rows as in the
    whole-period report; late lines count on the day of their own time.
    """
    timed = timed_visit_lines(lines, store_path).where(F.col("event_time").isNotNull()).select("day", "ip", "address")
    visits = geolocate(timed, ranges, country=country).select("day", "ip", "address").distinct()
    return category_counts(visits, parse_app_metadata(metadata_lines), by=["day"]).select("day", "category", "category_count")


def client_times(lines: DataFrame) -> DataFrame:
    """(ip, event_time) of every log line, whatever it requests: the text before the first space and the first
    bracketed text after it. Lines without a space or without a well-formed time are left out."""
    rest = _text_after(F.col("value"), " ")
    bracket = F.split(_text_after(rest, r"\["), "]", 2)
    time_text = F.when(F.size(bracket) == 2, F.get(bracket, 0))
    return lines.select(client_ip().alias("ip"), parse_log_time(time_text).alias("event_time")).where("event_time is not null")


def utc_hour(ts: str) -> Column:
    """Start of the UTC clock hour that holds an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def visitor_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(ip, session_start, session_end, visits, apps): each client's visits, cut where it was inactive for longer than the gap.

    `events` hold ip, event_time and address; their order doesn't matter. Time is cut into slots as long as the gap. Two
    events of a client in one slot always share a session, so a slot is one aggregated row, however many lines a busy
    client sends. Only these rows, at most one per client and slot, are put in order to find where sessions begin.
    """
    gap = gap_minutes * 60
    slot = F.floor(F.unix_seconds("event_time") / gap).alias("slot")
    per_app = stored(events.groupBy("ip", slot, "address").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("visits")), "client-slots")
    slots = per_app.groupBy("ip", "slot").agg(F.min("first").alias("from"), F.max("last").alias("to"))
    by_time = Window.partitionBy("ip").orderBy("slot")
    idle = F.unix_micros("from") - F.unix_micros(F.lag("to").over(by_time))
    starts = slots.withColumn("begins", F.when(idle.isNull() | (idle > gap * 1_000_000), F.col("from")))
    sessions = starts.select("ip", "slot", F.last("begins", ignorenulls=True).over(by_time).alias("session_start"))
    return per_app.join(sessions, ["ip", "slot"]).groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("visits").alias("visits"), F.count_distinct("address").alias("apps"))


def hourly_store_visits(lines: DataFrame, store_path: str = STORE_PATH) -> DataFrame:
    """(hour, visit_lines, clients): parsed store-visit lines and distinct client ips per UTC hour."""
    timed = timed_visit_lines(lines, store_path).where(F.col("event_time").isNotNull())
    return timed.groupBy(utc_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("visit_lines"), F.count_distinct("ip").alias("clients")
    )


def store_visits_per_day(lines: DataFrame, store_path: str = STORE_PATH) -> DataFrame:
    """(day, visit_lines, distinct_apps) per UTC day; late lines count on their own day."""
    return (
        timed_visit_lines(lines, store_path)
        .where(F.col("event_time").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("visit_lines"), F.count_distinct("address").alias("distinct_apps"))
    )


def metadata_duplicate_apps(metadata_lines: DataFrame) -> DataFrame:
    """(address, line_count, category_count, categories) for apps on two or more lines."""
    meta = parse_app_metadata(metadata_lines).where(F.col("address").isNotNull())
    return (
        meta.groupBy("address")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("category").alias("category_count"),
            F.array_sort(F.collect_set("category")).alias("categories"),
        )
        .where(F.col("line_count") >= 2)
    )


def app_visits_with_metadata(
    lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, country: str = "US", store_path: str = STORE_PATH
) -> DataFrame:
    """(ip, address, category): every visit with each matching metadata row, or null."""
    visits = parse_access_log(lines, ranges, country, store_path).select("ip", "address")
    meta = parse_app_metadata(metadata_lines).where(F.col("address").isNotNull())
    return visits.join(meta, "address", "left").select("ip", "address", "category")


def _visitors_per_app(lines: DataFrame, store_path: str) -> DataFrame:
    """(address, visitors): distinct ips per non-null app id over all parsed visits.

    A visit's country depends only on its ip, so no geolocation is needed here."""
    return (
        parsed_visit_lines(lines, store_path)
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count_distinct("ip").alias("visitors"))
    )


def apps_without_metadata(
    lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, store_path: str = STORE_PATH
) -> DataFrame:
    """(address, visitors): visited apps no metadata line describes (any country)."""
    del ranges
    visitors = _visitors_per_app(lines, store_path)
    described = parse_app_metadata(metadata_lines).where(F.col("address").isNotNull()).select("address")
    return visitors.join(described, "address", "left_anti")


def metadata_apps_visited(
    lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, country: str = "US", store_path: str = STORE_PATH
) -> DataFrame:
    """Metadata rows whose app was visited from `country`, each kept once (semi join)."""
    visited = parse_access_log(lines, ranges, country, store_path).where(F.col("address").isNotNull()).select("address").distinct()
    return parse_app_metadata(metadata_lines).join(visited, "address", "left_semi").select("address", "category")


def app_id_reconciliation(
    lines: DataFrame, metadata_lines: DataFrame, ranges: DataFrame, store_path: str = STORE_PATH
) -> DataFrame:
    """(address, visitors, metadata_lines) for ids on either side; 0 where a side lacks it."""
    visits = _visitors_per_app(lines, store_path)
    meta = (
        parse_app_metadata(metadata_lines)
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("metadata_lines"))
    )
    return visits.join(meta, "address", "full").select(
        "address",
        F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors"),
        F.coalesce("metadata_lines", F.lit(0)).cast("long").alias("metadata_lines"),
    )


def top_visited_apps(
    lines: DataFrame, ranges: DataFrame, country: str = "US", n: int = 20, store_path: str = STORE_PATH
) -> DataFrame:
    """(address, visitors): the n apps with most distinct visitors, ties broken by address."""
    per_app = (
        parse_access_log(lines, ranges, country, store_path)
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    return top_n(per_app, [F.col("visitors").desc(), F.col("address").asc()], n)


def top_client_ips(lines: DataFrame, n: int = 10) -> DataFrame:
    """(ip, lines, share): the n clients sending most lines, share of all lines.

    The share's denominator is one count of all lines, taken before the report
    (lines without a space count too)."""
    total = lines.count()
    per_ip = (
        lines.select(client_ip().alias("ip"))
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return top_n(per_ip, [F.col("lines").desc(), F.col("ip").asc()], n).select(
        "ip", "lines", (F.col("lines") / F.lit(float(total) if total else None)).cast("double").alias("share")
    )


def client_ip_concentration(lines: DataFrame, percent: float = 1.0) -> DataFrame:
    """(clients, lines, top_client_share, top_clients, top_clients_share): how much of
    the log comes from its busiest clients, a bot and proxy indicator.

    clients are the distinct ips (text before the first space); lines counts
    every log line. top_clients = ceil(clients * percent / 100), and
    top_clients_share is the share of all lines sent by that many busiest
    clients. Ips are never ranked one by one: per-ip counts are folded into a
    histogram (how many clients sent n lines), which has one row per distinct
    count, and the top-k total is read off its running sums exactly, ties
    included (which of several tied clients is "in" does not change the sum).
    The running sums are one window over the histogram in a single task, which
    stays small: k distinct counts need at least k(k+1)/2 lines, so N lines
    give at most about sqrt(2N) histogram rows (1.4M for 10^12 lines).
    """
    total = lines.count()
    per_ip = lines.select(client_ip().alias("ip")).where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("n"))
    hist = per_ip.groupBy("n").agg(F.count(F.lit(1)).alias("ips"))
    running = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    steps = (
        hist.withColumn("cum_ips", F.sum("ips").over(running))
        .withColumn("cum_lines", F.sum(F.col("n") * F.col("ips")).over(running))
        .withColumn("clients", F.sum("ips").over(everything))
        .withColumn("k", F.ceil(F.col("clients") * F.lit(percent) / F.lit(100.0)).cast("long"))
        .withColumn("prev_ips", F.col("cum_ips") - F.col("ips"))
        .withColumn("prev_lines", F.col("cum_lines") - F.col("n") * F.col("ips"))
    )
    at_threshold = (F.col("prev_ips") < F.col("k")) & (F.col("k") <= F.col("cum_ips"))
    top_lines = F.col("prev_lines") + (F.col("k") - F.col("prev_ips")) * F.col("n")
    denominator = F.lit(float(total) if total else None)
    return steps.agg(
        F.max("clients").alias("clients"),
        F.lit(total).cast("long").alias("lines"),
        (F.max("n") / denominator).alias("top_client_share"),
        F.max("k").alias("top_clients"),
        (F.max(F.when(at_threshold, top_lines)) / denominator).alias("top_clients_share"),
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """(value, occurrences): each distinct line once, compared byte for byte."""
    return lines.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))


def app_category_rows(metadata_lines: DataFrame) -> DataFrame:
    """(address, category, lines): one row per app, greatest non-null category."""
    return (
        parse_app_metadata(metadata_lines)
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.max("category").alias("category"), F.count(F.lit(1)).alias("lines"))
    )


# Default code-to-name dictionary for recoding country codes.
DEFAULT_COUNTRY_NAMES = {"US": "United States", "DE": "Germany", "FR": "France", "JP": "Japan"}


def recode_country_names(ranges: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """(ip_from, ip_to, country, country_name) with names from a small dictionary."""
    mapping = DEFAULT_COUNTRY_NAMES if mapping is None else mapping
    return ranges.select("ip_from", "ip_to", "country", recode_by_map("country", mapping).alias("country_name"))


def tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(access_log, app_metadata, ip_ranges) read from a folder of parquet tables."""
    return (
        read_table(spark, base, "access_log"),
        read_table(spark, base, "app_metadata"),
        read_table(spark, base, "ip_ranges"),
    )


# Jobs over a folder of parquet tables (access_log, app_metadata, ip_ranges).


def run_parse_access_log(spark: SparkSession, base: str) -> DataFrame:
    lines, _, ranges = tables(spark, base)
    return parse_access_log(lines, ranges)


def run_top_app_categories_report(spark: SparkSession, base: str) -> DataFrame:
    lines, meta, ranges = tables(spark, base)
    return top_app_categories_report(lines, meta, ranges)


def run_parse_app_metadata(spark: SparkSession, base: str) -> DataFrame:
    return parse_app_metadata(read_table(spark, base, "app_metadata"))


def run_ip_country_lookup(spark: SparkSession, base: str) -> DataFrame:
    lines, _, ranges = tables(spark, base)
    return ip_country_lookup(lines, ranges)


def run_store_visit_lines(spark: SparkSession, base: str) -> DataFrame:
    return store_visit_lines(tables(spark, base)[0])


def run_unparsed_store_lines(spark: SparkSession, base: str) -> DataFrame:
    return unparsed_store_lines(tables(spark, base)[0])


def run_visits_by_country(spark: SparkSession, base: str) -> DataFrame:
    lines, _, ranges = tables(spark, base)
    return visits_by_country(lines, ranges)


def run_top_apps_per_category(spark: SparkSession, base: str) -> DataFrame:
    lines, meta, ranges = tables(spark, base)
    return top_apps_per_category(lines, meta, ranges)


def run_store_visits_per_day(spark: SparkSession, base: str) -> DataFrame:
    return store_visits_per_day(tables(spark, base)[0])


def run_metadata_duplicate_apps(spark: SparkSession, base: str) -> DataFrame:
    return metadata_duplicate_apps(read_table(spark, base, "app_metadata"))


def run_app_visits_with_metadata(spark: SparkSession, base: str) -> DataFrame:
    lines, meta, ranges = tables(spark, base)
    return app_visits_with_metadata(lines, meta, ranges)


def run_apps_without_metadata(spark: SparkSession, base: str) -> DataFrame:
    lines, meta, ranges = tables(spark, base)
    return apps_without_metadata(lines, meta, ranges)


def run_metadata_apps_visited(spark: SparkSession, base: str) -> DataFrame:
    lines, meta, ranges = tables(spark, base)
    return metadata_apps_visited(lines, meta, ranges)


def run_app_id_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    lines, meta, ranges = tables(spark, base)
    return app_id_reconciliation(lines, meta, ranges)


def run_top_visited_apps(spark: SparkSession, base: str) -> DataFrame:
    lines, _, ranges = tables(spark, base)
    return top_visited_apps(lines, ranges)


def run_top_client_ips(spark: SparkSession, base: str) -> DataFrame:
    return top_client_ips(read_table(spark, base, "access_log"))


def run_category_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    lines, meta, ranges = tables(spark, base)
    return category_visitors_approx(lines, meta, ranges)


def run_category_counts_by_country(spark: SparkSession, base: str) -> DataFrame:
    lines, meta, ranges = tables(spark, base)
    return category_counts_by_country(lines, meta, ranges)


def run_recode_country_names(spark: SparkSession, base: str) -> DataFrame:
    return recode_country_names(read_table(spark, base, "ip_ranges"))


def run_category_visits_by_day(spark: SparkSession, base: str) -> DataFrame:
    lines, meta, ranges = tables(spark, base)
    return category_visits_by_day(lines, meta, ranges)


def run_hourly_store_visits(spark: SparkSession, base: str) -> DataFrame:
    return hourly_store_visits(tables(spark, base)[0])


def run_category_share_by_country(spark: SparkSession, base: str) -> DataFrame:
    lines, meta, ranges = tables(spark, base)
    return category_share_by_country(lines, meta, ranges)


def run_client_ip_concentration(spark: SparkSession, base: str) -> DataFrame:
    return client_ip_concentration(read_table(spark, base, "access_log"))


def run_visitor_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of every client's app-store visits, with their length and number of apps."""
    events = timed_visit_lines(read_table(spark, base, "access_log")).where("event_time is not null")
    return visitor_sessions(events.select("ip", "event_time", "address"))
