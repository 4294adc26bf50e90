import math
import os
import re
from collections import Counter

from tributary.llm import lexical_search
from tributary.llm.lexical_search import DOCUMENT_SEARCH_SQL, run_benchmark_search, search_texts
from tributary.testing import diff, duckdb_over

DOCS = "doc_id long, text string, score string, query string"


def by_hand(docs: dict[int, str | None], query: str, k: int) -> list[tuple[int, int]]:
    """Best (document, score) pairs by the formula, term by term."""
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = {i: Counter(terms(text)) for i, text in docs.items() if terms(text)}
    total = sum(c.total() for c in counts.values())
    scores = []
    for i, own in counts.items():
        size = 50 + 50 * own.total() * len(counts) // total
        score = 0
        for term in set(terms(query)) & set(own):
            weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
            score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 20 * size))
        if score > 0:
            scores.append((-score, i))
    return [(i, -score) for score, i in sorted(scores)[:k]]


def found(frame, query):
    return [(r.doc_id, r.score) for r in sorted(frame.where(f"item_id = {query}").collect(), key=lambda r: r["rank"])]


def test_search_equals_sql(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, scale)
        want = duckdb_over(folder, ["documents", "benchmark"]).sql(DOCUMENT_SEARCH_SQL).fetchall()
        missing, extra = diff(want, run_benchmark_search(spark, folder).collect())
        assert not missing and not extra


def test_scores_ties_odd_texts_and_clashing_columns(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET", 4)
    monkeypatch.setattr(lexical_search, "FIRST", 2)
    texts = {i: f"Tea {'and milk ' * (i % 5)}for {i % 7}" for i in range(60)}
    texts |= {60: None, 61: "", 62: " - ", 63: "tea " * 20_000, 64: "ÄPFEL äpfel TEA x", 65: "nothing of it"}
    docs = spark.createDataFrame([(i, t, "s", "q") for i, t in texts.items()], DOCS)
    asked = {0: "TEA milk 3 tea", 1: None, 2: "ÄPFEL", 3: "?", 4: "absent", 5: "for and tea x"}
    queries = spark.createDataFrame(list(asked.items()), "item_id long, text string")
    result = search_texts(docs, queries, k=7)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    for query, text in asked.items():
        assert found(result, query) == by_hand(texts, text or "", 7)


def test_many_small_query_blocks_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 3} w{i % 11} common") for i in range(50)], "doc_id long, text string")
    queries = spark.createDataFrame([(i, f"w{i} common") for i in range(12)], "item_id long, text string")
    whole = search_texts(docs, queries, k=5).collect()
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 40)
    assert sorted(whole) == sorted(search_texts(docs, queries, k=5).collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_texts(docs.limit(0), queries).collect() == []
    assert search_texts(docs, queries.limit(0)).collect() == []
