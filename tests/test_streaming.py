"""Streaming jobs fed file by file: complete output per batch, restart without double counting,
and equality with the batch jobs."""

import os

from tributary.plans import words
from tributary.streaming import jobs
from tributary.streaming.sinks import latest_snapshot, read_growing_counts, start_growing_counts, start_append_parquet, start_complete_snapshots, stream_text


def drop_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    tmp = f"{folder}/.{name}.tmp"
    with open(tmp, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.rename(tmp, f"{folder}/{name}")


def counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_word_count_batch_by_batch_and_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    expected = [
        {"apache": 1, "spark": 1},
        {"apache": 2, "spark": 1, "hadoop": 1},
        {"apache": 3, "spark": 1, "hadoop": 1, "cassandra": 1, "flink": 1},
    ]
    lines = ["apache spark", "apache hadoop", "apache cassandra flink"]
    for n, line in enumerate(lines):
        drop_file(src, f"f{n}.txt", [line])
        # a fresh query each time resumes from the checkpoint, as after a stop
        start_complete_snapshots(jobs.word_count_stream(stream_text(spark, src)), out, ckpt).awaitTermination()
        assert counts(latest_snapshot(spark, out)) == expected[n]
    start_complete_snapshots(jobs.word_count_stream(stream_text(spark, src)), out, ckpt).awaitTermination()
    assert counts(latest_snapshot(spark, out)) == expected[-1]


def test_stream_equals_batch(spark, scratch):
    src = f"{scratch}/in"
    texts = [["a b  c", "", "   "], ["A a\tb", " lead"], ["a"]]
    for n, chunk in enumerate(texts):
        drop_file(src, f"f{n}.txt", chunk)
    start_complete_snapshots(jobs.word_count_stream(stream_text(spark, src)), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    result = latest_snapshot(spark, f"{scratch}/out")
    batch = words.word_count(spark.read.option("lineSep", "\n").text(src))
    assert counts(result) == counts(batch)


def test_distinct_visits_stream_appends_each_pair_once(spark, scratch):
    s = "//play.example.test/store/apps/details"
    src, out, ckpt = f"{scratch}/log", f"{scratch}/visits", f"{scratch}/ckpt"
    ranges = spark.createDataFrame([(3221225984, 3221226239, "US")], "ip_from long, ip_to long, country string")
    mk = lambda ip, app: f'{ip} - - [01/Jan/2024:00:00:00 +0000] "GET /r?x=1&url=https:{s}?id={app}&z=1 HTTP/1.1" 200'
    batches = [[mk("192.0.2.1", "a"), mk("192.0.2.1", "a")], [mk("192.0.2.1", "a"), mk("192.0.2.2", "b")],
               [mk("10.0.0.1", "c")]]
    for n, chunk in enumerate(batches):
        drop_file(src, f"f{n}.txt", chunk)
        start_append_parquet(jobs.distinct_visit_stream(stream_text(spark, src), ranges, "US", s), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("192.0.2.1", "US", "a"), ("192.0.2.2", "US", "b")]


def test_page_view_stream(spark, scratch):
    import datetime as dt

    src, out, ckpt = f"{scratch}/pv", f"{scratch}/out", f"{scratch}/ckpt"
    schema = "view_date date, page_id int, user_ids array<string>"
    parts = [[(dt.date(2024, 3, 16), 1, ["a", None, "a"])], [(dt.date(2024, 3, 15), 1, ["b"]), (dt.date(2024, 3, 20), 2, [])],
             [(dt.date(2024, 3, 31), 1, ["c"])]]
    for n, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/p{n}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    start_complete_snapshots(jobs.page_view_count_stream(stream), out, ckpt).awaitTermination()
    assert {r.page_id: r["count"] for r in latest_snapshot(spark, out).collect()} == {1: 4}


def test_category_report_stream_resumes_and_equals_batch(spark, scratch):
    from tributary.plans import weblog

    s = "//play.example.test/store/apps/details"
    src, out, ckpt = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ckpt"
    ranges = spark.createDataFrame([(3221225984, 3221226239, "US")], "ip_from long, ip_to long, country string")
    meta = spark.createDataFrame(
        [(f"https:{s}?id=a\tA\tB\t1\t2\tGAME",), (f"https:{s}?id=a\tA\tB\t1\t2\tGAME",), (f"https:{s}?id=b\tA",),
         (f"https:{s}?id=\tA\tB\t1\t2\tEMPTY",)], "value string")
    mk = lambda ip, app: f'{ip} - - [01/Jan/2024:00:00:00 +0000] "GET /r?x=1&url=https:{s}?id={app}&z=1 HTTP/1.1" 200'
    batches = [[mk("192.0.2.1", "a"), mk("192.0.2.2", "b")], [mk("192.0.2.1", "a"), mk("192.0.2.3", "a")],
               [mk("192.0.2.4", ""), mk("10.0.0.1", "a")]]
    for n, chunk in enumerate(batches):
        drop_file(src, f"f{n}.txt", chunk)
        report = jobs.category_report_stream(stream_text(spark, src), meta, ranges, "US", s)
        start_complete_snapshots(report, out, ckpt).awaitTermination()
    got = {r.category: r.category_count for r in latest_snapshot(spark, out).collect()}
    batch = weblog.top_app_categories_report(spark.read.option("lineSep", "\n").text(src), meta, ranges, "US", s)
    assert got == {r.category: r.category_count for r in batch.collect()}
    assert got == {"GAME": 4, None: 1, "EMPTY": 1}


def test_client_bursts_grow_and_survive_restarts(spark, scratch):
    """A busy client in every file, late lines, and a stop after each file; results are merged every second batch."""
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    expected, sent = {}, {}
    for n in range(7):
        chunk = [("busy", n % 3)] * 4 + [(f"c{i}", (n + i) % 2) for i in range(5)]
        drop_file(src, f"f{n}.txt", [f"{ip} - - [01/Jan/2024:1{hour}:30:00 +0000] x" for ip, hour in chunk] + ["nospace", "a b [bad time] c", "a [01/Jan/2024:10:00:00 +0000"])
        for key in chunk:
            sent[key] = sent.get(key, 0) + 1
        counts = jobs.client_hour_stream(stream_text(spark, src))
        start_growing_counts(counts, jobs.CLIENT_HOUR, "lines", 3, out, ckpt, merge_every=2).awaitTermination()
        expected = {key: n for key, n in sent.items() if n >= 3}
        got = read_growing_counts(spark, out, jobs.CLIENT_HOUR, "lines").collect()
        assert {(r.ip, r.hour_start.hour - 10): r.lines for r in got} == expected and len(got) == len(expected)


def test_running_query_deletes_superseded_results(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    for n in range(5):
        drop_file(src, f"f{n}.txt", ["a b"])
    start_complete_snapshots(jobs.word_count_stream(stream_text(spark, src)), out, f"{scratch}/ckpt").awaitTermination()
    assert sorted(os.listdir(out)) == ["epoch=3", "epoch=4"]
    os.makedirs(f"{out}/epoch=9")  # a batch that is still being written
    assert counts(latest_snapshot(spark, out)) == {"a": 5, "b": 5}
