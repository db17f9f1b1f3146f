"""Streaming behaviour: batch boundaries, restarts, late rows, replays, landing files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clipsense.operators import merge as mg
from clipsense.operators import windows as win
from clipsense.operators.captures import current_comments
from clipsense.operators.enrich import comment_sentiment, enrich_comments
from clipsense.sources.sinks import write_table
from clipsense.sources.tables import SCHEMAS
from clipsense.streaming import jobs
from clipsense.streaming.tables import BatchLog, KeyedTable
from tests.conftest import data_dir, rows_of

COMMENTS = SCHEMAS["comment_captures"]


def _lexicon(spark):
    return spark.read.parquet(f"{data_dir('odd')}/lexicon_terms.parquet")


def _watch(spark):
    return spark.read.parquet(f"{data_dir('odd')}/watch_terms.parquet")


def test_windows_equal_batch_across_batches_and_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(base, "src")
    comments = spark.read.parquet(f"{data_dir('odd')}/comment_captures.parquet")
    parts = comments.withColumn("part", F.col("seq") % 4)
    for p in range(3):
        parts.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{src}/p{p}")
    feed, table, ckpt = (os.path.join(base, n) for n in ("feed", "table", "ckpt"))

    def run():
        stream = spark.readStream.schema(COMMENTS).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        jobs.stream_windows(stream, _lexicon(spark), _watch(spark), "video", feed, table, ckpt).awaitTermination()

    run()
    parts.where(F.col("part") == 3).drop("part").coalesce(1).write.parquet(f"{src}/p3")
    run()
    run()
    expected = win.video_windows(comment_sentiment(current_comments(comments), _lexicon(spark)))
    assert len(BatchLog(spark, feed).committed()) >= 4
    assert rows_of(KeyedTable(spark, table).read().drop("revision", "created_seq", "updated_seq")
                   .select(*expected.columns).collect()) == rows_of(expected.collect())


def _one(seq, h, m=0):
    t = dt.datetime(2026, 3, 1, h, m)
    return (seq, t, "v1", "u1", f"great {seq}", t, 0)


def test_watermark_drops_late_rows(spark):
    base = tempfile.mkdtemp(prefix="wm-test-")
    src = os.path.join(base, "src")
    totals = {}
    for watermark in (None, "1 hour"):
        out = os.path.join(base, f"out-{watermark}")
        for i, rows in enumerate([[_one(1, 10), _one(2, 10, 30)], [_one(3, 20)], [_one(4, 10, 45)]]):
            spark.createDataFrame(rows, COMMENTS).coalesce(1).write.mode("overwrite").parquet(f"{src}-{watermark}/b{i}")
            stream = spark.readStream.schema(COMMENTS).parquet(f"{src}-{watermark}/*")
            jobs.stream_windows(stream, _lexicon(spark), _watch(spark), "video", f"{out}/feed", f"{out}/table",
                                f"{out}/ckpt", watermark=watermark).awaitTermination()
        t = KeyedTable(spark, f"{out}/table").read()
        totals[watermark] = {r.window_start.hour: r.total for r in t.collect()}
    assert totals[None] == {10: 3, 20: 1}
    assert totals["1 hour"] == {10: 2, 20: 1}


def test_keyed_table_rewrites_only_touched_partitions(spark):
    path = tempfile.mkdtemp(prefix="kt-")
    table = KeyedTable(spark, path, ["k"], buckets=4)
    first = spark.createDataFrame([(f"k{i}", 1, i) for i in range(20)], "k string, v long, seq long")

    def upsert(ch, cur):
        return ch if cur is None else cur.join(ch, "k", "left_anti").unionByName(ch)

    assert table.merge(0, first, upsert)
    change = spark.createDataFrame([("k3", 2, 100), ("new", 7, 101)], first.schema)
    assert table.merge(1, change, upsert)
    assert not table.merge(1, change.withColumn("v", F.lit(99).cast("long")), upsert)
    want = {f"k{i}": 1 for i in range(20)} | {"k3": 2, "new": 7}
    assert {r.k: r.v for r in table.read().collect()} == want
    stored = spark.read.parquet(table.own).groupBy("_bucket").agg(F.min("_batch"), F.max("_batch")).collect()
    assert sorted((a, b) for _, a, b in stored) in ([(0, 0)] * 3 + [(1, 1)], [(0, 0)] * 2 + [(1, 1)] * 2)

    # A later run copies the table before it changes it.
    later = KeyedTable(spark, path, ["k"], buckets=9)
    assert not later.merge(1, change, upsert)
    assert later.merge(2, change.withColumn("v", F.lit(5).cast("long")), upsert)
    assert {r.k: r.v for r in later.read().collect()} == want | {"k3": 5, "new": 5}
    assert {r.k: r.v for r in spark.read.parquet(table.own).collect()} == want


def test_partitions_missing_after_a_failure_are_merged_by_the_replay(spark, monkeypatch):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kt-"), ["k"], buckets=4)
    rows = spark.createDataFrame([(f"k{i}", 1) for i in range(20)], "k string, v long")

    def add(ch, cur):
        return (ch if cur is None else ch.unionByName(cur)).groupBy("k").agg(F.sum("v").alias("v"))

    table.merge(0, rows, add)
    half = table._with_bucket(rows, table.own).where("_bucket < 2").drop("_bucket")
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        # Stands in for a batch that failed after some of its partitions.
        broken.setattr("clipsense.sources.fs.write_text", lambda *a: 1 / 0)
        table.merge(1, half, add)
    assert table.merge(1, rows, add)
    assert {r.v for r in table.read().collect()} == {2}
    assert not table.merge(1, rows, add)


def test_empty_first_batch_makes_an_empty_table(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kt-"), ["k"], buckets=2)
    rows = spark.createDataFrame([("a", 1)], "k string, v long")
    assert table.merge(0, rows.where("false"), lambda ch, cur: ch) and table.read().collect() == []
    assert table.merge(1, rows, lambda ch, cur: ch.unionByName(cur)) and [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_landing_stream_reads_new_files_once(spark):
    base = tempfile.mkdtemp(prefix="landing-test-")
    folder = os.path.join(base, "comments")
    os.makedirs(os.path.join(folder, "nested"))
    # Made-up files for the test, including a deliberately truncated one.
    files = {
        "a.json": '[\n {"textDisplay": "hi", "video_id": "v"},\n {"textDisplay": "yo", "likeCount": 2}\n]',
        "b.json": '{"textDisplay": "solo", "likeCount": "3"}',
        "note.txt": "not a record",
        "broken.json": '[{"textDisplay": "cut',
        "nested/c.json": '{"textDisplay": "deep"}',
    }
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    out = os.path.join(base, "out")

    def run():
        for q in jobs.start_landing(spark, folder, "comments", f"{out}/records", f"{out}/rejects", f"{out}/ckpt"):
            q.awaitTermination()

    run()
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"textDisplay": "rewritten"}]')
    run()
    recs = sorted((os.path.basename(r.path), r.text, r.like_count)
                  for r in spark.read.parquet(f"{out}/records").collect())
    assert recs == [("a.json", "hi", None), ("a.json", "yo", 2), ("b.json", "solo", None)]
    rejects = [os.path.basename(r.path) for r in spark.read.parquet(f"{out}/rejects").collect()]
    assert rejects == ["broken.json"]


def test_dedup_keeps_first_arrival(spark):
    base = tempfile.mkdtemp(prefix="dedup-test-")
    t = dt.datetime(2026, 3, 1, 10)
    # Made-up comment rows for the test: re-sent copies and a later re-capture.
    batches = [[(5, t, "v", "a", "x", t, 1), (2, t, "v", "a", "x", t, 1)], [(1, t, "v", "a", "x", t, 9)],
               [(7, t, "v", None, "x", t, 0)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, COMMENTS).coalesce(1).write.parquet(f"{base}/src/b{i}")
    for _ in range(2):
        stream = spark.readStream.schema(COMMENTS).option("maxFilesPerTrigger", 1).parquet(f"{base}/src/*")
        jobs.stream_dedup(stream, f"{base}/out", f"{base}/seen", f"{base}/ckpt").awaitTermination()
    got = sorted(r.seq for r in BatchLog(spark, f"{base}/out").read().collect())
    assert got == [2, 7]


def test_write_table_jdbc_batches(spark):
    # An embedded in-memory Derby database inside the Spark JVM: no server, no port.
    url = "jdbc:derby:memory:phrases;create=true"
    df = spark.createDataFrame([("v1", 1, "city budget", 2), ("v1", 2, "budget vote", 1)],
                               "video_id string, rank int, ngram string, frequency long")
    write_table(df, url, "top_phrases", batch_size=1000,
                properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    back = spark.read.jdbc(url, "top_phrases", properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_convert_to_parquet_replaces_target(spark):
    from clipsense.sources.landing import convert_to_parquet

    base = tempfile.mkdtemp(prefix="convert-test-")
    src = os.path.join(base, "transcripts")
    os.makedirs(src)
    # Made-up files for the test, including a deliberately truncated one.
    files = {"a.json": '[{"text": "one", "start": 0, "duration": 1.5, "video_id": "v"},\n'
                       ' {"text": "two", "start": 1.5, "duration": 2.0, "video_id": "v"}]',
             "b.json": '{"text": "three", "start": 3.5, "duration": null, "video_id": "w"}',
             "c.json": '[{"text": "cut',
             "d.txt": "ignored"}
    for name, body in files.items():
        with open(os.path.join(src, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    target = os.path.join(base, "out")
    convert_to_parquet(spark, src, target)
    out = convert_to_parquet(spark, src, target)
    got = sorted((r.text, r.start, r.duration, r.video_id) for r in out.collect())
    assert got == [("one", 0.0, 1.5, "v"), ("three", 3.5, None, "w"), ("two", 1.5, 2.0, "v")]
    assert dict(out.dtypes)["start"] == "double"
    assert spark.read.parquet(target).count() == 3
    os.remove(os.path.join(src, "b.json"))
    assert convert_to_parquet(spark, src, target).count() == spark.read.parquet(target).count() == 2
    other = os.path.join(base, "not ours")
    spark.range(3).write.parquet(other)
    with pytest.raises(AnalysisException):
        convert_to_parquet(spark, src, other)


def test_complete_mode_gives_the_same_table(spark):
    base = tempfile.mkdtemp(prefix="complete-test-")
    comments = spark.read.parquet(f"{data_dir('odd')}/comment_captures.parquet")
    parts = comments.withColumn("part", F.col("seq") % 2)
    for p in range(2):
        parts.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{base}/src/p{p}")
    stream = spark.readStream.schema(COMMENTS).option("maxFilesPerTrigger", 1).parquet(f"{base}/src/*")
    jobs.stream_windows(stream, _lexicon(spark), _watch(spark), "author", f"{base}/feed", f"{base}/table",
                        f"{base}/ckpt", output_mode="complete").awaitTermination()
    expected = win.author_windows(comment_sentiment(current_comments(comments), _lexicon(spark)))
    got = KeyedTable(spark, f"{base}/table").read().select(*expected.columns)
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_the_earliest_version_of_a_file_wins_even_if_it_arrives_last(spark):
    base, t = tempfile.mkdtemp(prefix="late-test-"), dt.datetime(2026, 3, 1, 10)
    # Made-up landed files for the test.
    versions = [(2, '[{"textDisplay": "second"}, {"textDisplay": "more"}]'), (5, '{"textDisplay": "third"}'), (0, '{"textDisplay": "first"}')]
    for i, (hour, content) in enumerate(versions):
        rows = [("landing/comments/a.json", t + dt.timedelta(hours=hour), 9, content), (f"landing/comments/b{i}.json", t, 9, '{"textDisplay": "b"}')]
        spark.createDataFrame(rows, SCHEMAS["landing_files"]).coalesce(1).write.parquet(f"{base}/src/b{i}")
        stream = spark.readStream.schema(SCHEMAS["landing_files"]).parquet(f"{base}/src/*")
        jobs.stream_landed_files(stream, "comments", f"{base}/out", f"{base}/ckpt").awaitTermination()
    assert sorted(r.text for r in jobs.landed_records(spark, f"{base}/out").collect()) == ["b", "b", "b", "first"]


def test_merge_times_and_landed_rows_survive_a_restart(spark):
    base = tempfile.mkdtemp(prefix="restart-test-")
    t = dt.datetime(2026, 3, 1, 10)
    # Made-up landed files for the test: the second batch rewrites a path and adds a broken file.
    batches = [[("landing/comments/a.json", t, 9, '[{"textDisplay": "hi"}]')],
               [("landing/comments/a.json", t + dt.timedelta(hours=1), 9, '{"textDisplay": "again"}'),
                ("landing/comments/b.json", t, 9, '{"textDisplay": "cut')]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["landing_files"]).coalesce(1).write.parquet(f"{base}/src/b{i}")
        for _ in range(2):
            stream = spark.readStream.schema(SCHEMAS["landing_files"]).parquet(f"{base}/src/*")
            jobs.stream_landed_files(stream, "comments", f"{base}/out", f"{base}/ckpt").awaitTermination()
    out = {n: BatchLog(spark, f"{base}/out/{n}").read().collect() for n in ("records", "messages", "rejects", "seen")}
    assert [r.text for r in out["records"]] == ["hi"] and [r.value for r in out["messages"]] == ['{"text":"hi"}']
    assert [r.path for r in out["rejects"]] == ["landing/comments/b.json"] and len(out["seen"]) == 2

    table = KeyedTable(spark, f"{base}/table", ["k"])
    first = spark.createDataFrame([("a", 1, 1), ("b", 1, 2)], "k string, v long, seq long")

    def upsert(ch, cur):
        return mg.keyed_merge(ch, ["k"], [], ["v"], "seq", cur)

    table.merge(0, jobs.stamped(first), upsert)
    made = {r.k: r.created_at for r in table.read().collect()}
    table.merge(1, jobs.stamped(first.where("k = 'b'").withColumn("seq", F.lit(3).cast("long"))), upsert)
    times = {r.k: (r.created_at, r.updated_at) for r in table.read().collect()}
    assert times["a"] == (made["a"], made["a"]) and times["b"][0] == made["b"] < times["b"][1]
    table.merge(1, jobs.stamped(first), upsert)
    assert {r.k: (r.created_at, r.updated_at) for r in table.read().collect()} == times


def test_served_comments_score_the_last_arrival_of_each_key(spark, monkeypatch):
    """Made-up captures: a comment edited between captures and batches, a null text, a copy and rows without a whole key."""
    base, t = tempfile.mkdtemp(prefix="served-test-"), dt.datetime(2026, 3, 1, 10)
    batches = [[(1, t, "v", "a", "Great, great!", t, 1), (2, t, "v", "a", "bad", t, 2), (3, t, "v", "a", "so-so", t, None),
                (4, t, "v", "b", None, t, 4), (4, t, "v", "b", None, t, 4), (5, t, "v", None, "great!", t, 5)],
               [(6, t, "v", "a", "good", t, 6), (7, t, "v", "c", "bad.", t, 7), (8, t, "v", "c", "bad.", None, 7), (0, t, "v", "b", "Late!", t, 0)]]
    scored = []

    def counted(rows, *words):
        scored.append(rows.count())
        return enrich_comments(rows, *words)

    monkeypatch.setattr(jobs, "enrich_comments", counted)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, COMMENTS).coalesce(1).write.parquet(f"{base}/src/b{i}")
        for _ in range(2):
            stream = spark.readStream.schema(COMMENTS).parquet(f"{base}/src/*")
            jobs.stream_served_comments(stream, _lexicon(spark), _watch(spark), f"{base}/table", f"{base}/ckpt", f"{base}/rejects").awaitTermination()
    assert scored == [1, 2, 1, 3]  # rejects, then keys, of each batch
    captures = spark.createDataFrame([r for rows in batches for r in rows], COMMENTS)
    enriched = jobs.served_comment_changes(enrich_comments(captures, _lexicon(spark), _watch(spark)))
    expected = mg.merge_comments(enriched.where("author IS NOT NULL AND published_at IS NOT NULL"))
    assert rows_of(KeyedTable(spark, f"{base}/table").read().select(*expected.columns).collect()) == rows_of(expected.collect())
    rejects = BatchLog(spark, f"{base}/rejects").read()
    assert rejects.columns == enriched.columns and sorted((r.seq, r.text) for r in rejects.collect()) == [(5, "great"), (8, "bad")]


def test_first_merge_reads_its_changes_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(rows):
        for r in rows:
            reads.add(1)
            yield r

    changes = spark.createDataFrame(spark.sparkContext.parallelize([("a", 1), ("b", 2)], 1).mapPartitions(read), "k string, v long")
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kt-"), ["k"], buckets=2)
    table.merge(0, changes, lambda ch, cur: ch)
    assert reads.value == 2 == table.read().count()


def test_comments_pass_once_with_a_short_digest_as_state(spark):
    """Made-up captures: copies with and without nulls, and texts that differ in one part of the key only."""
    base, t = tempfile.mkdtemp(prefix="once-test-"), dt.datetime(2026, 3, 1, 10)
    comments = [("v", "a", "x", t), ("v", "a", "y", t), ("v", "a", None, t), ("v", None, "x", t), ("va", "", "x", t), ("v", "a", "x", None)]
    rows = [(i, t, v, a, x, at, i) for i, (v, a, x, at) in enumerate(comments * 3)]
    spark.createDataFrame(rows, COMMENTS).write.parquet(f"{base}/src/all")
    once = jobs.once_per_comment(spark.readStream.schema(COMMENTS).parquet(f"{base}/src/*"))
    (once.writeStream.format("parquet").option("path", f"{base}/once").option("checkpointLocation", f"{base}/ckpt")
     .trigger(availableNow=True).start().awaitTermination())
    found = spark.read.parquet(f"{base}/once").select("video_id", "author", "text", "published_at").collect()
    assert rows_of(found) == rows_of(spark.createDataFrame(comments, found[0].__fields__).collect())
    kept = spark.read.format("statestore").load(f"{base}/ckpt").select("key.key_digest").collect()
    assert [len(r.key_digest) for r in kept] == [32] * len(comments)


def test_first_windows_are_served_without_a_shuffle(spark):
    changes = spark.range(4).selectExpr("IF(id = 0, NULL, id) AS k", "id AS until", "id * 2 AS n", "7L AS revision")
    table = mg.merge_windows(jobs.stamped(changes), ["k"], ["n"], "revision")
    assert "Exchange" not in table._jdf.queryExecution().toString()
    assert table.columns == ["k", "until", "n", "created_seq", "updated_seq", "created_at", "updated_at"]
    later = mg.merge_windows(jobs.stamped(changes.where("n < 4").selectExpr("k", "until", "n + 1 AS n", "8L AS revision")), ["k"], ["n"], "revision", table)
    assert rows_of(later.select("k", "n", "created_seq", "updated_seq").collect()) == rows_of(
        spark.createDataFrame([(None, 1, 7, 8), (1, 3, 7, 8), (2, 4, 7, 7), (3, 6, 7, 7)], "k long, n long, created_seq long, updated_seq long").collect())
