"""Compacting the message feed, against plain Python. All messages are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from clipsense.plans import ingest
from clipsense.sources.feed import compact_archive, decode_messages
from tests.conftest import data_dir

MESSAGES = "topic string, kafka_partition int, msg_offset long, msg_time timestamp, value string"


def test_each_message_is_kept_on_its_first_day(spark, tmp_path):
    day, one, two = dt.datetime(2026, 3, 2, 23, 59, 59), '{"textDisplay": "a", "video_id": "v"}', '{"textDisplay":"a", "video_id": "v"}'
    rows = [("comments", 0, 5, day + dt.timedelta(days=2), one), ("comments", 1, 7, day, one), ("comments", 2, 1, day, one),
            ("comments", 0, 1, day + dt.timedelta(seconds=1), two), ("videos", 0, 1, day, one), ("other", 0, 1, day, one),
            ("comments", 0, 2, day, None), ("comments", 0, 3, day, '{"textDisplay": "a'), ("comments", 0, 4, day, "[]")]
    feed = spark.createDataFrame(rows, MESSAGES)
    kept = []
    for run in ("one", "two"):
        compact_archive(feed.repartition(3), str(tmp_path / run))
        found = spark.read.parquet(str(tmp_path / run / "comments"))
        kept.append(sorted((r.kafka_partition, r.msg_offset, str(r.day), r.copies, r.text) for r in found.collect()))
    assert kept[0] == kept[1] == [(0, 1, "2026-03-03", 1, "a"), (1, 7, "2026-03-02", 3, "a")]
    assert set(found.columns) == {*decode_messages(feed, "comments")[0].columns, "day", "copies"}
    assert spark.read.parquet(str(tmp_path / "one" / "videos")).count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_and_copies_add_up_to_the_messages(spark, folder):
    feed = spark.read.parquet(f"{data_dir(folder)}/feed_messages.parquet")
    days, wanted = defaultdict(list), defaultdict(lambda: [0, 0])
    for topic in ("comments", "transcripts", "videos"):
        good = decode_messages(feed, topic, "msg_time", "value")[0].selectExpr("value", "date_format(msg_time, 'yyyy-MM-dd') AS day")
        for r in good.collect():
            days[topic, r.value].append(r.day)
    for (topic, _), sent in days.items():
        wanted[topic, min(sent)][0] += 1
        wanted[topic, min(sent)][1] += len(sent) - 1
    found = ingest.compact_feed_archive(spark, data_dir(folder)).collect()
    assert {(r.topic, str(r.day)): [r.records, r.copies_removed] for r in found} == wanted and len(found) == len(wanted)
