"""Landing files, API pages and feed messages against plain-Python parsing."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from clipsense.plans import ingest
from tests.conftest import data_dir, rows_of

FOLDERS = ["sf0.001", "odd", "sf0.1"]


def iso(text):
    if not isinstance(text, str):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def json_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def json_float(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def text_of(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def first_versions(root, folder, prefix="", suffix=".json"):
    files = pd.read_parquet(f"{root}/landing_files.parquet")
    parent = files["path"].str.rsplit("/", n=1).str[0]
    name = files["path"].str.rsplit("/", n=1).str[-1]
    chosen = files[(parent == folder) & name.str.startswith(prefix) & name.str.endswith(suffix)]
    return chosen.sort_values("modified_at").groupby("path", as_index=False).first()


def records(content):
    try:
        doc = json.loads(content)
    except (ValueError, TypeError):
        return None
    if isinstance(doc, dict):
        return [doc]
    if isinstance(doc, list):
        return doc
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_land_comment_files(spark, folder):
    root = data_dir(folder)
    want = []
    for _, f in first_versions(root, "landing/comments").iterrows():
        for r in records(f["content"]) or []:
            r = r if isinstance(r, dict) else {}
            want.append((f["path"], text_of(r.get("textDisplay")), text_of(r.get("authorDisplayName")),
                         text_of(r.get("video_id")), iso(r.get("publishedAt")), json_int(r.get("likeCount"))))
    assert rows_of(ingest.land_comment_files(spark, root).collect()) == rows_of(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_land_transcript_files(spark, folder):
    root = data_dir(folder)
    want = []
    for _, f in first_versions(root, "landing/transcripts").iterrows():
        for r in records(f["content"]) or []:
            r = r if isinstance(r, dict) else {}
            want.append((f["path"], text_of(r.get("text")), json_float(r.get("start")),
                         json_float(r.get("duration")), text_of(r.get("video_id"))))
    assert rows_of(ingest.land_transcript_files(spark, root).collect()) == rows_of(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_land_video_files(spark, folder):
    root = data_dir(folder)
    want = []
    for _, f in first_versions(root, "landing/videos").iterrows():
        for r in records(f["content"]) or []:
            r = r if isinstance(r, dict) else {}
            tags = r.get("snippet_tags")
            want.append((f["path"], text_of(r.get("id")), iso(r.get("snippet_publishedAt")),
                         *[text_of(r.get(k)) for k in ["snippet_channelId", "snippet_title", "snippet_description",
                                                        "snippet_channelTitle", "snippet_categoryId"]],
                         tuple(text_of(t) for t in tags) if isinstance(tags, list) else None,
                         *[text_of(r.get(k)) for k in ["statistics_viewCount", "statistics_likeCount",
                                                        "statistics_favoriteCount", "statistics_commentCount"]]))
    assert rows_of(ingest.land_video_files(spark, root).collect()) == rows_of(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_page_comments(spark, folder):
    root = data_dir(folder)
    want = []
    for _, f in first_versions(root, "landing/api", "comments_").iterrows():
        try:
            page = json.loads(f["content"])
        except ValueError:
            continue
        if not isinstance(page, dict):
            continue
        for item in page.get("items") or []:
            s = (((item or {}).get("snippet") or {}).get("topLevelComment") or {}).get("snippet") or {}
            want.append((f["path"], page.get("video_id"), iso(page.get("captured_at")), s.get("textDisplay"),
                         s.get("authorDisplayName"), iso(s.get("publishedAt")), json_int(s.get("likeCount"))))
    assert rows_of(ingest.extract_page_comments(spark, root).collect()) == rows_of(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unnest_video_pages(spark, folder):
    root = data_dir(folder)
    want = []
    for _, f in first_versions(root, "landing/api", "videos_page_").iterrows():
        try:
            page = json.loads(f["content"])
        except ValueError:
            continue
        if not isinstance(page, dict):
            continue
        for item in page.get("items") or []:
            sn, st = item.get("snippet") or {}, item.get("statistics") or {}
            tags = sn.get("tags")
            want.append((f["path"], item.get("id"), iso(sn.get("publishedAt")), sn.get("channelId"), sn.get("title"),
                         sn.get("description"), sn.get("channelTitle"), text_of(sn.get("categoryId")),
                         tuple(tags) if isinstance(tags, list) else None,
                         *[text_of(st.get(k)) for k in ["viewCount", "likeCount", "favoriteCount", "commentCount"]]))
    assert rows_of(ingest.unnest_video_pages(spark, root).collect()) == rows_of(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_feed_messages(spark, folder):
    root = data_dir(folder)
    msgs = pd.read_parquet(f"{root}/feed_messages.parquet")
    want = []
    for _, m in msgs[msgs["topic"] == "comments"].iterrows():
        try:
            r = json.loads(m["value"]) if m["value"] is not None else None
        except ValueError:
            r = None
        if not isinstance(r, dict):
            continue
        want.append((int(m["kafka_partition"]), int(m["msg_offset"]), text_of(r.get("textDisplay")),
                     text_of(r.get("authorDisplayName")), text_of(r.get("video_id")), iso(r.get("publishedAt")),
                     json_int(r.get("likeCount"))))
    assert rows_of(ingest.decode_feed_messages(spark, root).collect()) == rows_of(want)


def test_encode_round_trip(spark):
    from clipsense.plans.inputs import Inputs
    from clipsense.sources.feed import decode_records

    enriched = ingest.enriched_rows(Inputs(spark, data_dir("odd")))
    encoded = ingest.encode_feed_messages(spark, data_dir("odd"))
    back = decode_records(encoded, enriched.schema)
    assert rows_of(back.collect()) == rows_of(enriched.collect())


def test_archive_feed_topics(spark):
    root = data_dir("sf0.001")
    msgs = pd.read_parquet(f"{root}/feed_messages.parquet")
    want = []
    for topic in ["comments", "transcripts", "videos"]:
        ok = bad = 0
        for v in msgs[msgs["topic"] == topic]["value"]:
            try:
                r = json.loads(v) if v is not None else None
            except ValueError:
                r = None
            ok, bad = (ok + 1, bad) if isinstance(r, dict) else (ok, bad + 1)
        want.append((topic, ok, bad))
    assert rows_of(ingest.archive_feed_topics(spark, root).collect()) == rows_of(want)


def test_transcript_pages_feed_segment_extraction(spark):
    from clipsense.operators.captures import extract_segments
    from clipsense.sources.landing import transcript_page_captures

    root = data_dir("sf0.1")
    want = []
    pages = []
    for _, f in first_versions(root, "landing/api", "transcript_").iterrows():
        try:
            page = json.loads(f["content"])
        except ValueError:
            continue
        if isinstance(page, dict) and isinstance(page.get("segments"), list):
            pages.append((iso(page.get("captured_at")), f["path"], page))
    chosen = {}
    for cap, path, page in pages:
        if page.get("lang") in ("en", "en-US"):
            rank = (cap, page["lang"] == "en", path)
            if page["video_id"] not in chosen or rank > chosen[page["video_id"]][0]:
                chosen[page["video_id"]] = (rank, page)
    for vid, (_, page) in chosen.items():
        for i, s in enumerate(page["segments"]):
            want.append((vid, page["lang"], i, s.get("text"), json_float(s.get("start")), json_float(s.get("duration"))))
    caps = transcript_page_captures(ingest._files(spark, root))
    got = extract_segments(caps).select("video_id", "lang", "seg_index", "text", "start", "duration")
    assert len(want) > 0
    assert rows_of(got.collect()) == rows_of(want)


def test_preview_stream_memory_sink(spark):
    from clipsense.sources.tables import read_table_stream
    from clipsense.streaming.jobs import preview_stream

    q = preview_stream(read_table_stream(spark, data_dir("sf0.001"), "watch_terms"), sink="memory",
                       name="watch_preview")
    q.processAllAvailable()
    q.stop()
    assert spark.table("watch_preview").count() == len(pd.read_parquet(f"{data_dir('sf0.001')}/watch_terms.parquet"))


# Deliberately broken text, made up for this test.
NOT_JSON = ['{"textDisplay":"x"} trailing', '{"textDisplay":"x"}}', '{"textDisplay":"x"}{"textDisplay":"y"}', "{'textDisplay':'x'}",
            '{"textDisplay":"a\tb"}', '{"textDisplay":"x"', "", None, "null", '[{"textDisplay":"x"}] junk']


def test_only_whole_json_is_read(spark):
    from clipsense.sources.feed import decode_messages
    from clipsense.sources.landing import land_records

    good = ['{"textDisplay":"x"}', ' {"textDisplay":"it\'s {}", "more":[1,{"a":null}]}\n', '{}']
    rows = [("comments", 0, i, v) for i, v in enumerate(good + NOT_JSON + ["[1]", "5"])]
    feed = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, value string")
    typed, rejects = decode_messages(feed, "comments")
    assert sorted(r.msg_offset for r in typed.collect()) == [0, 1, 2]
    assert rejects.count() == len(NOT_JSON) + 2
    contents = good + ['[{"textDisplay":"a"},1,{"textDisplay":"b"}]', "[]"] + [v for v in NOT_JSON if v is not None]
    files = spark.createDataFrame([(f"landing/comments/{i}.json", v) for i, v in enumerate(contents)], "path string, content string")
    records, bad = land_records(files.selectExpr("path", "timestamp'2026-03-01' AS modified_at", "content"), "comments")
    assert sorted((r.path[17:-5], r.text) for r in records.collect() if r.text) == [
        ("0", "x"), ("1", "it's {}"), ("3", "a"), ("3", "b")]
    assert bad.count() == len(NOT_JSON) - 1
