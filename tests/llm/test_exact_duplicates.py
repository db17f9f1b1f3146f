"""Equal texts against plain grouping; filters never miss a key of their set."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from clipsense.llm import exact_duplicates as exact
from clipsense.llm.fuse_filter import build_filter

SCHEMA = "doc_id long, text string, text_sha256 string, keep_id long, bucket int"


def grouped(rows):
    """Id, kept id, group size and digest of each row, by grouping in plain Python."""
    texts = defaultdict(list)
    for i, text, *_ in rows:
        texts[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return sorted((i, min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in texts.items() for i in ids)


def found(rows):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows)


def made_up_rows():
    texts = ["a b", "a  b", "a\t\n b", " a b", "a b ", "a b", "A b", "", None, " ", "\n\n", "ünï \x0b x", "long words " * 50_000]
    rows = [(i, t) for i, t in enumerate(texts * 3)] + [(100 + i, f"text {i % 40}") for i in range(400)] + [(900 + i, "hot") for i in range(300)]
    return [(i, t, "clash", -1, 7) for i, t in rows]


@pytest.mark.parametrize("filter_keys", [4, 1 << 17])
def test_groups_equal_plain_grouping(spark, monkeypatch, filter_keys):
    monkeypatch.setattr(exact, "FILTER_KEYS", filter_keys)
    rows = made_up_rows()
    stored = spark.createDataFrame([r for r in rows if r[0] % 3 == 1], SCHEMA)
    batch = spark.createDataFrame([r for r in rows if r[0] % 3 != 1], SCHEMA)
    result = exact.deduplicate(stored, batch).collect()
    assert found(result) == grouped(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in result)


def test_empty_tables_and_repeated_rows(spark):
    none, some = spark.createDataFrame([], SCHEMA), [(1, "x"), (1, "x"), (2, None), (2, "y"), (3, "y")]
    rows = spark.createDataFrame(some, "doc_id long, text string")
    assert exact.deduplicate(none, none).count() == 0
    assert found(exact.deduplicate(none, rows).collect()) == found(exact.deduplicate(rows, none).collect()) == grouped(some)
    assert found(exact.deduplicate(rows, rows).collect()) == grouped(some + some)


def test_rows_without_id_are_kept_only_alone(spark):
    rows = spark.createDataFrame([(None, "x"), (5, "x"), (None, "y")], "doc_id long, text string")
    result = exact.deduplicate(rows, rows.where("text = 'x'")).collect()
    assert sorted((r.text_sha256[:4], r.keep_id, r.group_size) for r in result if r.kept) == sorted(
        [(hashlib.sha256(b"x").hexdigest()[:4], 5, 4)] * 2 + [(hashlib.sha256(b"y").hexdigest()[:4], None, 1)])


def test_equal_digests_of_different_texts_are_not_linked(spark, monkeypatch):
    # Stands in for a collision: all texts get one digest.
    monkeypatch.setattr(exact, "with_text", lambda groups, docs: groups.join(docs.withColumnRenamed("doc_id", "keep_id"), "keep_id")
                        .select("text_sha256", "text"))
    monkeypatch.setattr(exact, "text_digests", lambda docs: docs.selectExpr("doc_id", "'same' AS text_sha256"))
    one, two = (spark.createDataFrame([row], "doc_id long, text string") for row in [(1, "x"), (2, "y")])
    assert [(r.doc_id, r.keep_id) for r in exact.deduplicate(one, two).collect()] == [(1, 1), (2, 2)]


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000, 200_000])
def test_filter_holds_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(-2**63, 2**63 - 1, n)
    made = build_filter(np.concatenate([keys, keys[:3]]))
    assert made.may_hold(keys).all()
    assert made.may_hold(rng.integers(-2**63, 2**63 - 1, 100_000)).mean() < 0.01
