"""Discussions and influence against plain-Python versions. All comments and replies are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clipsense.operators.audiences import capture_engagement, channel_audience_overlap
from clipsense.operators.discussions import comment_threads, commenter_influence, reply_depths, reply_links

REPLIES = "reply_id long, parent_seq long, parent_reply_id long, author string, text string"
CAPTURES = "seq long, captured_at timestamp, video_id string, author string, text string, published_at timestamp, like_count int"
DAY = dt.datetime(2026, 3, 2)


def made_up_replies(count: int, seed: int = 3) -> list[tuple]:
    """Answers to comments and to earlier or later replies, so chains, circles and missing parents all occur."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        kind, author = rng.random(), rng.choice(["ann", "bob", "Bob", "cem", "dee", "eve", None])
        parent = max(0, i - rng.randint(1, 4)) if kind < 0.8 else rng.randint(0, count + 20)
        direct = kind < 0.15
        rows.append((i, rng.choice([1, 2, 3, 99]) if direct or kind > 0.95 else None, None if direct else parent, author,
                     rng.choice(["good", "bad", "x", None])))
    return rows + [(count + 100, None, None, "ann", "no parent"), (count + 101, 1, count + 101, "bob", "answers itself")]


def climb(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Comment row and depth of each reply, followed link by link."""
    parents, found = {r[0]: (r[1], r[2]) for r in rows}, {}
    for reply in parents:
        at, steps, seen = reply, 1, set()
        while at in parents and at not in seen and parents[at][1] is not None:
            seen.add(at)
            at, steps = parents[at][1], steps + 1
        if at in parents and at not in seen and parents[at][0] is not None:
            found[reply] = parents[at][0], steps
    return found


@pytest.mark.parametrize("count", [0, 1, 60, 400])
def test_replies_reach_their_comment_at_any_depth(spark, count):
    rows = made_up_replies(count)
    rows += [(5000 + i, 7 if i == 0 else None, 4999 + i if i else None, "ann", "deep") for i in range(70)]
    found = {r.reply_id: (r.top_seq, r.depth) for r in reply_depths(spark.createDataFrame(rows, REPLIES)).collect()}
    assert found == climb(rows) and found[5069] == (7, 70)


def test_threads_gather_under_merged_comments(spark):
    # Rows 1 and 2 are one comment captured twice; row 3 has no author, publish time or text.
    captures = [(2, DAY, "v", "ann", "good", DAY, 1), (1, DAY, "v", "ann", "good", DAY, 0), (3, DAY, "w", None, None, None, None)]
    rows, lexicon = made_up_replies(300), [("good", "polarity", 0.5), ("bad", "polarity", -0.7)]
    got = comment_threads(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(rows, REPLIES),
                          spark.createDataFrame(lexicon, "term string, kind string, weight double")).collect()
    score, comment = {"good": 0.5, "bad": -0.7}, {1: 1, 2: 1, 3: 3}
    about, threads = {r[0]: r for r in rows}, defaultdict(list)
    for reply, (seq, depth) in climb(rows).items():
        if seq in comment:
            threads[comment[seq]].append((depth, about[reply][3], score.get(about[reply][4], 0)))
    wanted = {first: (len(t), max(d for d, _, _ in t), len({a for _, a, _ in t} - {None}), pytest.approx(sum(s for _, _, s in t) / len(t)))
              for first, t in threads.items()}
    assert {r.first_seq: (r.replies, r.depth, r.repliers, r.avg_reply_score) for r in got} == wanted
    assert {(r.first_seq, r.video_id, r.comment_score) for r in got} == {(1, "v", 0.5), (3, "w", 0.0)}


def exact_shares(links: Counter) -> dict[str, float]:
    """Long-run shares by solving the linear equations of the walk."""
    names = sorted({a for pair in links for a in pair})
    step = np.full((len(names), len(names)), 0.0)
    for (a, b), n in links.items():
        step[names.index(a), names.index(b)] = n
    out = step.sum(1, keepdims=True)
    step = np.where(out > 0, 0.85 * step / np.where(out > 0, out, 1) + 0.15 / len(names), 1 / len(names))
    system = np.vstack([step.T - np.eye(len(names)), np.ones(len(names))])
    return dict(zip(names, np.linalg.lstsq(system, np.array([0.0] * len(names) + [1.0]), rcond=None)[0]))


@pytest.mark.parametrize("shape", ["chain", "circle", "star", "triangle", "mixed"])
def test_influence_is_the_share_of_an_endless_walk(spark, shape):
    rng = random.Random(5)
    pairs = {"chain": [(f"a{i}", f"a{i + 1}") for i in range(12)], "circle": [("a", "b"), ("b", "a"), ("c", "a")],
             "star": [(f"fan{i}", "star") for i in range(300)] + [("star", "fan1"), ("fan1", "friend")],
             "triangle": [(f"fan{i}", "a") for i in range(200)] + [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")],
             "mixed": [(f"p{rng.randint(0, 30)}", f"p{rng.randint(0, 9)}") for _ in range(400)]}[shape]
    links = Counter((a, b) for a, b in pairs if a != b)
    rows = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "author string, to string, links long")
    found = commenter_influence(rows).collect()
    received = Counter()
    for (_, b), n in links.items():
        received[b] += n
    assert {r.author: r.influence for r in found} == pytest.approx(exact_shares(links), rel=1e-3)
    assert all(r.replies_received == received[r.author] for r in found)
    assert sum(r.influence for r in found) == pytest.approx(1)


def test_links_need_two_different_known_authors(spark):
    captures = [(1, DAY, "v", "ann", "x", DAY, 0), (2, DAY, "v", None, "x", DAY, 0)]
    replies = [(10, 1, None, "bob", ""), (11, 1, None, "ann", ""), (12, 2, None, "bob", ""), (13, None, 10, "ann", ""), (14, None, 10, None, ""),
               (15, None, 99, "ann", ""), (16, 1, 14, "ann", ""), (17, 1, None, "bob", ""), (18, None, None, "bob", ""), (19, 8, None, "bob", "")]
    links = reply_links(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(replies, REPLIES))
    assert {tuple(r) for r in links.collect()} == {("bob", "ann", 2), ("ann", "bob", 1)}
    assert commenter_influence(links.where("false")).count() == 0


def test_engagement_uses_the_latest_record_even_without_views(spark):
    def at(hour):
        return DAY + dt.timedelta(hours=hour)

    captures = [(1, at(2), "v", "ann", "hi", DAY, 3), (2, at(2), "v", "ann", "hi", DAY, 5), (3, at(2), "v", None, None, None, None),
                (4, at(5), "v", "ann", "hi", DAY, None), (5, at(9), "v", "bob", "x", DAY, 1),
                (6, at(0), "v", "bob", "x", DAY, 1), (7, at(3), "w", "bob", "x", DAY, 1)]
    videos = [(1, at(1), "v", "900"), (2, at(2), "v", "1000"), (3, at(2), "v", "2000"), (4, at(4), "v", None), (5, at(8), "v", "99999999999999999999")]
    found = capture_engagement(spark.createDataFrame(captures, CAPTURES),
                               spark.createDataFrame(videos, "seq long, captured_at timestamp, video_id string, view_count string"))
    rows = found.collect()
    assert [(r.video_id, r.comments, r.likes, r.view_count, r.comments_per_1000_views) for r in rows if r.view_count] == [("v", 2, 5, 2000, 1.0)]
    assert sorted((r.video_id, r.comments, r.likes) for r in rows if r.view_count is None) == [
        ("v", 1, 0), ("v", 1, 1), ("v", 1, 1), ("w", 1, 1)]


@pytest.mark.parametrize("block", [2, 256])
def test_audiences_of_busy_authors_overlap_once(spark, block):
    rng = random.Random(8)
    rows = {(f"v{v}", f"a{a}") for v in range(40) for a in range(30) if rng.random() < (0.9 if a < 4 else 0.1)}
    channel = {f"v{v}": f"c{v % 25}" for v in range(38)}
    comments = spark.createDataFrame([*rows, *list(rows)[:20], ("v1", None)], "video_id string, author string")
    got = channel_audience_overlap(comments, spark.createDataFrame(list(channel.items()), "video_id string, channel_id string"), block=block)
    people = defaultdict(set)
    for v, a in rows:
        if v in channel:
            people[channel[v]].add(a)
    wanted = []
    for c in people:
        near = sorted((-len(people[c] & people[o]) / len(people[c] | people[o]), o) for o in people if o != c and people[c] & people[o])
        wanted += [(c, rank, o, len(people[c] & people[o]), pytest.approx(-s)) for rank, (s, o) in enumerate(near[:10], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(wanted, key=lambda r: r[:2])
