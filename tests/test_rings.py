"""Rings of commenters against a plain-Python version. All comments are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from clipsense.operators.rings import coordinated_commenters, linked_groups, meetings

START = dt.datetime(2026, 3, 2)


def plain_groups(links: list[tuple]) -> dict:
    first = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


@pytest.mark.parametrize("links", [[], [("b", "b")], [(f"n{i:03}", f"n{i + 1:03}") for i in range(150)],
                                   [(f"n{i * 37 % 150:03}", f"n{(i + 1) * 37 % 150:03}") for i in range(149)],
                                   [("a", "z"), ("z", "a"), ("q", "z"), ("c", "d"), ("é", "Z")], [("m", f"x{i}") for i in range(40)]])
def test_linked_groups_equal_plain_search(spark, links):
    found = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    wanted = plain_groups([link for link in links if link[0] != link[1]])
    assert len(found) == len(wanted) and {r.node: r.first for r in found} == wanted


def plain_rings(rows: list[tuple]) -> set[tuple]:
    times = defaultdict(lambda: defaultdict(set))
    for video, author, at in rows:
        if author is not None and at is not None:
            times[author][video].add(at)
    met = {(a, b): {v for v in times[a].keys() & times[b].keys()
                    if any(abs(s - t) <= dt.timedelta(minutes=10) for s in times[a][v] for t in times[b][v])}
           for a, b in combinations(sorted(times), 2)}
    partners = {p: on for p, on in met.items() if len(on) >= 3 and 5 * len(on) >= max(len(times[p[0]]), len(times[p[1]]))}
    ring, own, videos = plain_groups(list(partners)), defaultdict(int), defaultdict(set)
    for pair, on in partners.items():
        for author in pair:
            own[author] += 1
            videos[author] |= on
    return {(a, r, list(ring.values()).count(r), own[a], len(videos[a])) for a, r in ring.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rings_equal_plain_search(spark, seed):
    rng, rows = random.Random(seed), []
    for author in [*(f"u{i}" for i in range(60)), None]:  # few hours and videos, so many meet by chance
        for _ in range(rng.choice([2, 4, 8, 30])):
            rows.append((f"v{min(rng.randrange(30), rng.randrange(30))}", author, START + dt.timedelta(seconds=300 * rng.randrange(40))))
    for member in range(6):  # a chain: each follows the one before on three videos, exactly ten minutes later
        for video in range(3 * member, 3 * member + 6):
            rows.append((f"w{video}", f"bot{member}", START + dt.timedelta(minutes=10 * member, seconds=video)))
    rows += [("w1", "bot1", None), *rows[:50]]
    captures = spark.createDataFrame([(i, START + dt.timedelta(days=9), v, a, "x", at, 1) for i, (v, a, at) in enumerate(rows)],
                                     "seq long, captured_at timestamp, video_id string, author string, text string, published_at timestamp, like_count int")
    found, wanted = {tuple(r) for r in coordinated_commenters(captures).collect()}, plain_rings(rows)
    assert found == wanted and ("bot5", "bot0", 6, 1, 3) in found and len(found) > 10


def test_prolific_partners_who_meet_on_busy_videos(spark):
    """Authors of 60 videos need 12 meetings. The first pair has them all on the busiest videos, the second one too few."""
    rows = [(f"busy{v:02}", f"guest{v}-{g}", START + dt.timedelta(hours=g + 5)) for v in range(12) for g in range(4)]
    for pair, meets in (("ab", 12), ("cd", 11)):
        for member, author in enumerate(pair):
            rows += [(f"busy{v:02}", author, START + dt.timedelta(minutes=7 * member + 30 * ord(pair[0]))) for v in range(meets)]
            rows += [(f"{author}{v}", author, START) for v in range(60 - meets)]
    captures = spark.createDataFrame([(i, START + dt.timedelta(days=9), v, a, "x", at, 1) for i, (v, a, at) in enumerate(rows)],
                                     "seq long, captured_at timestamp, video_id string, author string, text string, published_at timestamp, like_count int")
    assert {tuple(r) for r in coordinated_commenters(captures).collect()} == plain_rings(rows) == {("a", "a", 2, 1, 12), ("b", "a", 2, 1, 12)}


def test_wide_cells_find_the_same_meetings(spark):
    rng, within, schema = random.Random(4), 10, "who string, video_id string, stretch long, first long, last long"

    def side() -> list[tuple]:  # some times lie before 1970, many at the edge of a stretch
        times = defaultdict(list)
        for _ in range(150):
            at = 10 * rng.randrange(-15, 15) + rng.choice([0, 0, 4, 9])
            times[rng.choice("pq"), rng.choice(["v", "w", None]), at // within].append(at)
        return [(*key, min(at), max(at)) for key, at in times.items()]

    left, right = side(), side()
    wanted = sorted((a, v, f, g) for a, v, s, f, l in left for b, w, t, g, m in right
                    if a == b and v == w and v is not None and (s == t or abs(s - t) == 1 and max(f, g) - min(l, m) <= within))
    for width in (1, 6):
        met = meetings(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), within, "who", width=width)
        assert sorted(map(tuple, met.select("who", "video_id", "first", "other_first").collect())) == wanted


def test_pairs_that_met_by_chance_are_dropped_before_groups_are_formed(spark, monkeypatch):
    """A comment without a video counts among its author's videos: p then needs four meetings with q, and has three."""
    rows = [(f"v{v}", a, START + dt.timedelta(minutes=m)) for a, m in (("a", 0), ("b", 3), ("p", 900), ("q", 903)) for v in range(3)]
    rows += [(f"p{v}", "p", START) for v in range(12)] + [(None, "p", START), ("v0", "c", START), ("v1", "c", START)]
    captures = spark.createDataFrame([(i, START, v, a, "x", at, 1) for i, (v, a, at) in enumerate(rows)],
                                     "seq long, captured_at timestamp, video_id string, author string, text string, published_at timestamp, like_count int")
    kept = []
    monkeypatch.setattr("clipsense.operators.rings.saved", lambda rows: kept.append(rows.localCheckpoint()) or kept[-1])
    assert {tuple(r) for r in coordinated_commenters(captures).collect()} == {("a", "a", 2, 1, 3), ("b", "a", 2, 1, 3)}
    assert [sorted(r.video_id for r in k.collect()) for k in kept if k.columns == ["a", "b", "video_id"]] == [["v0", "v1", "v2"]]
