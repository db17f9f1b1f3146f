"""Packing and mixing: exact round trips, tight packing, quotas and least repetition."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clipsense.llm.mixing import cheapest_flow, mix_sources, mixing_plan, repeat_to_mix, source_targets
from clipsense.llm.packing import pack_documents, pack_histogram

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_ids_equal_whole_text_tokens(spark):
    texts = ["Hello, World!! it's 3.14", None, "", "naïve café x\x1cy", "é ́a <|endoftext|> End.", "long words " * 90,
             "ΣΑΣ İstanbul ß", "don't. we'll, $$$ a|b *** 'tis", "long words " * 90]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, WORDS, capacity=64).collect()
    tokenizer, wanted = Tokenizer.from_file(WORDS), set()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 64):
            piece = np.array(ids[start:start + 64], "<u4")
            wanted.add((i, start // 64, start, len(piece), zlib.crc32(piece.tobytes())))
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == wanted and len(rows) == len(wanted)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_ids_of_letters_that_change_with_their_case(spark):
    rng = np.random.default_rng(9)
    signs = ["İ", "i\u0307", "ı", "ß", "ẞ", "Σ", "A", "z", "é", "e\u0301", ",", "!", "..", "$", "1", "'s"]
    words = ["SEVGİ,", "VE", "BİLGİ.", *("".join(rng.choice(signs, rng.integers(1, 6))) for _ in range(3000))]
    tokenizer = Tokenizer.from_file(WORDS)
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    sums = {i: zlib.crc32(np.array([*tokenizer.encode(w, add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, w in enumerate(words)}
    assert {r.doc_id: r.ids_crc32 for r in pack_documents(docs, WORDS).collect()} == sums


@pytest.mark.parametrize("kind", ["even", "short", "long", "one length", "few"])
def test_histogram_is_packed_tightly(kind):
    rng, capacity = np.random.default_rng(2), 512
    lengths = {"even": rng.integers(1, 513, 20_000), "short": rng.geometric(0.02, 20_000).clip(1, 512),
               "long": rng.integers(200, 513, 5_000), "one length": np.full(1000, 171), "few": np.array([300, 300, 212, 5])}[kind]
    histogram = np.bincount(lengths, minlength=capacity + 1)
    places = pack_histogram(histogram)
    used, placed = defaultdict(int), defaultdict(int)
    starts = defaultdict(list)
    for n, first, sequence, offset in places.runs:
        starts[n].append((first, sequence, offset))
    for n, runs in starts.items():
        runs.sort()
        assert runs[0][0] == 0
        for (first, sequence, offset), end in zip(runs, [r[0] for r in runs[1:]] + [histogram[n]]):
            for k in range(end - first):
                used[sequence + k] += n
                placed[n] += 1
    assert all(placed[n] == count for n, count in enumerate(histogram) if count)
    assert max(used.values()) <= capacity and len(used) == places.sequences
    lower = max(-(-int(lengths.sum()) // capacity), int((lengths > capacity // 2).sum()))
    if kind == "one length":
        lower = 500  # two pieces of 171 fit, three don't
    assert places.sequences <= lower * 1.02 + 1


def test_targets_share_all_words_and_stop_at_three_times_the_size():
    sizes = {"b": 10, "a": 1000, None: 500, "c": 0}
    targets = source_targets(sizes, (5, 2, 1), 3)
    assert sum(targets.values()) == pytest.approx(1510)
    assert targets["b"] == 30 and targets["c"] == 0
    assert targets["a"] / 5 == pytest.approx(targets[None] / 5)  # the fourth source starts the weights again


def test_flow_uses_shared_documents_before_repeating():
    # Group 0 belongs to source 0, group 1 to both, group 2 to source 1.
    assert cheapest_flow([10, 10, 10], [[0], [0, 1], [1]], [20, 10], 3) == [10, 10, 10]
    assert cheapest_flow([10, 10, 10], [[0], [0, 1], [1]], [30, 0], 3) == [15, 15, 0] or sum(
        cheapest_flow([10, 10, 10], [[0], [0, 1], [1]], [30, 0], 3)) == 30
    assert sum(cheapest_flow([10], [[0]], [100], 3)) == 30


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(0, 60)), str(rng.choice(["a", "a", "a", "b", "ü"])) if i % 7 else None) for i in range(600)]
    rows += [(600, None, "a"), (601, "", None), (3, rows[3][1], rows[3][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert len(found) == len(rows)
    source = {i: s for i, _, s in rows}
    taken, sizes, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        sizes[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
    assert target == pytest.approx(source_targets(dict(sizes), (5, 2, 1), 3))
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    copies = defaultdict(int)
    for r in repeat_to_mix(docs).collect():
        copies[r.source] += len(r.text.split())
    assert all(abs(copies[s] - target[s]) <= 60 for s in target)


def test_documents_of_several_sources_are_planned_together(spark):
    rows = [(i, ["a"] if i % 3 == 0 else ["b"] if i % 3 == 1 else ["a", "b"], 10) for i in range(300)]
    plan = mixing_plan(spark.createDataFrame(rows, "doc_id long, sources array<string>, size long"), (1, 1)).collect()
    assert {tuple(r.sources): r.copies for r in plan} == {("a",): 1, ("b",): 1, ("a", "b"): 1}


def test_documents_of_several_sources_are_selected_for_any_of_them(spark):
    kinds = [["a"], ["b"], ["a", "b"], ["a"], ["b"], ["b", "a", "b"]]
    docs = spark.createDataFrame([(i, "w " * 10, kinds[i % 6]) for i in range(300)], "doc_id long, text string, source array<string>")
    source = {i: kinds[i % 6] for i in range(300)}
    taken = {r.doc_id: r.taken for r in mix_sources(docs, (3, 1)).collect()}
    assert len(taken) == 300
    # Of 3000 words, three quarters are for a, which has 2000, and one quarter for b.
    assert sum(n for i, n in taken.items() if "a" in source[i]) == 2250
    assert sum(n for i, n in taken.items() if "a" not in source[i]) == 750
    copies = [r.source for r in repeat_to_mix(docs, (3, 1)).collect()]
    assert abs(sum("a" in s for s in copies) - 225) <= 2 and abs(sum("a" not in s for s in copies) - 75) <= 1
    loose = spark.createDataFrame([(1, "w w", None), (2, "w w", []), (3, "w w", [None])], docs.schema)
    assert [r.taken for r in mix_sources(loose).collect()] == [2, 2, 2] and repeat_to_mix(loose).count() == 3
