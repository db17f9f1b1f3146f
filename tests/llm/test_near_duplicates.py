"""SimHash groups and vector links against brute force; components of hard graphs."""

import numpy as np
import pytest
import xxhash

from clipsense.llm.components import connected_components
from clipsense.llm.near_vectors import near_duplicate_vectors
from clipsense.llm.simhash import band_masks, near_duplicate_documents, one_of_each_group, tree_pairs


def smallest_reachable(ids, linked):
    """The smallest id in each row's component, by repeated minimum over links."""
    found = np.array(ids)
    while True:
        new = np.array([found[row].min() for row in linked])
        if (new == found).all():
            return found.tolist()
        found = new


def simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    ones = [0] * 64
    for s in shingles:
        for bit in range(64):
            ones[bit] += xxhash.xxh64_intdigest(s, 42) >> bit & 1
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))


def made_up_texts():
    rng = np.random.default_rng(3)
    words = ["w%d" % i for i in range(300)]
    base = [" ".join(rng.choice(words, 400)) for _ in range(12)]
    near = [t.replace(t.split()[k], "changed", 1) for t in base[:6] for k in (5, 200)]
    return base + near + [base[0], base[0].upper(), "one two", "ONE  two", None, "", " \t\n", "Ünï cödé"] + ["copy " * 9] * 30


def test_simhash_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_documents(docs).collect()}
    prints = np.array([simhash(t) for t in texts], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    wanted = smallest_reachable(range(len(texts)), linked)
    assert found == {i: (int(p), c) for i, (p, c) in enumerate(zip(prints, wanted))}
    assert sorted(r.doc_id for r in one_of_each_group(docs).collect()) == sorted(set(wanted))


@pytest.mark.parametrize("bits", [64, 12])
def test_vantage_point_tree_finds_every_pair(bits):
    rng = np.random.default_rng(bits)
    points = rng.integers(0, 2**bits - 1, 1500, dtype=np.uint64, endpoint=True)
    points[500:700] = points[:200] ^ np.uint64(0b1011)
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 4
    rows = np.arange(len(points))
    inside = {(min(a, b), max(a, b)) for i, j in tree_pairs(points, rows, None, 4) for a, b in zip(i.tolist(), j.tolist())}
    assert inside == {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))) if i < j}
    across = [p for i, j in tree_pairs(points, rows[:600], rows[600:], 4) for p in zip(i.tolist(), j.tolist())]
    assert len(across) == len(set(across)) == near[:600, 600:].sum()


@pytest.mark.parametrize("n", [10, 10**7, 10**10])
def test_any_four_changed_bits_leave_a_band_equal(n):
    masks, rng = band_masks(n, 4), np.random.default_rng(1)
    for _ in range(300):
        changed = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(mask & changed == 0 for mask in masks)


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5), (7, 200), (200, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 400)]}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(900, 24))
    near = base[:300] + rng.normal(size=(300, 24)) * rng.uniform(0.01, 0.5, (300, 1))
    crowd = base[0] + rng.normal(size=(200, 24)) * 0.03
    rows = np.vstack([base, near, crowd, base[:50], base[50:60] * 3]).astype(np.float32)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    vectors = rows.tolist() + odd
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in near_duplicate_vectors(table, cell_rows=40, tile_rows=100).collect()}
    units = rows.astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cosine = units @ units.T
    linked = cosine >= 0.95
    wanted = smallest_reachable(range(len(rows)), linked)
    missed = sum(abs(found[i].n_links - (linked[i].sum() - 1)) for i in range(len(rows)))
    assert missed <= 0.001 * linked.sum()
    assert sum(found[i].component_id != c for i, c in enumerate(wanted)) <= 2
    last = len(rows)
    assert [found[last + i].n_links for i in range(8)] == [0] * 6 + [1, 1]
    assert [found[last + i].component_id - last for i in range(8)] == [0, 1, 2, 3, 4, 5, 6, 6]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
