"""Mixing overlapping sources to target weights with a min-cost flow."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clipsense.llm.lineage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: The seeded order of documents is a 63-bit number; its leading bits number this many slices.
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; zero for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], most: float) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes. A source gets at most ``most`` times its size; what it
    can't take is shared among the others by weight, until none is above.
    """
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), order
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total > most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def cheapest_flow(sizes: list[int], members: list[list[int]], quotas: list[int], most: int) -> list[int]:
    """Words to take from each group of documents so that sources fill their quotas.

    Group ``g`` can give its ``sizes[g]`` words up to ``most`` times to any of
    its sources ``members[g]``. The first time costs nothing and each repetition
    costs one more than the last, so words repeat as little as the quotas allow.
    Successive cheapest paths give the largest flow at the least cost.
    """
    start, end = 0, 1 + len(sizes) + len(quotas)
    edges: list[list[int]] = []  # to, capacity left, cost; the reverse edge is next to it
    at: list[list[int]] = [[] for _ in range(end + 1)]

    def edge(a: int, b: int, capacity: int, cost: int) -> None:
        for x, y, left, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            at[x].append(len(edges))
            edges.append([y, left, price])

    for g, size in enumerate(sizes):
        for repeat in range(most):
            edge(start, 1 + g, size, repeat)
        for s in members[g]:
            edge(1 + g, 1 + len(sizes) + s, size * most, 0)
    for s, quota in enumerate(quotas):
        edge(1 + len(sizes) + s, end, quota, 0)
    while True:
        cost, came, queue = {start: 0}, {}, deque([start])
        while queue:
            node = queue.popleft()
            for e in at[node]:
                to, left, price = edges[e]
                if left and cost[node] + price < cost.get(to, 1 << 60):
                    cost[to], came[to] = cost[node] + price, e
                    queue.append(to)
        if end not in cost:
            break
        path, node = [], end
        while node != start:
            path.append(came[node])
            node = edges[came[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    return [sum(edges[e ^ 1][1] for e in at[start] if edges[e][0] == 1 + g and not e % 2) for g in range(len(sizes))]


def seeded_order(seed: int) -> Column:
    """A random but repeatable place for each document."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 11) -> DataFrame:
    """How often to take the documents of each combination of sources.

    ``sized`` has ``doc_id``, ``sources`` (an array, for documents that belong to
    several) and ``size`` in words. Returns one row for each combination, so the
    result is as small as the list of sources: ``sources``; ``source_size`` and
    ``target`` of its first source; ``copies``, how often every document is
    taken; ``cutoff``, the place in the seeded order before which documents are
    taken once more; and ``part``, the share taken of the document at that place.
    """
    slice_of = F.shiftright("place", 63 - SLICE_BITS)
    placed = sized.select("sources", "size", seeded_order(seed).alias("place")).withColumn("slice", slice_of)
    slices = saved(placed.groupBy("sources", "slice").agg(F.sum("size").alias("size")))
    groups = slices.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    keys = [tuple(g.sources) for g in groups]
    sizes: dict[str | None, int] = {}
    for key, g in zip(keys, groups):
        for s in key:
            sizes[s] = sizes.get(s, 0) + g.size
    # A document of several sources counts once in what is to be shared.
    scale = sum(g.size for g in groups) / max(1, sum(sizes.values()))
    targets = {s: t * scale for s, t in source_targets(sizes, weights, most / max(scale, 1e-12)).items()}
    names = list(sizes)
    flow = cheapest_flow([g.size for g in groups], [[names.index(s) for s in key] for key in keys],
                         [round(targets[s]) for s in names], most)
    rows = [(list(key), sizes[key[0]], float(targets[key[0]]), *(divmod(words, g.size) if g.size else (0, 0)))
            for key, g, words in zip(keys, groups, flow) if key]
    schema = T.StructType([T.StructField("sources", sized.schema["sources"].dataType), T.StructField("source_size", T.LongType()),
                           T.StructField("target", T.DoubleType()), T.StructField("copies", T.LongType()),
                           T.StructField("rest", T.LongType())])
    plan = sized.sparkSession.createDataFrame(rows, schema)
    # The slice in which the remaining words run out, and then the place within it.
    running = Window.partitionBy("sources").orderBy("slice")
    edge = (slices.join(F.broadcast(plan), "sources").withColumn("past", F.sum("size").over(running))
            .where("past >= rest AND past - size < rest AND rest > 0")
            .select("sources", "slice", (F.col("rest") - F.col("past") + F.col("size")).alias("need")))
    inside = Window.partitionBy("sources").orderBy("place")
    cutoff = (placed.join(F.broadcast(edge), ["sources", "slice"]).groupBy("sources", "need", "place")
              .agg(F.sum("size").alias("size")).withColumn("past", F.sum("size").over(inside))
              .where("past >= need AND past - size < need")
              .select("sources", F.col("place").alias("cutoff"),
                      ((F.col("need") - F.col("past") + F.col("size")) / F.col("size")).alias("part")))
    return (plan.join(cutoff, "sources", "left").drop("rest")
            .fillna({"cutoff": -1, "part": 0.0}))


def sources_of(docs: DataFrame) -> Column:
    """A document's sources, each once and in one order; a null stands for none."""
    if not isinstance(docs.schema["source"].dataType, T.ArrayType):
        return F.array("source")
    return F.when(F.size("source") > 0, F.array_sort(F.array_distinct("source"))).otherwise(F.array(F.lit(None)))


def sized_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", sources_of(docs).alias("sources"), word_count(F.col("text")).alias("size"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 11) -> DataFrame:
    """Take documents so that each source supplies its target number of words.

    Reads ``doc_id``, ``text`` and ``source``, a name or an array of the names of
    all sources a document belongs to. Returns one row for each input row:
    ``doc_id``, ``size`` in words, ``source_size`` and ``target`` of its first
    source by name, and ``taken``, the words the mix takes, repeats counted. One
    document at most per combination of sources is taken in part, where the
    words wanted of it are reached. Documents without a source form
    a source of their own. Null and empty texts have size zero and give nothing.
    Rows that share a ``doc_id`` share their place in the seeded order. Reruns
    give the same result.
    """
    sized = saved(sized_documents(docs))
    plan = mixing_plan(sized, weights, most, seed)
    place = seeded_order(seed)
    more = F.when(place < F.col("cutoff"), F.col("size")).when(
        place == F.col("cutoff"), F.round(F.col("size") * F.col("part")).cast("long")).otherwise(F.lit(0))
    return sized.join(F.broadcast(plan), "sources").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + more).alias("taken"))


def repeat_to_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 11) -> DataFrame:
    """The mixed corpus: whole documents with all their columns, repeated as the plan says.

    ``source`` is a name or an array of names, as for ``mix_sources``. The
    document at which a source reaches its target is taken if at least half of it
    is wanted. Texts are not shuffled: the plan is small and each row
    follows it where it is read.
    """
    plan = mixing_plan(saved(sized_documents(docs)), weights, most, seed)
    plan = plan.select(F.col("sources").alias("plan_sources"), F.struct("copies", "cutoff", "part").alias("mixing_plan"))
    place = seeded_order(seed)
    once_more = (place < F.col("mixing_plan.cutoff")) | ((place == F.col("mixing_plan.cutoff"))
                                                         & (F.col("mixing_plan.part") >= 0.5))
    copies = (F.col("mixing_plan.copies") + once_more.cast("long")).cast("int")
    return (docs.join(F.broadcast(plan), sources_of(docs) == F.col("plan_sources"))
            .where((copies > 0) & F.col("text").rlike(WORD))
            .withColumn("mixing_copy", F.explode(F.array_repeat(F.lit(1), copies))).select(docs.columns))
