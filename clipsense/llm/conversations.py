"""Cheapest repairs of conversations with missing, repeated, blank or cut-off messages."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clipsense.llm.lineage import saved

#: What may follow what: the state after each role, from the start (0), a system (1), a user (2) or an assistant message (3).
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: A conversation may end before its first message or after an assistant's.
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")
INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
#: Messages that are repaired together. Longer conversations are put together from such pieces.
PIECE = 256

STEP = [("piece", pa.int64()), ("entry", pa.int32()), ("edits", pa.string())]
SPAN = [("entry", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]
PIECES = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("pattern", pa.string()), ("ends", pa.string()),
                    ("illegal", pa.int64()), ("spans", pa.list_(pa.struct(SPAN))), ("messages", pa.list_(pa.string()))])
PATHS = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("illegal", pa.int64()), ("steps", pa.list_(pa.struct(STEP)))])
EDITED = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("place", pa.int32()), ("message", pa.string()),
                    ("new_role", pa.string())])


class Repair(NamedTuple):
    """Faults, cost and edits of each conversation, and the messages of the repaired ones."""

    summary: DataFrame
    messages: DataFrame


@lru_cache(1 << 16)
def lightest(pattern: str, entry: int) -> dict[int, tuple[int, str]]:
    """Cost and edits of the cheapest repair of a piece for each state that it can end in.

    ``pattern`` has one letter for each message: the initial of its role, in upper
    case if its text is cut off, or ``-`` if it must go. An item is a place in the
    pattern with a state, and each edit deduces one item from another. Items are
    taken from the agenda by (cost, edits). Every edit adds to both, so an item's
    first value is its least and is final (Knuth, "A Generalization of Dijkstra's
    Algorithm", 1977).
    """
    agenda, final = [(0, "", 0, entry)], {}
    while agenda:
        cost, edits, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final[at, state] = cost, edits
        found = [(INSERT, "I", at, FOLLOWS.get((state, role))) for role in ROLES]
        if at < len(pattern):
            found.append((DELETE, "D", at + 1, state))
            if (letter := pattern[at]) != "-":
                more = CUT_OFF if letter.isupper() else 0
                found.append((more, "K", at + 1, FOLLOWS.get((state, letter.lower()))))
                found += [(REROLE + more, "R", at + 1, FOLLOWS.get((state, role))) for role in ROLES]
        for price, edit, to, after in found:
            if after is not None and (to, after) not in final:
                heappush(agenda, (cost + price, edits + edit, to, after))
    return {state: value for (at, state), value in final.items() if at == len(pattern)}


def keyed(rows: DataFrame) -> DataFrame:
    """Messages with null role or text as empty, a digest of the text and one of the whole row."""
    filled = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return (filled.withColumn("said", F.sha2("text", 256))
            .withColumn("message", F.sha2(F.to_json(F.struct("conv_id", "turn", "role", "said")), 256)))


def judged(rows: DataFrame) -> DataFrame:
    """Each distinct message of a turn with its number of copies and its fault, without its text.

    ``first`` is 1 where no earlier message of the conversation has this role and
    text. Copies and first turns are both aggregated before they are shuffled, and meet in a
    second aggregate, so neither a much repeated message nor a long conversation
    gathers in one task.
    """
    ending = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), F.lit(1))
    said = ["conv_id", "role", "said", "blank", "cut_off"]
    distinct = (keyed(rows).withColumn("blank", ending == "").withColumn("cut_off", ~ending.isin(".", "!", "?"))
                .groupBy(*said, "turn", "message").agg(F.count(F.lit(1)).alias("copies"), F.lit(0).alias("first")))
    firsts = (distinct.groupBy(*said).agg(F.min(F.struct("turn", "message")).alias("at"))
              .select(*said, "at.*", F.lit(0).cast("long").alias("copies"), F.lit(1).alias("first")))
    return (distinct.unionByName(firsts).groupBy(*said, "turn", "message")
            .agg(F.sum("copies").alias("copies"), F.max("first").alias("first")))


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def cut(rows: Iterator[dict]) -> Iterator[dict]:
    """One conversation's messages as patterns of bounded length, in order."""
    made = {"pattern": "", "initials": "", "messages": []}
    for row in rows:
        letter, copies = row["letter"], row["copies"]
        if letter != "-":
            made["messages"].append(row["message"])
        while copies:
            taken = min(copies, PIECE - len(made["pattern"]))
            made["pattern"] += letter + "-" * (taken - 1)
            made["initials"] += row["initial"] * taken
            letter, copies = "-", copies - taken
            if len(made["pattern"]) == PIECE:
                yield made
                made = {"pattern": "", "initials": "", "messages": []}
    if made["pattern"]:
        yield made


def repaired_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of sorted messages with their cheapest repairs from every state that they can be entered in."""
    number = TaskContext.get().partitionId() << 32
    for nth, (conversation, rows) in enumerate(groupby(each_row(batches), itemgetter("conv_id"))):
        entries = range(4) if nth == 0 else [0]  # a task's first conversation may have begun in the task before
        for made in cut(rows):
            initials = made.pop("initials")
            spans = [{"entry": entry, "end": end, "cost": cost, "edits": edits}
                     for entry in entries for end, (cost, edits) in lightest(made["pattern"], entry).items()]
            made |= {"conv_id": conversation, "piece": number, "ends": initials[0] + initials[-1], "spans": spans,
                     "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))}
            yield pa.RecordBatch.from_pylist([made], PIECES)
            number, entries = number + 1, range(4)


def cheapest_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each conversation's pieces together.

    Two repairs that end in the same state are compared by what follows their
    common beginning, so long conversations don't slow the comparison down.
    """
    for conversation, rows in groupby(each_row(batches), itemgetter("conv_id")):
        live, illegal, last = {0: (0, "", None)}, 0, ""
        for row in rows:
            illegal += row["illegal"] + bool(last and last + row["ends"][0] not in LEGAL)
            last, after = row["ends"][1], {}
            for span in row["spans"]:
                if span["entry"] in live:
                    cost, edits, path = live[span["entry"]]
                    step = {"piece": row["piece"], "entry": span["entry"], "edits": span["edits"]}
                    new = cost + span["cost"], edits + span["edits"], (path, step)
                    if span["end"] not in after or new[:2] < after[span["end"]][:2]:
                        after[span["end"]] = new
            shared = len(commonprefix([edits for _, edits, _ in after.values()]))
            live = {end: (cost, edits[shared:], path) for end, (cost, edits, path) in after.items()}
        cost, _, path = min((live[end] for end in ENDS if end in live), key=itemgetter(0, 1))
        steps = []
        while path:
            path, step = path
            steps.append(step)
        yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "cost": cost, "illegal": illegal, "steps": steps[::-1]}], PATHS)


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The messages that a piece's edits leave, with a new role where it changes, and the inserted ones."""
    for row in each_row(batches):
        state, letters, messages, left = row["entry"], iter(row["pattern"]), iter(row["messages"]), []
        for edit in row["edits"]:
            letter = next(letters) if edit != "I" else "-"
            message = next(messages) if letter != "-" else None
            if edit != "D":
                role = letter.lower() if edit == "K" else next(r for r in ROLES if (state, r) in FOLLOWS)
                state = FOLLOWS[state, role]
                left.append({"conv_id": row["conv_id"], "piece": row["piece"], "place": len(left), "message": message,
                             "new_role": None if edit == "K" else ROLES[role]})
        if left:
            yield pa.RecordBatch.from_pylist(left, EDITED)


def repair_conversations(rows: DataFrame) -> Repair:
    """Turn every conversation into an optional system message and then pairs of user and assistant messages.

    Reads ``conv_id``, ``turn`` (long), ``role`` and ``text``. Messages are taken by
    turn, nulls first, then by role and a hash of the text. A message is blank if its text
    has no character beside ASCII white space, otherwise a duplicate if its role
    and text came earlier in the conversation, otherwise truncated if its last
    character isn't ``.``, ``!`` or ``?``. Blank and duplicate messages are deleted;
    keeping (K), renaming the role of (R), deleting (D) or inserting (I) others is
    chosen so that the whole costs least, ties by the letters. A null role or text counts as
    empty, a null ``conv_id`` as one more conversation. An empty table gives empty results.

    ``summary`` has a row for each conversation: ``gaps`` between its turns, ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles don't belong
    together), ``cost`` and ``audit``, the letters of its edits. ``messages`` has the
    repaired messages, in the order of ``piece`` and ``place``.

    Messages are sorted over all tasks without their texts, so a long
    conversation is repaired in many pieces; only its edits meet in one row.
    """
    marks = saved(judged(rows))
    good = ~F.col("blank") & (F.col("first") == 1)
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    order = ["conv_id", "turn", "role", "said"]
    parts = saved(marks.select(*order, "message", "copies", initial.alias("initial"),
                               F.when(~good, "-").when(F.col("cut_off"), F.upper(letter)).otherwise(letter).alias("letter"))
                  .repartitionByRange(*order).sortWithinPartitions(*order).drop("turn", "role", "said")
                  .mapInArrow(repaired_pieces, from_arrow_schema(PIECES)))
    paths = saved(parts.select("conv_id", "piece", "ends", "illegal", "spans").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
                  .mapInArrow(cheapest_paths, from_arrow_schema(PATHS)))
    faults = marks.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("copies") - F.col("first")).otherwise(0)).alias("duplicate"),
        F.count_if(good & F.col("cut_off")).alias("truncated"))
    summary = paths.join(faults, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("steps.edits", "").alias("audit"))
    left = saved(parts.select("conv_id", "piece", "pattern", "messages").join(paths.select(F.inline("steps")), "piece")
                 .mapInArrow(edited, from_arrow_schema(EDITED)))
    texts = keyed(rows).groupBy("message").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    kept = left.join(texts, "message").select("conv_id", "piece", "place", F.coalesce("new_role", "role").alias("role"), "text")
    new = left.where("message IS NULL").select("conv_id", "piece", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repair(summary, kept.unionByName(new))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines.

    A digest depends on every byte before, so one task reads a conversation from
    start to end; it holds one message at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*batch.columns))
        for conversation, rows in groupby(lines, lambda line: line[0].as_py()):
            found = sha256()
            for nth, (_, role, text) in enumerate(rows):
                found.update(f"{chr(10) if nth else ''}{role.as_py()}:{text.as_py()}".encode("utf-8", "replace"))
            yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "repaired_sha256": found.hexdigest()}])

    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place").select("conv_id", "role", "text")
            .mapInArrow(digest, "conv_id long, repaired_sha256 string"))
