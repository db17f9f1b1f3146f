"""Cheapest repairs against a plain search; all conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from clipsense.llm import conversations as conv
from clipsense.llm.queries import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, message string, piece int"
WHITE = " \t\n\v\f\r"


def plain_repair(rows):
    """Faults, edits and repaired lines of one conversation, all edit sequences compared."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows),
                  key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.sha256(m[2].encode()).hexdigest()))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    legal = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def keep_least(best, last, value):
        if last not in best or value[:2] < best[last][:2]:
            best[last] = value

    def add(best, last, role, value, text):
        cost, audit, out = value
        if (last, role[:1]) in legal:
            keep_least(best, role[:1], (cost, audit, (*out, f"{role}:{text}")))

    def insert(best):
        for _ in range(2):
            for last, (cost, audit, out) in list(best.items()):
                add(best, last, "assistant" if last == "u" else "user", (cost + 3, audit + "I", out), "")

    best = {"": (0, "", ())}  # by the initial of the last role
    insert(best)
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, out) in best.items():
            keep_least(after, last, (cost + 4, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                add(after, last, role, (cost + more, audit + "K", out), text)
                for other in ("user", "assistant"):
                    add(after, last, other, (cost + more + 3, audit + "R", out), text)
        best = after
        insert(best)
    cost, audit, out = min((v for last, v in best.items() if last in ("", "a")), key=lambda v: v[:2])
    turns = [t for t, _, _ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up_conversations(count, longest, seed):
    rng = random.Random(seed)
    texts = ["Hello.", "Hello", "  ", "", None, "Why?\n", "No!", "and then", "é.", "x . y"]
    for c in range(count):
        for t in range(rng.randint(1, longest)):
            turn = None if rng.random() < 0.05 else t + rng.choice([0, 0, 0, 3])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, "User"])
            text = rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}."
            for _ in range(1 + (rng.random() < 0.1)):
                yield c, turn, role, text, "clash", 5


@pytest.mark.parametrize("piece, partitions", [(256, 4), (3, 7)])
def test_repairs_equal_a_plain_search(spark, monkeypatch, piece, partitions):
    monkeypatch.setattr(conv, "PIECE", piece)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    rows = [*made_up_conversations(120, 9, 1), *((500 + c, *rest) for c, *rest in made_up_conversations(2, 400, 2))]
    found = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    talks = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        talks[c].append((turn, role, text))
    assert found == {c: plain_repair(talk) for c, talk in talks.items()}


def test_a_message_repeated_very_often_is_cut_into_pieces(spark):
    rows = spark.range(20_000).selectExpr("1L AS conv_id", "0L AS turn", "'user' AS role", "'Hi.' AS text")
    found = repaired_conversations(rows).first()
    assert (found.duplicate, found.illegal, found.cost) == (19_999, 19_999, 4 * 19_999 + 3)
    assert found.audit == "K" + "D" * 19_999 + "I"  # the one message that stays gets an answer
    assert found.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()


def test_empty_table_and_missing_conversation_id(spark):
    rows = spark.createDataFrame([(None, None, "user", "Hi."), (None, 2, "assistant", "Yes")], "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, r.audit, r.cost, r.truncated) for r in repaired_conversations(rows).collect()] == [(None, "KK", 3, 1)]
    assert repaired_conversations(rows.where("false")).count() == 0
