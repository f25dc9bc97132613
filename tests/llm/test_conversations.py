"""Conversation repair against an exhaustive search over edits; all turns are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

from eventide.llm.conversations import conversation_audits, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, place string, fault long"
ROLES = {"u": "user", "a": "assistant"}


def _plain(turns):
    """Counts, and the least of all cheapest edits by trying every legal next turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(n, role or "", text or "") for n, role, text in turns]
    seen, faults = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = {n for n, _, _ in turns if n is not None}

    @lru_cache(None)
    def best(k, last, inserts):
        """Cost, letters and lines of the rest, when ``last`` is the role before it."""
        found = [(0, "", ())] if k == len(turns) and last in ("", "a") else []
        steps = []
        for new in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
            if inserts and new != "s":
                steps.append((2, "I", (f"{ROLES[new]}:",), best(k, new, inserts - 1)))
            if k < len(turns) and faults[k] not in ("blank", "duplicate"):
                _, role, text = turns[k]
                late = int(faults[k] == "truncated")
                if role[:1] == new:
                    steps.append((late, "K", (f"{role}:{text}",), best(k + 1, new, 2)))
                if new != "s":
                    steps.append((2 + late, "R", (f"{ROLES[new]}:{text}",), best(k + 1, new, 2)))
        if k < len(turns):
            steps.append((3, "D", (), best(k + 1, last, 2)))
        return min(found + [(cost + rest[0], edit + rest[1], line + rest[2]) for cost, edit, line, rest in steps], default=(1 << 40, "", ()))

    cost, edits, out = best(0, "", 2)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def _compare(spark, conversations, **options):
    rows = [(k, *turn, "x", 7) for k, turns in enumerate(conversations) for turn in turns]
    random.Random(0).shuffle(rows)
    got = conversation_audits(repaired_turns(spark.createDataFrame(rows, TURNS).repartition(5), **options)).orderBy("conv_id").collect()
    assert [tuple(r)[1:] for r in got] == [_plain(turns) for turns in conversations if turns]


def _conversation(rng, length):
    texts = ["Yes.", "No!", "Why?  ", "broken off", "", " \n", None, "Well. Then"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    return [(rng.choice([None, k, k, k, k + 5]), rng.choice(roles), rng.choice([*texts, f"{k}."])) for k in range(length)]


def test_edits_equal_an_exhaustive_search(spark):
    rng = random.Random(8)
    _compare(spark, [_conversation(rng, rng.randint(1, 9)) for _ in range(300)])


def test_long_conversations_cut_into_small_blocks(spark):
    """The blocks of a conversation are solved apart and must still agree on the cheapest edits."""
    rng = random.Random(9)
    _compare(spark, [_conversation(rng, length) for length in (150, 3, 90, 1, 200)], least_block=4)


def test_many_copies_of_one_turn(spark):
    _compare(spark, [[(None, "user", "Hello.")] * 150, [(1, "user", "Hi."), (2, "assistant", "Hi.")]], least_block=16)


def test_an_empty_table(spark):
    assert conversation_audits(repaired_turns(spark.createDataFrame([], TURNS))).count() == 0
