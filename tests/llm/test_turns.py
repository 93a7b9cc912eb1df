"""Conversation repair against an exhaustive search on small conversations made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from vecloom.llm import turns

TURNS = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        solid = re.sub("[\x20\x09-\x0d]", "", text)
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Uniform-cost search over all edit strings, whole strings compared."""
    marks, heap = faults(rows), [(0, "", 0, "", ())]
    done = set()
    while heap:
        cost, audit, at, roles, result = heapq.heappop(heap)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, "\n".join(result)
        if (audit, roles) in done or len(roles) > len(rows) + 3 or not any(SOUND.fullmatch(roles + e) for e in ("", "a", "ua")):
            continue
        done.add((audit, roles))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + new[0], (*result, f"{new}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, result))
            if marks[at] in (None, "truncated"):
                extra = 3 * (marks[at] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + role[0], (*result, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, roles + new[0], (*result, f"{new}:{text}")))


def test_edits_are_the_cheapest_and_least(spark):
    rng = random.Random(3)
    talks = {c: [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "Well", " ", f"Word {t}.", f"Word {t}"]))
                 for t in sorted(rng.sample(range(12), rng.randint(1, 6)))] for c in range(120)}
    df = spark.createDataFrame([(c, *r) for c, rows in talks.items() for r in rows], TURNS)
    got = {r.conv_id: r for r in turns.summary(turns.repair(df)).collect()}
    for c, rows in talks.items():
        cost, audit, text = cheapest(rows)
        found, marks = got[c], faults(rows)
        assert (found.cost, found.audit, found.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert [found[f] for f in ("blank", "duplicate", "truncated")] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found.gaps == rows[-1][0] - rows[0][0] + 1 - len(rows)
        assert found.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_memory_follows_undecided_turns():
    search, out, most = turns.Repair(), [], 0
    for t in range(5000):
        out += search.add((t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", None))
        nodes, stack = 0, [search.root]
        while stack:
            nodes, stack = nodes + 1, stack + stack.pop().children
        most = max(most, nodes)
    out += search.finish()
    assert "".join(r[1] for r in out) == "K" * 5000 and most < 20


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (2, None, None, None), (None, 1, "user", "Who?"), (3, 1, "", "No.")]
    df = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", edit string")  # an extra column with a clashing name
    got = {r.conv_id: r for r in turns.summary(turns.repair(df)).collect()}
    assert (got[1].audit, got[1].gaps, got[1].duplicate) == ("KKD", 0, 1)
    assert (got[2].audit, got[2].blank, got[2].cost) == ("D", 1, 4)
    assert (got[None].audit, got[None].cost) == ("KI", 3)
    assert got[3].audit == "D"
    assert turns.repair(df.limit(0)).count() == 0
    # A turn longer than a batch of short ones survives whole.
    long = turns.repair(spark.createDataFrame([(1, 0, "user", "a" * 3_000_000 + "."), (1, 1, "assistant", "b.")], TURNS)).collect()
    assert len(long[0].text) == 3_000_001 and [r.edit for r in long] == ["K", "K"]
