"""Repairs against trying every list of edits; all turns here are made up for the test."""

import hashlib
import itertools
import random
import re

from ticketlake.llm.conversation_repair import BLANKS, Search, repair_conversations, summarize_repairs

TEXTS = ["Yes.", "No", "", " \n", "Why?", "Well! \t"]
ROLES = ["user", "assistant", "system", "tool", ""]


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        said = text.strip(BLANKS)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else
                   None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, letters) over all edits, with up to two insertions at every gap."""
    best = None
    for inserted in itertools.product(("", "u", "a", "ua", "au"), repeat=len(rows) + 1):
        if sum(map(len, inserted)) * 2 > (best[0] if best else 99):
            continue
        choices = []
        for (role, _), fault in zip(rows, faults(rows)):
            extra = fault == "truncated"
            kept = [] if fault in ("blank", "duplicate") else [(extra, "K", role[:1] or "-"), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
            choices.append([(3, "D", ""), *kept])
        for picked in itertools.product(*choices):
            initials = inserted[0] + "".join(p[2] + more for p, more in zip(picked, inserted[1:]))
            if re.fullmatch("(s?(ua)+)?", initials):
                cost = sum(p[0] for p in picked) + 2 * sum(map(len, inserted))
                letters = "I" * len(inserted[0]) + "".join(p[1] + "I" * len(more) for p, more in zip(picked, inserted[1:]))
                best = min(best or (99, ""), (cost, letters))
    return best


def test_cheapest_edits(spark):
    rng = random.Random(11)
    talks = {i: [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 4))] for i in range(60)}
    turns = [(i, n, role or None, text or None, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, fault string").repartition(5)
    edits = repair_conversations(frame)
    found = {r["id"]: r for r in summarize_repairs(edits).collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        assert (found[i]["cost"], found[i]["audit"]) == cheapest(talk), talk
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [
            faults(talk).count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in talk]
        assert found[i]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    repaired = {}
    for e in edits.collect():
        repaired.setdefault(e["id"], []).extend([f"{e['role']}:{e['text']}"] if e["edit"] != "D" else [])
    assert {i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in repaired.items()} == {
        i: r["repaired_sha256"] for i, r in found.items()}


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 3, "assistant", "b."), (None, None, "user", "a."), (7, 1, "user", "q."), (7, 1, "user", "q."),
            (7, 9, "assistant", "z" * 200_000 + "."), (8, None, None, None)]
    found = {r["id"]: r for r in summarize_repairs(repair_conversations(spark.createDataFrame(rows, schema))).collect()}
    assert (found[None]["audit"], found[None]["gaps"]) == ("KK", 0)
    assert (found[7]["audit"], found[7]["duplicate"], found[7]["gaps"]) == ("KDK", 1, 7)
    assert (found[8]["audit"], found[8]["blank"], found[8]["gaps"]) == ("D", 1, 0)
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], schema))).count() == 0


def test_only_undecided_turns_are_held():
    search, held, rng = Search(), 0, random.Random(2)
    for n in range(20_000):
        role = rng.choice(("user", "assistant", "tool"))
        held += 1 - sum(e.turn is not None for e in search.add({"turn": n, "role": role, "text": "x.", "fault": None}))
        assert held < 50
