import random
import re

import pytest

from lexspark.llm import conversation_repair as repair

TURNS = "conv_id long, turn int, role string, text string, cost int"


def cheapest(rows):
    """Cost, letters and repaired turns of the cheapest edits, found by trying all; ``rows`` are (role, text, fault)."""
    best = []

    def go(i, initials, letters, cost, turns):
        if re.fullmatch("(s?(ua)+)?", initials) and i == len(rows):
            best.append((cost, letters, turns))
        new = "assistant" if initials[-1:] == "u" else "user"
        if letters[-2:] != "II":
            go(i, initials + new[0], letters + "I", cost + 2, [*turns, (new, "")])
        if i == len(rows):
            return
        role, text, fault = rows[i]
        go(i + 1, initials, letters + "D", cost + 3, turns)
        if fault not in ("blank", "duplicate"):
            worse = fault == "truncated"
            go(i + 1, initials + new[0], letters + "R", cost + 2 + worse, [*turns, (new, text)])
            if re.fullmatch("s?(ua)*u?", initials + role[:1]) and role:
                go(i + 1, initials + role[0], letters + "K", cost + worse, [*turns, (role, text)])

    go(0, "", "", 0, [])
    return min(best)


def judged(turns):
    """``role, text, fault`` of each turn."""
    found = []
    for role, text in turns:
        blank, cut = not re.search(r"[^\x20\x09-\x0D]", text), not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text)
        seen = (role, text) in [f[:2] for f in found]
        found.append((role, text, "blank" if blank else "duplicate" if seen else "truncated" if cut else None))
    return found


@pytest.mark.parametrize("block_turns", [1, 16])
def test_reports_and_edits_equal_trying_everything(spark, block_turns):
    """Broken conversations made up for the test: nulls, gaps, repeated and missing turns, unknown roles."""
    rng = random.Random(block_turns)
    rows, ids = [], [*range(60), 99]
    for c in range(60):
        for t in range(rng.randint(0, 5)):
            role = rng.choice(["user", "assistant", "assistant", "system", "user", None, "tool"])
            rows.append((c, rng.choice([t * 2, None]) if t < 2 else t * 2, role, rng.choice(["Yes.", "No", "Why? \n", " \t", None, "a\x1c", f"{t}!"]), t))
    report, edits = repair.repair(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long"), block_turns)
    report = {r["conv_id"]: r.asDict() for r in report.collect()}
    own = {c: [] for c in ids}
    for e in sorted(edits.collect(), key=lambda e: (e["conv_id"], e["block"], e["step"])):
        own[e["conv_id"]].append(e)
    assert sorted(report) == ids
    for c in ids:
        mine = sorted((r for r in rows if r[0] == c), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        turns = judged([(r[2] or "", r[3] or "") for r in mine])
        cost, letters, repaired = cheapest(turns)
        numbers = {r[1] for r in mine} - {None}
        expected = {f: sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")} | {
            "conv_id": c, "cost": cost, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        }
        assert report[c] == expected
        assert "".join(e["edit"] for e in own[c]) == letters
        assert [(e["role"], e["text"]) for e in own[c] if e["edit"] != "D"] == repaired


def test_no_rows(spark):
    report, edits = repair.repair(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long"))
    assert report.collect() == edits.collect() == []
