"""Repairs of small made-up conversations against a search through all possible edits."""

import hashlib
import random
import re
from itertools import product

from riverbed.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, edit string, cost long"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def faults(turns):
    found, seen = [], set()
    for _, role, text in turns:
        words = (text or "").rstrip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else
                     "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def every_repair(turns):
    """Cost, letters and repaired lines of all edits that give a sound conversation, by trying them all."""
    options = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        stays = 5 * (fault == "truncated")
        options.append([("D", 2, None)] + ([] if fault in ("blank", "duplicate") else [
            ("K", stays, f"{role}:{text}"), *[("R", 1 + stays, f"{r}:{text}") for r in ("user", "assistant")]]))
    inserts = [("", 0, None), ("I", 5, "user:"), ("I", 5, "assistant:")]
    spread = [inserts]
    for option in options:
        spread += [option, inserts]
    for edits in product(*spread):
        lines = [line for _, _, line in edits if line is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(line[:1].strip(":") or "-" for line in lines)):
            yield sum(cost for _, cost, _ in edits), "".join(letter for letter, _, _ in edits), lines


def want(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    cost, audit, lines = min(every_repair(turns))
    numbers = {t for t, _, _ in turns if t is not None}
    found, letters = faults(turns), [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, found.count("blank"),
            found.count("duplicate"), found.count("truncated"), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_match_a_search_through_all_edits(spark):
    draw, made_up = random.Random(2), {}
    for conversation in range(150):
        made_up[conversation] = [
            (draw.choice([None, *range(8)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]),
             draw.choice(["Yes.", "No!", "cut", " ", "", *[f"t{n}?" for n in range(9)]])) for _ in range(draw.randint(1, 4))]
    rows = [(c, *turn, "x", 1) for c, turns in made_up.items() for turn in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    listed = spark.createDataFrame([(c,) for c in [*made_up, 999, 999]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.audit_conversations(turns, listed).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got == {c: want(turns) for c, turns in made_up.items()} | {999: (0, 0, 0, 0, 0, 0, "", nothing)}


def best_cost(letters):
    """The least cost over all sound ends, by a table over the turns."""
    best = {"": 0}
    for letter in letters:
        found = {}
        for state, cost in best.items():
            steps = [(state, 2)] + [(role, int(role != letter)) for role in {"": "us", "s": "u", "u": "a", "a": "u"}[state]
                                    if role != "s" or letter == "s"]
            for to, more in steps:
                found[to] = min(found.get(to, 10 ** 9), cost + more)
        best = found
    return min(best.get("", 10 ** 9), best.get("a", 10 ** 9), best.get("u", 10 ** 9) + 5)


def run(letters):
    repair, open_turns, most, edits = conversations.Repair(), 0, 0, []
    for n, letter in enumerate(letters):
        settled = list(repair.add((n, "", letter, "x."), letter, ""))
        edits += settled
        open_turns += 1 - len(settled)
        most = max(most, open_turns)
    edits += repair.finish()
    assert [turn[0] for _, turn in edits[:-1]] == list(range(len(letters)))
    return "".join(letters for letters, _ in edits), most


def test_long_conversations_settle_early():
    draw = random.Random(4)
    letters = ["u", "a"] * 20_000
    for at in draw.sample(range(40_000), 2000):
        letters[at] = draw.choice("sua")
    audit, most = run(letters)
    assert sum(COSTS[letter] for letter in audit) == best_cost(letters)
    assert most < 2000


def test_ties_stay_open_until_the_end_decides():
    assert run("u" * 1001)[0] == "D" + "KR" * 500
    assert run("u" * 1000)[0] == "KR" * 500


def test_odd_conversations(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (1, None, None, None), (1, 1, "user", "x" * 200_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    audits = {r.conv_id: r.audit for r in conversations.audit_conversations(turns, turns).collect()}
    assert audits == {None: "KK", 1: "DD"}
    edits = conversations.repair_conversations(turns).where("conv_id is null").collect()
    assert [tuple(r)[1:] for r in edits] == [("K", 1, "", "user", "user", "Hi."), ("K", 2, "", "assistant", "assistant", "Hi.")]
    assert conversations.audit_conversations(turns.limit(0), turns.limit(0)).count() == 0
