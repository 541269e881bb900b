import itertools
import random
import re

from tidemark.llm import conversations as cv


def brute_force(letters):
    """The cheapest edits, first in ASCII order, from all that are worth a try."""
    best = {"": (0, "")}  # roles so far -> cheapest edits
    for letter in letters:
        grown = {}
        for roles, (cost, path) in best.items():
            for new in ("", *"ua", *map("".join, itertools.product("ua", repeat=2))):
                inserted = cost + 5 * len(new), path + "I" * len(new)
                options = [("D", 2, "")]
                if letter != "-":
                    cut = 5 * letter.isupper()
                    options += [("K", cut, letter.lower()), ("R", 1 + cut, "u"), ("R", 1 + cut, "a")]
                for edit, price, role in options:
                    found = inserted[0] + price, inserted[1] + edit
                    key = roles + new + role
                    grown[key] = min(grown.get(key, found), found)
        best = {k: v for k, v in grown.items() if re.fullmatch("s?(ua)*u?", k)}
    ends = [(c + 5, p + "I") if k.endswith("u") else (c + 10, p + "II") if k == "s" else (c, p) for k, (c, p) in best.items()]
    return min(ends)


def test_repairs_equal_brute_force():
    chance = random.Random(1)
    for _ in range(400):
        letters = "".join(chance.choice("suauaxUA-") for _ in range(chance.randrange(1, 7)))
        expected = brute_force(letters)
        assert cv.cheapest_repair((letters,)) == expected, letters
        for size in (1, 2, 3):  # cut into stretches
            assert cv.cheapest_repair(tuple(letters[k : k + size] for k in range(0, len(letters), size))) == expected, letters


def test_long_conversations_are_mended_in_stretches():
    chance = random.Random(2)
    letters = "".join(chance.choice("uaS-x") if chance.random() < 0.2 else "ua"[k % 2] for k in range(3000))
    cost, audit = cv.cheapest_repair(tuple(letters[k : k + cv.STRETCH] for k in range(0, 3000, cv.STRETCH)))
    assert (cost, audit) == cv.cheapest_repair(tuple(letters[k : k + 40] for k in range(0, 3000, 40)))
    assert len(audit) - audit.count("I") == 3000


def test_turns_are_examined_and_repaired(spark, monkeypatch):
    monkeypatch.setattr(cv, "STRETCH", 2)
    # Made-up chat turns, some of them broken on purpose.
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 4, "user", "Why?"), (1, 4, "user", "Why?"), (1, 5, "assistant", "Because \n"), (1, 6, "assistant", "So it is. "),
        (2, None, None, "Odd."), (2, 7, "tool", None), (2, 3, "user", ""),
        (3, None, "system", "Be kind."), (3, None, "user", "I am."), (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, fault string")
    examined = cv.examined_turns(turns)
    plans = cv.repair_plans(examined)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (1, 0, 1, 1, 2, 4, "KKKDDK"), 2: (3, 2, 0, 0, 2, 6, "DDD"), 3: (0, 0, 0, 0, 0, 2, "RR")}
    mended = sorted(tuple(r) for r in cv.repaired_turns(examined, plans).collect())
    assert mended == [(1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 3, "user", "Why?"), (1, 4, "assistant", "So it is. "), (3, 1, "user", "Be kind."), (3, 2, "assistant", "I am.")]
    assert cv.repair_plans(cv.examined_turns(turns.where("conv_id = 9"))).count() == 0


def test_places_and_roles_of_edited_turns():
    rows = [tuple(turn.values()) for turn in cv.edited_places("KRDIK")]
    assert rows == [(1, 1, None), (2, 2, "assistant"), (3, None, "user"), (4, 4, None)]
