"""Repair of conversations whose turns are broken or out of order.

A sound conversation may open with a system turn, and then user and assistant
take turns, the assistant last.  A broken one is edited at the least cost:

======  ====================================================  ====
Keep    the turn stays                                           0
Rerole  the turn gets the role user or assistant                 1
Delete  the turn goes; blank and repeated turns must             2
Insert  an empty turn of user or assistant is put in             5
======  ====================================================  ====

A truncated turn that stays costs 5 more.  The edits are found by iterative-
deepening A*: a depth-first search that tries edits in the order of their
initials, bounded by a cost that grows until a path fits.  What a failed state
needs at least is remembered, so no state is searched twice in vain.  Of all
cheapest repairs, this finds the one whose initials come first in ASCII order.

The search sees one letter for each turn, never its text.  Long conversations
are cut into stretches that are searched on their own, for each way to enter
and leave them; the cheapest chain of stretches is the answer for the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Turns that are searched at a time; the work for a stretch grows with its
#: square.
STRETCH = 16

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States between turns: nothing yet, after the system turn, after a user turn,
#: after an assistant turn; and where each role leads from there.
START, SYSTEM_SAID, USER_SAID, ASSISTANT_SAID = range(4)
NEXT = {(START, "s"): SYSTEM_SAID, (START, "u"): USER_SAID, (SYSTEM_SAID, "u"): USER_SAID, (USER_SAID, "a"): ASSISTANT_SAID, (ASSISTANT_SAID, "u"): USER_SAID}
WHOLE = (START, ASSISTANT_SAID)
#: States that any turn can lead to, as its role can be set.
ROLES = (USER_SAID, ASSISTANT_SAID)

FAULTS = ["blank", "duplicate", "truncated"]


def examined_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``turn``, ``role``, ``text`` and ``fault`` per
    row of ``turns(conv_id, turn, role, text)``.

    Rows of a conversation are in order of ``turn``, nulls first; equal turns
    in order of role and text.  ``fault`` is the first that applies: ``blank``
    (nothing but white space), ``duplicate`` (role and text came before) or
    ``truncated`` (the last character that isn't white space is not ``.``,
    ``!`` or ``?``).  A null role or text counts as one space.  Rows without a
    ``conv_id`` are left out; other columns are ignored.
    """
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long"), known("role"), known("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return rows.withColumn("place", place).withColumn("copy", copy).select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def repair_plans(examined: DataFrame) -> DataFrame:
    """One row per conversation of :func:`examined_turns`: its ``gaps`` (missing
    numbers between the least and the greatest turn), its turns with each
    fault, ``illegal`` (neighbouring turns whose roles don't follow each
    other), and the ``cost`` and ``audit`` (the edits' initials) of its repair.
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    legal = F.concat(before, initial).isin("su", "ua", "au")
    # One letter per turn: s, u, a or x for other roles; in upper case if it is
    # truncated; a dash if it must go.
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isNull(), letter).when(F.col("fault") == "truncated", F.upper(letter)).otherwise("-")
    stretches = (
        examined.withColumn("letter", letter)
        .withColumn("illegal", before.isNotNull() & ~legal)
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
        .groupBy("conv_id", F.floor((F.col("place") - 1) / STRETCH).alias("stretch"))
        .agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "").alias("letters"),
            *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS],
            F.count_if("illegal").alias("illegal"),
            F.count_if("new_turn").alias("numbers"),
            F.min("turn").alias("least"),
            F.max("turn").alias("greatest"),
        )
    )
    gaps = F.max("greatest") - F.min("least") + 1 - F.sum("numbers")
    totals = stretches.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in [*FAULTS, "illegal"]],
        F.transform(F.array_sort(F.collect_list(F.struct("stretch", "letters"))), lambda x: x["letters"]).alias("letters"),
    )
    repair = F.pandas_udf(_repairs, "cost long, audit string")
    return totals.withColumn("repair", repair("letters")).select("conv_id", "gaps", *FAULTS, "illegal", "repair.*")


def repaired_turns(examined: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``role`` and ``text`` of the turns that each
    conversation has after its repair.  An inserted turn has an empty text."""
    edits = plans.select("conv_id", F.explode(F.pandas_udf(_results, "array<struct<place:long,source:long,role:string>>")("audit")).alias("edit")).select("conv_id", "edit.*")
    old = examined.select("conv_id", F.col("place").cast("long").alias("source"), F.col("role").alias("old_role"), "text")
    edited = edits.join(old, ["conv_id", "source"], "left")
    return edited.select("conv_id", "place", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _results(audits: pd.Series) -> pd.Series:
    return audits.map(edited_places)


def edited_places(audit: str) -> list[dict]:
    """For each turn after the repair: its place, the place that it had before
    (none if it is new), and its role where that was set."""
    stay = sum(edit != "D" for edit in audit)
    turns, source = [], 0
    for edit in audit:
        source += edit != "I"
        if edit != "D":
            # The last turn is the assistant's, and roles alternate before it.
            role = None if edit == "K" else ("assistant", "user")[(stay - len(turns) - 1) % 2]
            turns.append({"place": len(turns) + 1, "source": None if edit == "I" else source, "role": role})
    return turns


def _repairs(conversations: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_repair(tuple(letters)) for letters in conversations], columns=["cost", "audit"])


@lru_cache(100_000)
def cheapest_repair(stretches: tuple[str, ...]) -> tuple[int, str]:
    """Cost and initials of the edits that mend a conversation given by the
    letters of its turns."""
    *earlier, last = stretches
    search = Search(last, WHOLE, True)
    onward = {enter: search.cheapest(enter) for enter in (range(4) if earlier else (START,))}
    parts = {enter: (path,) for enter, (_, path) in onward.items()}
    # From the last stretch to the first: the best way on from each state.
    for letters in reversed(earlier):
        ways: dict[int, list] = {}
        for leave in onward:
            search = Search(letters, (leave,), False)
            for enter in filter(search.reachable, range(4)):
                cost, path = search.cheapest(enter)
                ways.setdefault(enter, []).append((cost + onward[leave][0], path, leave))
        onward = {enter: min(found) for enter, found in ways.items()}
        parts = {enter: (path, parts[leave]) for enter, (_, path, leave) in onward.items()}
    return onward[START][0], "".join(_flat(parts[START]))


def _flat(parts: tuple) -> Iterator[str]:
    while parts:
        yield parts[0]
        parts = parts[1] if len(parts) > 1 else ()


class Search:
    """Cheapest edits of some turns that end in one of the states ``ends``.

    Turns are only inserted before another turn, unless these are the last
    ones.  So no list of edits begins with another that ends in the same
    place, and the least chain is made of the least lists.
    """

    def __init__(self, letters: str, ends: tuple[int, ...], last: bool):
        self.letters, self.ends, self.last = letters, ends, last
        #: What the turns from each place on cost at least, in any state.
        self.floor = [0]
        for letter in reversed(letters):
            self.floor.append(self.floor[-1] + (DELETE if letter == "-" or letter.isupper() else 0))
        self.floor.reverse()
        #: No turn leads back to the states before the first user turn.
        self.furthest = ASSISTANT_SAID if max(ends) in ROLES else max(ends)
        #: What a state that failed needs at least.
        self.failed: dict[tuple[int, int], float] = {}

    def reachable(self, enter: int) -> bool:
        """Whether any edits lead from ``enter`` to the only end."""
        (leave,) = self.ends
        opened = enter == START and leave == SYSTEM_SAID and "s" in self.letters.lower()
        return enter == leave or opened or leave in ROLES

    def cheapest(self, enter: int) -> tuple[int, str]:
        bound = self._needed(0, enter)
        while (path := self._within(0, enter, bound)) is None:
            bound = self._needed(0, enter)
        return int(bound), path

    def _needed(self, place: int, state: int) -> float:
        return self.failed.get((place, state), self.floor[place]) if state <= self.furthest else float("inf")

    def _within(self, place: int, state: int, budget: float) -> str | None:
        """The first edits in ASCII order that cost no more than ``budget``."""
        if self._needed(place, state) > budget:
            return None
        if place == len(self.letters) and state in self.ends:
            return ""
        least = float("inf")
        for edit, cost, then, led in self._edits(place, state):
            if cost + self._needed(then, led) <= budget:
                path = self._within(then, led, budget - cost)
                if path is not None:
                    return edit + path
            least = min(least, cost + self._needed(then, led))
        self.failed[place, state] = least
        return None

    def _edits(self, place: int, state: int):
        spoken = ASSISTANT_SAID if state == USER_SAID else USER_SAID
        letter = self.letters[place : place + 1]
        if letter:
            yield "D", DELETE, place + 1, state
        if letter or self.last:
            yield "I", INSERT, place, spoken
        if letter and letter != "-":
            cut = TRUNCATED if letter.isupper() else 0
            kept = NEXT.get((state, letter.lower()))
            if kept is not None:
                yield "K", cut, place + 1, kept
            yield "R", REROLE + cut, place + 1, spoken
