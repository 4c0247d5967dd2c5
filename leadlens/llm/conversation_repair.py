"""Repair conversations with the cheapest edits that give alternating turns.

A repaired conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn.  Every way to get there is a path
through a small graph: its nodes are the rows passed so far and the role that
came last, its edges keep, rerole, delete or insert a turn.  One integer
weighs a path: the high digits are its cost, and the low digits, of fixed
width, spell its edits from the left and are zero after the last one.  The
smallest integer is thus the cheapest path and, among equals, the one whose
edits come first in the alphabet.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from leadlens.llm.sorted_rows import JoinedDigest, record_batches, rows
from leadlens.llm.text import strip

LETTERS = "DIKR"  # delete, insert, keep, rerole, in alphabetical order: digits 1 to 4
DIGIT_BITS = 3
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
FOLLOWERS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3


@dataclass(frozen=True)
class EditCosts:
    """What each edit costs; ``truncated`` is added for a truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class EditSearch:
    """The cheapest edits of one conversation, found while its turns pass by.

    Edits that all remaining paths share are handed out and leave the
    integers, so these stay short in long conversations.
    """

    def __init__(self, costs: EditCosts, width: int = 64) -> None:
        self.costs, self.width = costs, width
        self.best = {START: 0}
        self._insert()

    def _used(self, weight: int) -> int:
        digits = weight & ((1 << DIGIT_BITS * self.width) - 1)
        return self.width - ((digits & -digits).bit_length() - 1) // DIGIT_BITS if digits else 0

    def _extend(self, weight: int, cost: int, letter: str) -> int:
        place = self.width - self._used(weight) - 1
        return weight + (cost << DIGIT_BITS * self.width) + (LETTERS.index(letter) + 1 << DIGIT_BITS * place)

    @staticmethod
    def _offer(best: dict[str, int], last: str, weight: int) -> None:
        if last not in best or weight < best[last]:
            best[last] = weight

    def _insert(self) -> None:
        for last, added in ((START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)):
            if last in self.best:
                self._offer(self.best, added, self._extend(self.best[last], self.costs.insert, "I"))

    def add(self, initial: str, fault: int) -> str:
        """Pass one turn; returns the edits that are settled by now."""
        best: dict[str, int] = {}
        extra = self.costs.truncated if fault == TRUNCATED else 0
        for last, weight in self.best.items():
            self._offer(best, last, self._extend(weight, self.costs.delete, "D"))
            for role in FOLLOWERS[last] if fault not in (BLANK, DUPLICATE) else ():
                if role == initial:
                    self._offer(best, role, self._extend(weight, extra, "K"))
                elif role in ROLES:
                    self._offer(best, role, self._extend(weight, self.costs.rerole + extra, "R"))
        self.best = best
        self._insert()
        # The next turn and two insertions must fit.
        return self._settle() if max(map(self._used, best.values())) + 3 > self.width else ""

    def _settle(self) -> str:
        bits = DIGIT_BITS * self.width
        # Any path can take over the rest of another one after two insertions and a deletion.
        most = (min(self.best.values()) >> bits) + 2 * self.costs.insert + self.costs.delete
        self.best = {last: weight for last, weight in self.best.items() if weight >> bits <= most}
        digits = {last: weight & ((1 << bits) - 1) for last, weight in self.best.items()}
        one = next(iter(digits.values()))
        differing = max((one ^ other).bit_length() for other in digits.values())
        shared = min((bits - differing) // DIGIT_BITS, *map(self._used, self.best.values()), self.width)
        if not shared:
            self.best = {last: weight << bits for last, weight in self.best.items()}
            self.width *= 2
            return ""
        self.best = {last: (self.best[last] >> bits << bits) + ((digits[last] << DIGIT_BITS * shared) & ((1 << bits) - 1))
                     for last in self.best}
        return self._spell(one, shared)

    def _spell(self, digits: int, count: int) -> str:
        return "".join(LETTERS[(digits >> DIGIT_BITS * (self.width - i - 1) & 7) - 1] for i in range(count))

    def finish(self) -> tuple[int, str]:
        """The cost of the whole repair and the edits not yet handed out."""
        weight = min(self.best[last] for last in (START, ASSISTANT) if last in self.best)
        return weight >> DIGIT_BITS * self.width, self._spell(weight, self._used(weight))


def _edited(waiting: deque, edits: str, last: str) -> Iterator[tuple[str, str | None, str | None]]:
    """``(edit, role, text)`` for each edit; role and text are null for a deleted turn."""
    for edit in edits:
        role, text = (None, "") if edit == "I" else waiting.popleft()
        if edit == "D":
            yield edit, None, None
            continue
        if edit != "K":
            role = ROLES[FOLLOWERS[last][-1]]
        last = role[:1]
        yield edit, role, text


def _repairs(turns: Iterable[tuple], costs: EditCosts, with_turns: bool) -> Iterator[tuple]:
    """Repaired turns, or one summary per conversation, from rows sorted by conversation and turn."""
    current, state = object(), None
    for key, turn, role, text, fault in turns:
        if state is None or key != current:
            if state:
                yield from state.close()
            current, state = key, _Conversation(key, costs, with_turns)
        yield from state.add(turn, role, text, fault)
    if state:
        yield from state.close()


class _Conversation:
    def __init__(self, key: object, costs: EditCosts, with_turns: bool) -> None:
        self.key, self.with_turns = key, with_turns
        self.search, self.waiting, self.digest = EditSearch(costs), deque(), JoinedDigest("\n")
        self.faults, self.illegal, self.before = [0, 0, 0, 0], 0, None
        self.first = self.turn = None
        self.distinct, self.place, self.last, self.audit = 0, 0, START, []

    def add(self, turn: int | None, role: str, text: str, fault: int) -> Iterator[tuple]:
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        if turn is not None and turn != self.turn:
            self.first, self.turn, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        self.waiting.append((role, text))
        yield from self.apply(self.search.add(role[:1], fault))

    def apply(self, edits: str) -> Iterator[tuple]:
        self.audit.append(edits)
        for edit, role, text in _edited(self.waiting, edits, self.last):
            if role is not None:
                self.last = role[:1]
                self.digest.add(f"{role}:{text}")
            if self.with_turns:
                yield self.key, self.place, edit, role, text
            self.place += 1

    def close(self) -> Iterator[tuple]:
        cost, edits = self.search.finish()
        yield from self.apply(edits)
        if not self.with_turns:
            gaps = self.turn - self.first + 1 - self.distinct if self.distinct else 0
            yield (self.key, gaps, *self.faults[1:], self.illegal, cost, "".join(self.audit), self.digest.hexdigest())


def _fault(copy: Column) -> Column:
    core = strip(F.col("text"))
    return (F.when(core == "", BLANK).when(copy > 1, DUPLICATE)
            .when(~F.substring(core, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(0))


def _run(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, costs: EditCosts,
         result: list[T.StructField], with_turns: bool) -> DataFrame:
    clean = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn"))
    ordered = (clean.repartition("id").withColumn("fault", _fault(copy))
               .sortWithinPartitions("id", "turn", "role", "text"))
    schema = T.StructType([clean.schema["id"], *result])
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(_repairs(rows(batches), costs, with_turns), arrow)

    return ordered.mapInArrow(repair, schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", costs: EditCosts = EditCosts()) -> DataFrame:
    """The edited turns of every conversation: ``id``, ``place``, ``edit``, ``role`` and ``text``.

    ``edit`` is K (kept), R (role changed), D (deleted; role and text are null)
    or I (inserted with empty text).  Blank turns and repetitions of an earlier
    turn are always deleted.  Turns are ordered by number, missing numbers
    first, then by role and text.  Null roles and texts count as empty; rows
    without an identifier form one conversation.  Other columns are not read.

    A task reads its conversations turn by turn and holds only those turns
    whose edits are not settled yet.
    """
    text = T.StringType()
    return _run(turns, id_col, turn_col, role_col, text_col, costs, with_turns=True, result=[
        T.StructField("place", T.LongType()), T.StructField("edit", text), T.StructField("role", text), T.StructField("text", text)])


def summarize_repairs(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text", costs: EditCosts = EditCosts()) -> DataFrame:
    """One row per conversation: what was wrong and what its repair does.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal``
    (neighbouring roles that may not follow each other), ``cost``, ``audit``
    (the edits' letters in order) and ``text_sha256`` of the repaired
    ``role:text`` lines.  Rows are read as in :func:`repair_conversations`.
    """
    counts = [T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return _run(turns, id_col, turn_col, role_col, text_col, costs, with_turns=False, result=[
        *counts, T.StructField("audit", T.StringType()), T.StructField("text_sha256", T.StringType())])
