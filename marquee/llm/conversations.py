"""Repairing the turn structure of conversations at the least cost.

A whole conversation is an optional system message, then one or more pairs of a
user's and an assistant's message; an empty one is whole too.  Rows may be kept,
given to the other speaker or deleted, and empty messages may be inserted.

What the rest of a conversation costs depends only on which message is due, so a
row turns one short vector of costs into another.  Less its smallest entry, such
a vector takes few values, and tables tell for every block of rows which vector
leads to which.  Costs are looked up block by block from the end; then each block
is expanded again, row by row, to choose the edits from the start on, the first in
code-point order among equally cheap ones.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ship_package
from marquee.sources.scratch import StagedTables

BLANKS = " \t\n\x0b\x0c\r"
RETOLD, DELETED, INSERTED, TRUNCATED = 2, 3, 2, 1
COSTS = {"K": 0, "R": RETOLD, "D": DELETED, "I": INSERTED}
BLOCK = 4
ROWS_AT_ONCE = 20_000

# What has been said last: nothing, a system message, a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
KEPT = {"": {}, "s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}
# A row's symbol: it must go, or else its role's initial and whether it breaks off.
SYMBOLS = [None, *((initial, cut) for initial in KEPT for cut in (0, TRUNCATED))]
PLACE_VALUES = [len(SYMBOLS) ** k for k in range(BLOCK - 1, -1, -1)]


def _with_insertions(costs: list[float]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(cost, INSERTED + costs[DUE[said]]) for said, cost in enumerate(costs)]
    return tuple(costs)


def _choices(said: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with a row: edit, cost, and what has been said last then."""
    yield "D", DELETED, said
    if SYMBOLS[symbol]:
        initial, cut = SYMBOLS[symbol]
        if said in KEPT[initial]:
            yield "K", cut, KEPT[initial][said]
        yield "R", RETOLD + cut, DUE[said]


class EditTables:
    """Costs of the rest of a conversation, before and after each row or block of rows."""

    def __init__(self):
        self.end = _with_insertions([0, np.inf, np.inf, 0])
        self.vectors, places, steps = [self.end], {self.end: 0}, []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(len(SYMBOLS)):
                costs = _with_insertions([min(cost + vector[then] for _, cost, then in _choices(said, symbol))
                                          for said in range(4)])
                least = min(costs)
                normal = tuple(cost - least for cost in costs)
                if normal not in places:
                    places[normal] = len(self.vectors)
                    self.vectors.append(normal)
                row.append((places[normal], least))
            steps.append(row)
        self.before, self.added = np.moveaxis(np.array(steps, np.int64), 2, 0)
        # a block's first row is its highest digit; its last row is applied first
        blocks = np.indices((len(SYMBOLS),) * BLOCK).reshape(BLOCK, -1)
        at = np.repeat(np.arange(len(self.vectors))[:, None], blocks.shape[1], 1)
        for symbols in blocks[::-1]:
            at = self.before[at, symbols]
        self.block_before = at.tolist()
        self.edits = lru_cache(maxsize=None)(self._edits)

    def _edits(self, after: int, symbol: int, said: int) -> tuple[str, int]:
        """Edits up to and at a row, and what has been said last then."""
        now, then = self.vectors[self.before[after, symbol]], self.vectors[after]
        added, edits = self.added[after, symbol], ""
        while True:
            options = [(edit, state) for edit, cost, state in _choices(said, symbol)
                       if cost + then[state] == now[said] + added]
            if now[said] == INSERTED + now[DUE[said]]:
                options.append(("I", None))
            edit, state = min(options, key=itemgetter(0))
            edits += edit
            if state is not None:
                return edits, state
            said = DUE[said]

    def repair(self, symbols: bytes) -> Iterator[tuple[str, int]]:
        """For each row of a conversation its edits, and what was said last before them.

        Messages inserted at the end count among the last row's edits.
        """
        ends = array("i", bytes(4 * -(-len(symbols) // BLOCK)))  # the vector after each block
        after = 0
        for k in range(len(ends) - 1, -1, -1):
            ends[k] = after
            block = symbols[k * BLOCK:(k + 1) * BLOCK]
            if len(block) == BLOCK:
                after = self.block_before[after][sum(map(mul, block, PLACE_VALUES))]
            else:
                for symbol in reversed(block):
                    after = self.before[after, symbol]
        said = NOTHING
        for start in range(0, len(symbols), BLOCK):
            block = symbols[start:start + BLOCK]
            after = [ends[start // BLOCK]]
            for symbol in reversed(block[1:]):
                after.append(int(self.before[after[-1], symbol]))
            for k, symbol in enumerate(block):
                before = said
                edits, said = self.edits(after[-1 - k], symbol, said)
                if start + k == len(symbols) - 1:
                    last = said
                    while self.end[last]:
                        edits, last = edits + "I", DUE[last]
                yield edits, before


@lru_cache(maxsize=1)
def edit_tables() -> EditTables:
    return EditTables()


def new_roles(edits: str, said: int, symbol: int) -> tuple[list[str | None], int]:
    """Roles of the messages in a row's place, null if it keeps its own, and which has its text (-1 if none)."""
    roles, own = [], -1
    for edit in edits:
        if edit in "KR":
            own = len(roles)
        if edit != "D":
            said = KEPT[SYMBOLS[symbol][0]][said] if edit == "K" else DUE[said]
            roles.append(None if edit == "K" else SPEAKERS[said])
    return roles, own


def mark_faults(turns: DataFrame) -> DataFrame:
    """Each row's place in its conversation and its first fault: blank, duplicate, truncated or none.

    Rows are ordered by turn, nulls first, then role and text.  A duplicate repeats the role
    and text of an earlier row.  Extra columns are dropped.
    """
    order = Window.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_first() for c in ("turn", "role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    said = F.rtrim(F.translate(F.coalesce("text", F.lit("")), BLANKS, " " * len(BLANKS)))
    return turns.select("conv_id", "turn", "role", "text").withColumn("place", F.row_number().over(order)).withColumn(
        "fault", F.when(said == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation whole, row by row.

    ``turns`` has conv_id, turn, role and text.  Returns these with place, fault
    (see :func:`mark_faults`), edits and messages.  The edits are K (keep), R (give to
    the other speaker, cost 2), D (delete, cost 3; always for blank and duplicate rows)
    and I (insert an empty message, cost 2); a truncated row that stays costs 1.
    ``messages`` holds the role and text of what stands in the row's place.

    Only a few bytes per row of a conversation are held in one task; texts are
    joined to their edits by conversation and place, which no two rows share.
    """
    ship_package(turns.sparkSession)
    marked = StagedTables(turns.sparkSession, "conversations").write(mark_faults(turns), "marked")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type = None

        def rows():
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def edited():
            for key, group in groupby(rows(), itemgetter(0)):
                symbols = bytes(symbol for _, symbol in group)
                for place, (edits, said) in enumerate(edit_tables().repair(symbols)):
                    yield key, place + 1, edits, *new_roles(edits, said, symbols[place])

        found = edited()
        while some := list(islice(found, ROWS_AT_ONCE)):
            types = key_type, pa.int32(), pa.string(), pa.list_(pa.string()), pa.int32()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)],
                                             names=["conv_id", "place", "edits", "roles", "own"])

    initial = F.substring("role", 1, 1)
    kinds = F.array_position(F.array(*map(F.lit, "sua")), initial)
    symbol = F.when(F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)), 0).otherwise(
        1 + 2 * F.coalesce(kinds, F.lit(0)) + F.col("fault").isNotNull().cast("int")).cast("int")
    edits = (marked.select("conv_id", symbol.alias("symbol"), "place").repartition("conv_id")
             .sortWithinPartitions("conv_id", "place").select("conv_id", "symbol")
             .mapInArrow(edit, f"conv_id {kind}, place int, edits string, roles array<string>, own int"))
    messages = F.transform("roles", lambda role, k: F.struct(
        F.coalesce(role, F.col("role")).alias("role"), F.when(k == F.col("own"), F.col("text")).otherwise("").alias("text")))
    return marked.join(edits, ["conv_id", "place"]).select(
        "conv_id", "place", "turn", "role", "text", "fault", "edits", messages.alias("messages"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair took, from :func:`repair_conversations`.

    Returns conv_id, gaps (turn numbers missing between the first and the last), the
    number of blank, duplicate and truncated rows, illegal (neighbours out of turn),
    cost, audit (all edits in order) and repaired_sha256, the hash of the repaired
    messages as lines ``role:text``.  Rows are hashed as they stream by.
    """
    ship_package(repaired.sparkSession)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group in groupby(rows, itemgetter("conv_id")):
            count, audit, digest = dict.fromkeys(counts, 0), [], hashlib.sha256()
            turn, speaker, joint = None, None, b""
            for row in group:
                if row["turn"] is not None:
                    count["gaps"] += max(0, row["turn"] - turn - 1) if turn is not None else 0
                    turn = row["turn"]
                if row["fault"]:
                    count[row["fault"]] += 1
                initial = (row["role"] or "")[:1]
                count["illegal"] += speaker is not None and speaker + initial not in ("su", "ua", "au")
                speaker = initial
                audit.append(row["edits"])
                count["cost"] += sum(map(COSTS.get, row["edits"])) + (row["fault"] == "truncated" and "D" not in row["edits"])
                for message in row["messages"]:
                    digest.update(joint + f"{message['role']}:{message['text']}".encode())
                    joint = b"\n"
            yield {"conv_id": key, **count, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = reported(batches)
        while some := list(islice(found, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(some)

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(report, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"))
