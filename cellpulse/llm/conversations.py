"""Repair of conversations whose turns are missing, repeated, cut off or given
to the wrong speaker.

A good conversation is an optional system turn followed by pairs of a user and
an assistant turn. The cheapest edits that lead there are found from the end:
each row has a vector of the costs still to come, one for each state that the
turns before it may have reached. Only some of these vectors are kept, about as
many as rows lie between two of them; walking forward, one such stretch at a
time is computed again to read off the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import by_size, stored

SPACE = " \t\n\x0b\f\r"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5  # costs
COST = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}
# What was said last: nothing, system, user, assistant.
STATES = range(4)
NEXT = (2, 2, 3, 2)  # the state after the turn that a state calls for
ROLE = {2: "user", 3: "assistant"}
KEEP = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
NEVER = (None,) * 4
#: Text of one segment of a conversation, the unit that a task holds.
SEGMENT_BYTES = 1 << 20

Costs = tuple[float, float, float, float]


def with_inserts(costs: list[float]) -> Costs:
    """Costs if turns may also be inserted first."""
    user = min(costs[2], INSERT + costs[3])
    reply = min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, reply


#: After the last row: all said in pairs, or nothing at all.
END = with_inserts([0, inf, inf, 0])


def before(after: Costs, fault: int, initial: str) -> Costs:
    """Costs before a row from those after it."""
    if fault in (BLANK, DUPLICATE):
        return with_inserts([DELETE + c for c in after])
    extra = UNFINISHED if fault == TRUNCATED else 0
    keep = KEEP.get(initial, NEVER)
    return with_inserts(
        [
            min(
                DELETE + after[s],
                extra + REROLE + after[NEXT[s]],
                inf if keep[s] is None else extra + after[keep[s]],
            )
            for s in STATES
        ]
    )


def edits(
    faults: list[int], initials: list[str], state: int, end: Costs, last: bool = True
) -> Iterator[tuple[int, str, int]]:
    """The cheapest edits of a run of rows as (row, initial of the edit, state
    after it), from ``state`` on and with the costs ``end`` after the run. Of
    equally cheap ones, the first in ASCII order. The ``last`` run of a
    conversation also gets the turns that lack at its end."""
    rows = len(faults)
    stretch = isqrt(rows) + 1
    checkpoints = {}
    costs = end
    for i in range(rows - 1, -1, -1):
        if (i + 1) % stretch == 0 or i == rows - 1:
            checkpoints[i // stretch] = costs
        costs = before(costs, faults[i], initials[i])
    for start in range(0, rows, stretch):
        stop = min(start + stretch, rows)
        vectors = [checkpoints[start // stretch]]
        for i in range(stop - 1, start - 1, -1):
            vectors.append(before(vectors[-1], faults[i], initials[i]))
        vectors.reverse()
        for i in range(start, stop):
            now, after = vectors[i - start], vectors[i - start + 1]
            extra = UNFINISHED if faults[i] == TRUNCATED else 0
            while DELETE + after[state] != now[state] and INSERT + now[NEXT[state]] == now[state]:
                state = NEXT[state]
                yield i, "I", state
            kept = KEEP.get(initials[i], NEVER)[state]
            if DELETE + after[state] == now[state]:
                yield i, "D", state
            elif kept is not None and extra + after[kept] == now[state]:
                state = kept
                yield i, "K", state
            else:
                state = NEXT[state]
                yield i, "R", state
    while last and state not in (0, 3):
        state = NEXT[state]
        yield rows, "I", state


def _repeats(column: pa.Array) -> np.ndarray:
    """Whether each value equals the one before it; NULL equals NULL."""
    one, two = column[1:], column[:-1]
    equal = pc.fill_null(pc.equal(one, two), False)
    equal = pc.or_(equal, pc.and_(pc.is_null(one), pc.is_null(two)))
    return np.append(False, equal.to_numpy(zero_copy_only=False))


def _segments(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Conversations in turn order, cut into stored segments that a task can
    hold. ``edge`` marks those that may not be a whole conversation."""
    conv = rows.schema[names["conv"]].dataType
    rows = rows.select(
        F.col(names["conv"]).alias("conv"),
        F.col(names["turn"]).cast("bigint").alias("turn"),
        *[F.coalesce(F.col(names[c]), F.lit("")).alias(c) for c in ("role", "text")],
    )
    # where the same role said the same before: by digest, so that no text moves
    said = rows.select("conv", "turn", F.unhex(F.sha2(F.concat_ws("\0", "role", "text"), 256)).alias("said"))
    place = F.coalesce("turn", F.lit(-(1 << 63)))
    first = said.groupBy(F.col("conv").alias("in_conv"), F.col("said").alias("same")).agg(
        F.min(place).alias("first"), F.max(place).alias("last")
    )
    first = first.where("first < last")
    marked = rows.withColumn("said", F.unhex(F.sha2(F.concat_ws("\0", "role", "text"), 256))).join(
        first, F.col("conv").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("same")), "left"
    )
    order = ["conv", "turn", "role", "text"]
    ordered = (
        marked.select(*order, F.coalesce(place > F.col("first"), F.lit(False)).alias("later"))
        .repartitionByRange("conv", "turn", "role", F.substring("text", 1, 32))
        .sortWithinPartitions(*order)
    )
    ending = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    fault = F.when(ending == "", BLANK).when(F.col("later"), DUPLICATE).when(~ending.isin(*".!?"), TRUNCATED)
    ordered = ordered.select(*order, F.coalesce(fault, F.lit(FINE)).alias("fault"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        last = None
        for batch in by_size(batches, "text", SEGMENT_BYTES):
            joined = batch if last is None else pa.concat_batches([last, batch])
            same = [_repeats(joined[c])[-batch.num_rows :] for c in order]
            last = batch.slice(batch.num_rows - 1)
            fault = batch["fault"].to_numpy()
            fault = np.where(np.all(same, axis=0) & (fault != BLANK), DUPLICATE, fault)
            starts = np.union1d(np.flatnonzero(~same[0]), 0)
            ends = pa.array(np.append(starts, batch.num_rows), pa.int32())
            edge = np.zeros(len(starts), bool)
            edge[[0, -1]] = True
            lists = [
                pa.ListArray.from_arrays(ends, pa.concat_arrays([column]))
                for column in (batch["turn"], batch["role"], batch["text"], pa.array(fault, pa.int32()))
            ]
            places = pa.array(number + np.arange(len(starts)))
            number += len(starts)
            yield pa.RecordBatch.from_arrays(
                [batch["conv"].take(pa.array(starts)), places, pa.array(edge), *lists],
                ["conv", "place", "edge", "turns", "roles", "texts", "faults"],
            )

    return stored(
        ordered.mapInArrow(
            cut,
            f"conv {conv.simpleString()}, place bigint, edge boolean, turns array<bigint>, "
            "roles array<string>, texts array<string>, faults array<int>",
        ),
        "conversation-segments",
    )


def _with_ends(segments: DataFrame) -> DataFrame:
    """Add ``end``, the costs after each segment of a conversation in several,
    and whether it is the ``last`` one."""

    def crossing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cost from each state before a segment to each one after it."""
        for batch in batches:
            costs = []
            for row in batch.select(["roles", "faults"]).to_pylist():
                ways = [tuple(0.0 if s == t else inf for s in STATES) for t in STATES]
                for role, fault in zip(reversed(row["roles"]), reversed(row["faults"])):
                    ways = [before(w, fault, role[:1]) for w in ways]
                costs.append([c for way in ways for c in way])
            yield pa.RecordBatch.from_arrays(
                [batch["conv"], batch["place"], pa.array(costs, pa.list_(pa.float64()))], ["conv", "place", "ways"]
            )

    def backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        later, costs = None, END
        for batch in batches:
            ends, lasts = [], []
            for row in batch.to_pylist():
                lasts.append(later != (row["conv"],))
                costs = END if lasts[-1] else costs
                later = (row["conv"],)
                ends.append(list(costs))
                costs = tuple(min(costs[t] + row["ways"][4 * t + s] for t in STATES) for s in STATES)
            yield pa.RecordBatch.from_arrays(
                [batch["place"], pa.array(ends, pa.list_(pa.float64())), pa.array(lasts)], ["at", "end", "last"]
            )

    conv = segments.schema["conv"].dataType.simpleString()
    ways = segments.select("conv", "place", "roles", "faults").mapInArrow(
        crossing, f"conv {conv}, place bigint, ways array<double>"
    )
    ways = ways.repartition("conv").sortWithinPartitions("conv", F.desc("place"))
    ends = ways.mapInArrow(backward, "at bigint, end array<double>, last boolean")
    return segments.join(ends, F.col("place") == F.col("at")).drop("at")


class Repair:
    """One conversation while its rows go by."""

    def __init__(self, conv):
        self.conv, self.state, self.cost, self.kept = conv, 0, 0, 0
        self.faults, self.illegal, self.initial = [0] * 4, 0, None
        self.turns, self.first, self.turn = 0, None, None
        self.audit, self.digest = [], hashlib.sha256()

    def count(self, turn: int | None, initial: str, fault: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.turns += 1

    def turns_of(self, segment: dict) -> Iterator[dict]:
        """The repaired turns of the next segment."""
        roles, texts, faults = segment["roles"], segment["texts"], segment["faults"]
        initials = [role[:1] for role in roles]
        for row in zip(segment["turns"], initials, faults):
            self.count(*row)
        for i, edit, self.state in edits(faults, initials, self.state, tuple(segment["end"]), segment["last"]):
            self.audit.append(edit)
            self.cost += COST[edit]
            if edit == "D":
                continue
            if edit != "I" and faults[i] == TRUNCATED:
                self.cost += UNFINISHED
            role = roles[i] if edit == "K" else ROLE[self.state]
            text = "" if edit == "I" else texts[i]
            self.digest.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            yield {"conv": self.conv, "place": self.kept, "edit": edit, "role": role, "text": text}
            self.kept += 1

    def report(self) -> dict:
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.turns
        return {
            "conv": self.conv,
            "gaps": min(gaps, (1 << 63) - 1),
            "blank": self.faults[BLANK],
            "duplicate": self.faults[DUPLICATE],
            "truncated": self.faults[TRUNCATED],
            "illegal": self.illegal,
            "cost": self.cost,
            "audit": "".join(self.audit),
            "repaired_sha256": self.digest.hexdigest(),
        }


FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _walk(segments: DataFrame, report: bool) -> DataFrame:
    """Walk conversations forward, whose segments follow each other."""
    numbers, words = (FIGURES, ["audit", "repaired_sha256"]) if report else (["place"], ["edit", "role", "text"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = None
        for batch in batches:
            fields = [batch.schema.field("conv"), *[pa.field(n, pa.int64()) for n in numbers]]
            schema = pa.schema(fields + [pa.field(w, pa.string()) for w in words])
            out = []
            for i in range(batch.num_rows):
                (segment,) = batch.slice(i, 1).to_pylist()
                repair = repair or Repair(segment["conv"])
                for turn in repair.turns_of(segment):
                    if not report:
                        out.append(turn)
                if segment["last"]:
                    if report:
                        out.append(repair.report())
                    repair = None
            yield pa.RecordBatch.from_pylist(out, schema)

    conv = segments.schema["conv"].dataType.simpleString()
    columns = [f"conv {conv}", *[f"{n} bigint" for n in numbers], *[f"{w} string" for w in words]]
    return segments.mapInArrow(walk, ", ".join(columns))


def _repaired(rows: DataFrame, conv: str, turn: str, role: str, text: str, report: bool) -> DataFrame:
    segments = _segments(rows, {"conv": conv, "turn": turn, "role": role, "text": text})
    end = F.array(*[F.lit(float(c)) for c in END])
    whole = segments.where("NOT edge").select("*", end.alias("end"), F.lit(True).alias("last"))
    parts = _with_ends(segments.where("edge")).repartition("conv").sortWithinPartitions("conv", "place")
    return _walk(whole, report).unionAll(_walk(parts, report)).withColumnRenamed("conv", conv)


def repair_report(
    rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Rows follow ``turn`` (NULL first), then role and text. A row is blank,
    repeats a role and text seen earlier, or ends without ``.``, ``!`` or ``?``;
    the first of these counts. ``gaps`` are turn numbers that lack a row, and
    ``illegal`` neighbours whose roles can't follow each other. ``audit`` lists
    the edits in order: D deletes a row (needed for blank and repeated ones), I
    inserts an empty turn, K keeps, R gives to the other speaker; of equally
    cheap lists the first in ASCII order. ``repaired_sha256`` digests the
    repaired ``role:text`` lines.

    NULL roles and texts count as empty; a role with another initial than s, u
    or a has to be changed or deleted. NULL names a conversation of its own. An
    empty table gives an empty result. A conversation longer than a segment is
    read by one task at the end, as its digest needs it in order, but never
    held as a whole.
    """
    return _repaired(rows, conv, turn, role, text, report=True)


def repaired_turns(
    rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired conversations: one row for each turn with its ``place`` from
    0, its ``edit`` (K, R or I), role and text. See ``repair_report``."""
    return _repaired(rows, conv, turn, role, text, report=False)
