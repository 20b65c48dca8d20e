"""Repairing the turn structure of chat logs with the fewest edits.

A sound conversation is an optional system turn followed by one or more pairs of a user turn and an
assistant turn.  Each turn is kept, given another role or deleted, and missing turns are inserted
without text, at the least total cost.  The least costs of finishing a conversation from each of
four positions in that pattern form a cost vector; a Viterbi pass from the last turn to the first
gives the vector behind every turn, and the cheapest edits follow from these vectors.

A conversation of any length is worked on in chunks side by side.  A chunk starts from speculative
vectors, as the turns after it are in another task.  Vectors that differ only by a constant lead to
the same edits, so there are few different ones, and after a few turns all of them have usually
become one.  Fix-up passes join the chunks where they have not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ordering import with_global_position
from reviewlens.workspace import Workspace, workspace_for

#: Turns that one task works on at a time.
CHUNK = 1 << 16
RESULT_ROWS = 4096
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = [None, "blank", "duplicate", "truncated"]
#: Positions in the pattern: at the start, after the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which turn comes next, and so which can be inserted, at each position.
NEXT = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

_SPACES = " \t\n\x0b\f\r"
EDIT_COLUMNS = "conv_id long, place long, turn long, old_role string, fault string, edit string, role string, text string"


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs when turns may also be inserted; two in a row are the most that ever help."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[at]]) for at, c in enumerate(costs)]
    return tuple(costs)


_NEVER = 1 << 20
FINISHED = _with_inserts([0, _NEVER, _NEVER, 0])


def _choices(after: tuple[int, ...], initial: int, fault: int, at: int) -> list[tuple[str, int, int]]:
    """Letter, cost to the end and next position of each edit of a turn."""
    found = [("D", DELETE + after[at], at)]
    if fault not in (BLANK, DUPLICATE):
        extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
        if initial == NEXT[at] or (at == START and initial == SYSTEM):
            found.append(("K", extra + after[initial], initial))
        if initial != NEXT[at]:
            found.append(("R", REROLE + extra + after[NEXT[at]], NEXT[at]))
    return found


@lru_cache(None)
def before(after: tuple[int, ...], initial: int, fault: int) -> tuple[int, ...]:
    """The cost vector before a turn, less a constant, given the one after it."""
    costs = _with_inserts([min(c for _, c, _ in _choices(after, initial, fault, at)) for at in range(4)])
    return tuple(c - min(costs) for c in costs)


@lru_cache(None)
def edits_of(after: tuple[int, ...], initial: int, fault: int, at: int) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits up to and including a turn, and the next position."""
    costs = _with_inserts([min(c for _, c, _ in _choices(after, initial, fault, q)) for q in range(4)])
    done = ""
    while True:
        open_to = [*_choices(after, initial, fault, at), ("I", INSERT + costs[NEXT[at]], NEXT[at])]
        letter, _, at = min(c for c in open_to if c[1] == costs[at])
        done += letter
        if letter != "I":
            return done, at


def _all_vectors() -> list[tuple[int, ...]]:
    """Every vector that any turns can lead to."""
    found = [FINISHED]
    for after in found:
        for initial in range(4):
            for fault in range(4):
                new = before(after, initial, fault)
                if new not in found:
                    found.append(new)
    return found


VECTORS = _all_vectors()
_NUMBER = {v: i for i, v in enumerate(VECTORS)}


def _turns_of(chunk: pa.Table) -> list[dict]:
    return chunk.sort_by([("place", "descending")]).to_pylist()


def _speculated(chunk: pa.Table) -> pa.Table:
    """For each vector that may follow the chunk, the one before it.

    If the chunk's first conversation ends inside it, that is the same for all.
    """
    turns = _turns_of(chunk)
    first, last = turns[-1]["conv_id"], turns[0]["conv_id"]
    starts = VECTORS if first == last else [FINISHED]
    reached = {v: v for v in starts}
    for turn in turns:
        if turn["conv_id"] == first:
            step = {v: before(v, turn["initial"], turn["fault"]) for v in set(reached.values())}
            reached = {v: step[now] for v, now in reached.items()}
    leads = [_NUMBER[reached.get(v, reached[starts[0]])] for v in VECTORS]
    return pa.table({"chunk": pa.array([turns[0]["chunk"]], pa.int64()), "first_conv": pa.array([first], pa.int64()), "last_conv": pa.array([last], pa.int64()), "leads": pa.array([leads], pa.list_(pa.int32()))})


def _costed(chunk: pa.Table) -> pa.Table:
    """The number of the vector behind every turn."""
    turns, found = _turns_of(chunk), []
    conv, after = turns[0]["conv_id"], VECTORS[turns[0]["behind"]]
    for turn in turns:
        if turn["conv_id"] != conv:
            conv, after = turn["conv_id"], FINISHED
        found.append(_NUMBER[after])
        after = before(after, turn["initial"], turn["fault"])
    columns = {c: pa.array([t[c] for t in turns], pa.int64()) for c in ("conv_id", "place")}
    return pa.table(columns | {c: pa.array([t[c] for t in turns], pa.int32()) for c in ("initial", "fault")} | {"behind": pa.array(found, pa.int32())})


def _stitched(speculated: DataFrame, ws: Workspace) -> DataFrame:
    """``chunk, behind``: the vector that really follows each chunk.

    ``leads`` gives the vector before a chunk for each one behind it.  While that still depends on
    later chunks, it is joined with theirs; each pass doubles how far a chunk has looked ahead.
    """
    later = speculated.select((F.col("chunk") - 1).alias("chunk"), F.col("first_conv").alias("later_conv"), F.lit(True).alias("is_later"))
    goes_on = F.coalesce("is_later", F.lit(False)) & F.col("last_conv").eqNullSafe(F.col("later_conv"))
    links = speculated.join(later, "chunk", "left").withColumn("goes_on", goes_on)
    depends = F.col("goes_on") & (F.size(F.array_distinct("leads")) > 1)
    ended = F.transform("leads", lambda _: F.element_at("leads", _NUMBER[FINISHED] + 1))
    leads = F.when(F.col("goes_on"), F.col("leads")).otherwise(ended)
    links = ws.write(links.select("chunk", "goes_on", leads.alias("leads"), F.when(depends, F.col("chunk") + 1).alias("waits_for")), "links-0")
    passes = 0
    while links.where("waits_for is not null").limit(1).count():
        passes += 1
        other = links.select(F.col("chunk").alias("waits_for"), F.col("leads").alias("other"), F.col("waits_for").alias("next"))
        joined = F.when(F.col("other").isNull(), F.col("leads")).otherwise(F.transform("other", lambda v: F.element_at("leads", v + 1)))
        links = ws.write(links.join(other, "waits_for", "left").select("chunk", "goes_on", joined.alias("leads"), F.col("next").alias("waits_for")), f"links-{passes}")
    known = links.select((F.col("chunk") - 1).alias("chunk"), F.element_at("leads", 1).alias("known"))
    behind = F.when(F.col("goes_on"), F.col("known")).otherwise(F.lit(_NUMBER[FINISHED]))
    return links.join(known, "chunk", "left").select("chunk", behind.alias("behind"))


def _traced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits in order.  Each turn comes as two rows: what is known of its costs, then its text."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), *[(c, pa.string()) for c in ("old_role", "fault", "edit", "role", "text")]])
    rows: list[tuple] = []
    conv = at = costs = place = None

    def insert(position: int) -> int:
        rows.append((conv, place, None, None, None, "I", ROLES[NEXT[position]], ""))
        return NEXT[position]

    def finish() -> None:
        position = at
        while position is not None and FINISHED[position]:
            position = insert(position)

    for batch in batches:
        for row in batch.to_pylist():
            if row["text"] is None:
                costs = row
                continue
            if at is None or row["conv_id"] != conv:
                finish()
                conv, at = row["conv_id"], START
            place = row["place"]
            letters, moved = edits_of(VECTORS[costs["behind"]], costs["initial"], costs["fault"], at)
            for _ in letters[1:]:
                at = insert(at)
            role = ROLES[moved] if letters[-1] == "R" else row["role"]
            rows.append((conv, place, row["turn"], row["role"], FAULTS[costs["fault"]], letters[-1], role, row["text"]))
            at = moved
            if len(rows) >= RESULT_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows.clear()
    finish()
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def repaired_turns(turns: DataFrame, chunk: int = CHUNK, workspace: Workspace | None = None) -> DataFrame:
    """Every edit of ``turns (conv_id, turn, role, text, ...)``, one row each.

    Columns: ``conv_id, place, turn, old_role, fault, edit, role, text``.  ``edit`` is K (kept), R (given
    another role), D (deleted) or I (inserted); rows other than D, in order, are the repaired
    conversation.  ``fault`` is the turn's first of: ``blank``, ``duplicate`` (role and text seen earlier
    in the conversation), ``truncated`` (does not end in a full stop, question or exclamation mark).
    Blank turns and duplicates are always deleted; a truncated turn that stays costs a little.

    Turns are ordered by number, those without one first, and by role and text where it is equal.  Null
    roles and texts count as empty, and turns without a ``conv_id`` as one conversation.  Other columns
    are left out; an empty table gives an empty one.  All rows of a conversation are in one partition, in
    order, as a whole conversation may have to be read in one go; it is never held in memory.
    """
    ws = workspace_for(turns, "dialogue-repair", workspace)
    given = turns.select(*[F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")], *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = with_global_position(given, order, "place", workspace=ws, name="turns")

    content = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"))
    seen = placed.groupBy("conv_id", content.alias("content")).agg(F.min("place").alias("place"))
    trimmed = F.btrim("text", F.lit(_SPACES))
    ends_well = F.substring(trimmed, -1, 1).isin(".", "!", "?")
    initial = F.lit(0)
    for letter, number in INITIALS.items():
        initial = F.when(F.substring("role", 1, 1) == letter, number).otherwise(initial)
    marks = placed.select("conv_id", "place", initial.alias("initial"), (trimmed == "").alias("blank"), ends_well.alias("ends_well"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("is_first").isNull(), DUPLICATE).when(~F.col("ends_well"), TRUNCATED).otherwise(NO_FAULT)
    marks = marks.join(seen.select("place", F.lit(True).alias("is_first")), "place", "left")
    steps = ws.write(marks.select("conv_id", "place", "initial", fault.alias("fault"), F.floor(F.col("place") / chunk).alias("chunk")), "steps")

    speculated = steps.groupBy("chunk").applyInArrow(_speculated, "chunk long, first_conv long, last_conv long, leads array<int>")
    ends = _stitched(ws.write(speculated, "speculated"), ws)
    costed = steps.join(ends, "chunk").groupBy("chunk").applyInArrow(_costed, "conv_id long, place long, initial int, fault int, behind int")

    texts = placed.select("conv_id", "place", "turn", "role", "text")
    both = texts.unionByName(costed, allowMissingColumns=True)
    sorted_rows = both.repartition("conv_id").sortWithinPartitions(F.col("conv_id").asc_nulls_first(), "place", F.col("text").isNotNull())
    return sorted_rows.mapInArrow(_traced, EDIT_COLUMNS)


class _Report:
    """What is reported of one conversation, from its edits in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.faults, self.illegal, self.cost, self.audit = conv_id, dict.fromkeys(FAULTS, 0), 0, 0, []
        self.lowest = self.turn = self.initial = None
        self.distinct, self.turns, self.repaired = 0, 0, hashlib.sha256()

    def add(self, row: dict) -> None:
        edit, fault = row["edit"], row["fault"]
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (LEFT_TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.repaired.update(("\n" * (self.turns > 0) + row["role"] + ":" + row["text"]).encode("utf-8", "replace"))
            self.turns += 1
        if edit == "I":
            return
        self.faults[fault] += 1
        initial = row["old_role"][:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if row["turn"] is not None:
            self.lowest = row["turn"] if self.lowest is None else self.lowest
            self.distinct += row["turn"] != self.turn
            self.turn = row["turn"]

    def values(self) -> list:
        gaps = 0 if self.lowest is None else self.turn - self.lowest + 1 - self.distinct
        return [self.conv_id, gaps, *[self.faults[f] for f in FAULTS[1:]], self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest()]


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _reported(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * (1 + len(_COUNTS)) + [pa.string()] * 2
    names = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    now, done = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now.conv_id:
                done += [now.values()] if now else []
                now = _Report(row["conv_id"])
            now.add(row)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
            done = []
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(now.values(), types)], names=names)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, chunk: int = CHUNK, workspace: Workspace | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and a digest.

    ``gaps`` counts missing turn numbers between the lowest and the highest, ``illegal`` neighbouring
    turns whose roles don't follow each other.  ``repaired_sha256`` is of ``role:text`` of the repaired
    turns, joined by line feeds.  Each ``conv_id`` of ``conversations`` that has no turn gets zeros, no
    edits and the digest of nothing.
    """
    counts = "".join(f", {c} long" for c in _COUNTS)
    found = repaired_turns(turns, chunk, workspace).mapInArrow(_reported, f"conv_id long{counts}, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    known = conversations.select(F.col("conv_id").cast("long").alias("known")).distinct()
    joined = known.join(found, F.col("known").eqNullSafe(F.col("conv_id")), "left")
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.select(F.col("known").alias("conv_id"), *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in found.columns[1:]])
