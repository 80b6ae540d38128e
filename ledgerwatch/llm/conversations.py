"""Repair of conversations at the least cost, by weighted interval parsing.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation. Rows are kept, given another role, deleted, or
joined by inserted turns; the repair grammar derives exactly the edit sequences
that end in a sound conversation. In Chomsky normal form its symbols are pairs of
places in the pattern: (p, q) derives every edited span that leads from p to q,
and every binary rule is (p, q) -> (p, r) (r, q). A span's cell holds the cheapest
derivation of each symbol with its edits. Cells are built bottom-up by span length.
As the rules hold for any middle place, every split of a span gives the same cell,
so one split per span is enough.

A conversation may be larger than a task. The first pass reads narrow rows in range
partitions and leaves one cell per conversation and partition; the second joins the
cells and streams the texts past the edits.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

WHITE = " \t\n\x0b\x0c\r"
REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
#: Places in the pattern: before the first turn, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
TURNS = {(START, SYSTEM): "s", (START, USER): "u", (SYSTEM, USER): "u", (USER, ASSISTANT): "a", (ASSISTANT, USER): "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Spans up to this many rows recur often enough to keep their cells.
REMEMBERED = 16

Cell = dict[tuple[int, int], tuple[int, str]]


def _best(options: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, found in options:
        if symbol not in cell or found < cell[symbol]:
            cell[symbol] = found
    return cell


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans taken together.

    Edits of equal cost over the same rows are never prefixes of each other, so the
    least edits of the whole consist of the least edits of its parts.
    """
    return _best(
        ((p, q), (cost + more, edits + rest))
        for (p, r), (cost, edits) in left.items()
        for (middle, q), (more, rest) in right.items()
        if middle == r
    )


def _insertions() -> Cell:
    """Closure of insertion: what inserted turns alone lead to."""
    one = {places: (INSERT, "I") for places, role in TURNS.items() if role in ROLES}
    closure: Cell = {(p, p): (0, "") for p in range(4)}
    while True:
        longer = _best([*closure.items(), *join_cells(closure, one).items()])
        if longer == closure:
            return closure
        closure = longer


INSERTIONS = _insertions()


def _one_row(kind: str) -> Cell:
    """The cell of one row, with what may be inserted before it.

    ``kind`` is the row's role initial (``-`` for any other), in upper case if the
    row is truncated, or ``x`` if it must go.
    """
    edits = {(p, p): (DELETE, "D") for p in range(4)}
    if kind != "x":
        extra = TRUNCATED * kind.isupper()
        for places, role in TURNS.items():
            if role == kind.lower():
                edits[places] = (extra, "K")
            elif role in ROLES:
                edits[places] = (extra + REROLE, "R")
    return join_cells(INSERTIONS, edits)


def _cell_of(kinds: str) -> Cell:
    if len(kinds) == 1:
        return _one_row(kinds)
    half = 1 << (len(kinds) - 1).bit_length() - 1
    return join_cells(parse(kinds[:half]), parse(kinds[half:]))


_remembered = lru_cache(1 << 16)(_cell_of)


def parse(kinds: str) -> Cell:
    """The cell of a span, from its rows' kinds (see ``_one_row``)."""
    return _remembered(kinds) if len(kinds) <= REMEMBERED else _cell_of(kinds)


def cheapest(cells: Iterable[Cell]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from the cells of its spans, in order."""
    level = list(cells)
    while len(level) > 1:
        level = [join_cells(*level[k : k + 2]) if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
    whole = join_cells(level[0], INSERTIONS)
    return min(whole[START, end] for end in (START, ASSISTANT) if (START, end) in whole)


def apply_edits(edits: str, rows: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """The repaired turns (edit, role, text), read from a stream of (role, text)."""
    rows, place = iter(rows), START
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K" and role[0] == "s":
            place = SYSTEM
        else:
            place = ASSISTANT if place == USER else USER
            if edit != "K":
                role = "assistant" if place == ASSISTANT else "user"
        yield edit, role, text


def _ordered(turns: DataFrame) -> DataFrame:
    """Rows with what orders them: turn (null first), role, then the text by its head and digest."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumns({"head": F.substring("text", 1, 64), "digest": F.md5("text")})


ORDER = ["conv_id", "turn", "role", "head", "digest"]
SPAN = "conv_id bigint, part int, span string"


def _kinds(rows: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies and their first fault."""
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    distinct = rows.withColumn("fault", fault).groupBy(*ORDER, "fault").agg(F.count("*").alias("copies"))
    # The first turn with a role and text is joined by the turn too, so no key is hot.
    turn = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    first = distinct.groupBy("conv_id", "role", "digest").agg(F.min(turn).alias("first"))
    first = first.select(*[F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "digest")], F.col("first.turn").alias("_turn"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("conv_id", "turn", "role", "digest")]
    return distinct.join(first, same, "left").select(*ORDER, "fault", "copies", F.col("_digest").isNotNull().alias("first"))


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation in this range partition: its cell, counts and edges."""
    part, out = TaskContext.get().partitionId(), []
    for conv_id, rows in groupby(_rows_of(batches), itemgetter(0)):
        kinds, roles, turns = [], [], []
        count = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        for _, turn, role, fault, copies, first in rows:
            initial = role[:1]
            if fault == "blank":
                count["blank"] += copies
                kinds.append("x" * copies)
            else:
                count["duplicate"] += copies - first
                count["truncated"] += first and fault == "truncated"
                kind = initial if initial in ("s", "u", "a") else "-"
                if fault == "truncated":
                    kind = {"-": "O"}.get(kind, kind.upper())
                kinds.append(kind * first + "x" * (copies - first))
            count["illegal"] += copies - 1 + bool(roles and not _legal(roles[-1], initial))
            roles[1:] = [initial]
            if turn is not None and turn not in turns[-1:]:
                count["distinct"] = count.get("distinct", 0) + 1
                turns[1:] = [turn]
        cell = [[*symbol, *found] for symbol, found in parse("".join(kinds)).items()]
        out.append((conv_id, part, json.dumps({"cell": cell, "roles": [roles[0], roles[-1]], "turns": turns, **count})))
        if len(out) == 1000:
            yield _batch(out, ["conv_id", "part", "span"], [pa.int64(), pa.int32(), pa.string()])
            out = []
    yield _batch(out, ["conv_id", "part", "span"], [pa.int64(), pa.int32(), pa.string()])


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def _summary(spans: list[dict]) -> tuple:
    """Counts, cost and edits of a conversation from its spans in order."""
    total = {k: sum(s[k] for s in spans) for k in ("blank", "duplicate", "truncated", "illegal")}
    total["illegal"] += sum(not _legal(a["roles"][1], b["roles"][0]) for a, b in zip(spans, spans[1:]))
    timed = [s for s in spans if s["turns"]]
    gaps = 0
    if timed:
        distinct = sum(s["distinct"] for s in timed) - sum(a["turns"][-1] == b["turns"][0] for a, b in zip(timed, timed[1:]))
        gaps = timed[-1]["turns"][-1] - timed[0]["turns"][0] + 1 - distinct
    cost, edits = cheapest({(p, q): (c, e) for p, q, c, e in s["cell"]} for s in spans)
    return gaps, total["blank"], total["duplicate"], total["truncated"], total["illegal"], cost, edits


def _second_pass(turns: DataFrame, finish: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Bring each conversation's spans, then its rows in order, before ``finish``."""
    rows = _ordered(turns)
    narrow = _kinds(rows).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    spans = narrow.select("conv_id", "turn", "role", "fault", "copies", "first").mapInArrow(_spans, SPAN)
    both = spans.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("part").asc_nulls_last(), "turn", "role", "head", "digest")
    both = both.select("conv_id", "span", "role", "text")
    target = turns.sparkSession.range(0).selectExpr(*[f"cast(null as {kind}) {name}" for name, kind in (c.split() for c in schema.split(", "))]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        names, types = target.names, [to_arrow_type(f.dataType) for f in target.fields]
        out, size = [], 0
        for conv_id, group in groupby(_rows_of(batches), itemgetter(0)):
            found = []
            for _, span, role, text in group:
                if span is None:
                    break
                found.append(json.loads(span))
            stream = _with_first((role, text), ((r, t) for _, _, r, t in group))
            for row in finish(conv_id, _summary(found), stream):
                out.append(row)
                size += 100 + sum(len(v) for v in row if isinstance(v, str))
                if size > 1 << 22:
                    yield _batch(out, names, types)
                    out, size = [], 0
        yield _batch(out, names, types)

    return both.mapInArrow(run, target)


def _with_first(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def _report(conv_id: int | None, summary: tuple, rows: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    digest, separator = hashlib.sha256(), ""
    for _, role, text in apply_edits(summary[-1], rows):
        digest.update(f"{separator}{role}:{text}".encode())
        separator = "\n"
    yield conv_id, *summary, digest.hexdigest()


def _turns(conv_id: int | None, summary: tuple, rows: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    for position, (edit, role, text) in enumerate(apply_edits(summary[-1], rows)):
        yield conv_id, position, edit, role, text


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A null role or text counts as one space; rows with a null ``conv_id``
    are one conversation. Rows go by turn, nulls first; ties by role, then text.
    A row's first fault counts: ``blank``, ``duplicate`` (role and text seen earlier
    in the conversation) or ``truncated`` (no closing ``.``, ``!`` or ``?``).

    Keeping a row costs 0, another role 3, deletion 4, an inserted empty turn 3; a
    truncated row that stays adds 3. Blank and duplicate rows must go. Returns
    ``conv_id``, ``gaps`` (turn numbers left out), the three counts, ``illegal``
    (adjacent roles that may not follow each other), ``cost``, ``audit`` (initials
    of the edits in order; of equally cheap ones the least) and
    ``repaired_sha256``, the digest of the repaired ``role:text`` lines.
    """
    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return _second_pass(turns, _report, f"conv_id bigint, {counts}, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, by the rules of ``conversation_repairs``.

    Returns ``conv_id``, ``position`` (from 0), ``edit`` (K kept, R given another
    role, I inserted), ``role`` and ``text``.
    """
    return _second_pass(turns, _turns, "conv_id bigint, position bigint, edit string, role string, text string")
