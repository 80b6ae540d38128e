"""Packing of tokenised documents into few sequences of fixed length.

How many pieces there are of each length decides how well they pack, and that
histogram has at most as many entries as a sequence has tokens, whatever the
corpus. So the plan is made from the histogram alone: a linear program over
configurations (multisets of lengths that fit one sequence) is solved by
multiplicative weights. Each length has a price; a knapsack recursion finds the
dearest configuration around every length; prices of lengths covered too little
rise. The solution is rounded down to whole sequences; the pieces left are packed best
fit, longest first. Spark then deals the pieces out to the planned
places by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerwatch.llm.batches import staged
from ledgerwatch.llm.byte_codec import byte_codec

ROUNDS, LEARNING_RATE = 5, 0.3
#: Tokens that a sequence planned by the linear program may leave free; pieces of others are packed best fit.
SLACK = 0
RANK_BUCKETS = 256
Plan = list[tuple[tuple[int, ...], int]]


def dearest_fill(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every capacity the largest total price of lengths that fit, and one length to take (0: none).

    ``prices[l]`` is the price of length l; lengths that are not there cost minus infinity.
    """
    best, take = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        options = prices[1 : room + 1] + best[room - 1 :: -1][:room]
        k = int(options.argmax())
        best[room], take[room] = (options[k], k + 1) if options[k] > best[room - 1] else (best[room - 1], 0)
    return best, take


def _fill(room: int, take: np.ndarray) -> list[int]:
    out = []
    while room > 0:
        if take[room]:
            out.append(int(take[room]))
            room -= out[-1]
        else:
            room -= 1
    return out


def solve(counts: np.ndarray, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """Fractional numbers of sequences per configuration that just cover ``counts``."""
    lengths, width = np.flatnonzero(counts), len(counts) - 1
    weight, covered = np.ones(len(lengths)), np.zeros(len(counts))
    total: Counter = Counter()
    for step in range(1, rounds + 1):
        prices = np.full(len(counts), -np.inf)
        prices[lengths] = lengths / width * weight
        _, take = dearest_fill(prices)
        due = counts * (step / rounds)
        for length in lengths[::-1].tolist():
            if covered[length] < due[length]:
                config = (length, *sorted(_fill(width - length, take), reverse=True))
                amount = (due[length] - covered[length]) / config.count(length)
                total[config] += amount
                for other in config:
                    covered[other] += amount
        weight *= np.exp(-LEARNING_RATE * np.clip(covered[lengths] / due[lengths] - 1, -1, 1))
    return total


def best_fit(counts: np.ndarray) -> Plan:
    """Longest first, each into the sequence with the least room that still suffices; equal sequences go together."""
    width = len(counts) - 1
    open_: dict[int, Counter] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in range(length, width):
            while left and open_.get(room):
                config, n = open_[room].popitem()
                moved = min(n, left)
                if n > moved:
                    open_[room][config] = n - moved
                # The rest of this group may take another piece of the same length later on.
                open_.setdefault(room - length, Counter())[(*config, length)] += moved
                left -= moved
        each = width // length
        if left >= each:
            open_.setdefault(width - each * length, Counter())[(length,) * each] += left // each
        if left % each:
            open_.setdefault(width - left % each * length, Counter())[(length,) * (left % each)] += 1
    return [item for group in open_.values() for item in group.items()]


def plan(counts: np.ndarray) -> Plan:
    """Configurations and how many sequences to fill by each; every piece has exactly one place."""
    left, chosen = counts.astype(np.int64).copy(), Counter()
    chosen[(len(counts) - 1,)] += int(left[-1])
    left[-1] = 0
    for config, amount in sorted(solve(left).items(), key=lambda x: (-sum(x[0]), -x[1])):
        need = Counter(config)
        n = min(int(amount), *(int(left[k]) // m for k, m in need.items()))
        if n > 0 and sum(config) >= len(counts) - 1 - SLACK:
            chosen[config] += n
            for k, m in need.items():
                left[k] -= n * m
    for config, n in best_fit(left):
        chosen[config] += n
    return [(config, n) for config, n in sorted(chosen.items()) if n]


def places(chosen: Plan) -> dict[str, np.ndarray]:
    """For each length and run of ranks where its pieces go, sorted by length and first rank."""
    rows, ranks, sequence = [], Counter(), 0
    for config, n in chosen:
        offset = 0
        for length, each in sorted(Counter(config).items(), reverse=True):
            rows.append((length, ranks[length], each, sequence, offset))
            ranks[length] += n * each
            offset += each * length
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "each", "sequence", "offset"), table.T))


def cut_texts(docs: DataFrame, tokenizer_file: str, width: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Pieces of every text's ids plus the end id, the first one shorter where they do not fill whole pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_codec(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                stop, piece, start = (len(ids) // 4 - 1) % width + 1, 0, 0
                while start < len(ids) // 4:
                    rows.append((key, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    piece, start, stop = piece + 1, stop, stop + width
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (batch.schema.field("id").type, pa.int32(), *[pa.int64()] * 3))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, width: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all texts into sequences of at most ``width`` tokens.

    Each text's ids are followed by ``end_id``; a null text is an empty one. Only
    longer texts are cut, into pieces of ``width`` tokens of which the first may be
    shorter. Returns a row per piece: ``doc_id``, ``piece``, ``start`` (tokens of
    the text before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset`` (its place there;
    sequences have no gaps).
    """
    pieces = staged(cut_texts(docs, tokenizer_file, width, end_id, id_column, text_column), "pieces")
    # Ranks among equal lengths: within hash buckets, plus what the buckets before hold.
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS))
    sizes = pieces.groupBy("length", bucket.alias("bucket")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counts = np.zeros(width + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    chosen = places(plan(counts))

    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("bucket", bucket).withColumn("rank", F.row_number().over(own) - 1)
    ranked = ranked.join(sizes.select("length", "bucket", "before"), ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.int64(1) << 48
        keys = chosen["length"] * shift + chosen["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length * shift + rank, side="right") - 1
            run, slot = np.divmod(rank - chosen["rank"][at], chosen["each"][at])
            sequence, offset = chosen["sequence"][at] + run, chosen["offset"][at] + slot * length
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.select(*names, "rank").mapInArrow(
        place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
