"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere else is
removed. Sorting all suffixes would find such strings, but most suffixes have no
partner, so work goes down in steps, each of them exact:

1. Every string of ``length`` bytes names an anchor inside it, chosen by content
   alone: equal strings name equal anchors at the same place. Strings whose anchor
   occurs once in the corpus are unique.
2. Strings with repeated anchors are handled in short runs of neighbouring starts.
   Runs equal from the first start to the last end are repeats as a whole; runs
   whose common core occurs once hold none.
3. For what is left, at the edges of repeated passages, the suffixes are sorted:
   multikey quicksort to a shallow depth, then blind tries for groups that still
   agree. Neighbours that agree over ``length`` bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerwatch.llm.batches import long_lists, slices, staged, text_buffer, whole_groups
from ledgerwatch.llm.words import U, prefix_sums, range_hashes

#: Bytes of a repeat, if nothing else is asked for. Any length is a multiple of 8.
LENGTH = 400
RUN = 40
SHALLOW = 24
#: Most runs with one core that are sorted in one task; larger groups are cut into shorter runs first.
GROUP = 20_000


def _window(length: int) -> int:
    """Places that an anchor, a quarter as long, can have in a string of ``length`` bytes."""
    return length - length // 4 + 1


def anchors(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes: fingerprint, text number, place, and first and last start that name each."""
    n, size, window = len(data), length // 4, _window(length)
    sizes = np.diff(offsets)
    if n < length or sizes.max() < length:
        return (np.zeros(0, U), *[np.zeros(0, np.int64)] * 4)
    begin = np.arange(n - size + 1)
    hashes = range_hashes(sums, begin, begin + size)
    low_bits = U(n.bit_length())
    # The smallest fingerprint wins; among equal ones the leftmost.
    order = np.full(-(-n // window) * window + window, 2**64 - 1, U)
    order[: len(begin)] = (hashes >> low_bits << low_bits) | begin.astype(U)
    blocks = order.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.arange(n) + length <= offsets[1:][text])
    chosen = (np.minimum(behind[starts], ahead[starts + window - 1]) & ((U(1) << low_bits) - U(1))).astype(np.int64)
    first = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    last = np.append(first[1:], len(starts)) - 1
    return hashes[chosen[first]], text[starts[first]], chosen[first], starts[first], starts[last]


def _mark(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of every text, the anchors in it, each once, and those that it holds more than once."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_buffer(part.column("text"))
            found, text, *_ = anchors(data, offsets, prefix_sums(data), length)
            raw = data.tobytes()
            digest = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            new = (np.diff(found, prepend=U(0)) != 0) | (np.diff(text, prepend=-1) != 0)
            first = np.flatnonzero(new)
            often = first[np.diff(np.append(first, len(found))) > 1]
            keys, again = (long_lists(found[at].view(np.int64), np.searchsorted(text[at], np.arange(len(offsets)))) for at in (first, often))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(offsets)), pa.array(digest, pa.string()), keys, again], ["id", "n_bytes", "sha256", "keys", "again"])


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of starts that name a repeated anchor, by their distance before it."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_buffer(part.column("text"))
            sums = prefix_sums(data)
            found, text, anchor, first, last = anchors(data, offsets, sums, length)
            wanted = part.column("keys")
            owner = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
            own = lambda key, row: key ^ (row.astype(U) * U(0x9E3779B97F4A7C15))
            hit = np.isin(own(found, text), own(wanted.flatten().to_numpy().view(U), owner))
            text, anchor, near, far = text[hit], anchor[hit], (anchor - last)[hit] // RUN, (anchor - first)[hit] // RUN
            row = np.repeat(np.arange(len(text)), far - near + 1)
            run = near[row] + np.arange(len(row)) - np.searchsorted(row, row)
            yield _fingerprints(part.column("id"), sums, offsets, text[row], anchor[row], run * RUN, np.minimum(run * RUN + RUN, _window(length)) - 1, length)


def _halves(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each run of rows (id, anchor, near, far, text) as two of half its length."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_buffer(part.column("text"))
            anchor, near, far = (part.column(c).to_numpy() for c in ("anchor", "near", "far"))
            text, middle = np.arange(part.num_rows), (near + far) // 2
            for a, b in ((near, middle), (middle + 1, far)):
                ok = a <= b
                yield _fingerprints(part.column("id"), prefix_sums(data), offsets, text[ok], anchor[ok] + offsets[text[ok]], a[ok], b[ok], length)


def _fingerprints(ids: pa.Array, sums: np.ndarray, offsets: np.ndarray, text: np.ndarray, anchor: np.ndarray, near: np.ndarray, far: np.ndarray, length: int) -> pa.RecordBatch:
    """Runs of the strings that start ``near`` to ``far`` bytes before an anchor.

    ``core`` stands for the bytes that all of them share, ``whole`` for all that any has.
    """
    base = offsets[text]
    low, high = np.maximum(anchor - far, base), np.minimum(anchor - near, offsets[text + 1] - length)
    ok = low <= high
    text, anchor, near, far, base, low, high = (x[ok] for x in (text, anchor, near, far, base, low, high))
    core = range_hashes(sums, anchor - near, anchor - far + length) + near.astype(U)
    whole = range_hashes(sums, low, high + length) + (anchor - low).astype(U)
    columns = [core.view(np.int64), whole.view(np.int64), anchor - base, near, far, low - base, high - base]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(text)), *map(pa.array, columns)], ["id", "core", "whole", "anchor", "near", "far", "low", "high"])


def suffix_groups(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether each string of ``length`` bytes equals another one of its group.

    Deep-shallow sorting with eight bytes as one character: a multikey quicksort
    step splits groups by one character at a time down to SHALLOW bytes. Then every
    group grows a blind trie: all members are held against the first one, branch off
    where they differ from it, and each branch goes on from there, so what a branch
    has in common is never read again.
    """
    view = np.lib.stride_tricks.sliding_window_view(data, 8)
    character = lambda rows, depth: view[starts[rows] + depth].copy().view(">u8")[:, 0].astype(U)
    repeated = np.zeros(len(starts), bool)
    rows, label = np.arange(len(starts)), group.astype(np.int64)
    for depth in range(0, SHALLOW, 8):
        kept, label = _split(label, character(rows, depth))
        rows = rows[kept]
    depth = np.full(len(rows), SHALLOW)
    while len(rows):
        first = np.flatnonzero(np.diff(label, prepend=-1))
        leader = np.repeat(rows[first], np.diff(np.append(first, len(rows))))
        branch, open_ = np.zeros(len(rows), U), np.arange(len(rows))
        while len(open_):
            own = view[starts[rows[open_]] + depth[open_]].copy().view(">u8")[:, 0].astype(U)
            same = own == view[starts[leader[open_]] + depth[open_]].copy().view(">u8")[:, 0].astype(U)
            branch[open_[~same]] = own[~same]
            depth[open_[same]] += 8
            open_ = open_[same]
            open_ = open_[depth[open_] < length]
        whole = depth >= length
        alike = np.bincount(label[whole], minlength=label.max() + 1)
        repeated[rows[whole]] = alike[label[whole]] > 1
        rest = ~whole
        order = np.lexsort((depth[rest], label[rest]))
        rows, depth, branch, old = rows[rest][order], depth[rest][order], branch[rest][order], label[rest][order]
        label = np.cumsum((np.diff(old, prepend=-1) != 0) | (np.diff(depth, prepend=-1) != 0))
        kept, label = _split(label, branch)
        rows, depth = rows[kept], depth[kept]
    return repeated


def _split(label: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort groups by one character: the members of new groups of two or more, and their groups."""
    order = np.lexsort((character, label))
    label, character = label[order], character[order]
    new = np.ones(len(order), bool)
    new[1:] = (label[1:] != label[:-1]) | (character[1:] != character[:-1])
    label = np.cumsum(new) - 1
    crowd = np.bincount(label)[label] > 1 if len(label) else new
    return order[crowd], label[crowd]


def _sort(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings among runs that share a core, as ranges of starts."""
    for table, groups in whole_groups(batches, ["core"]):
        crowd = np.diff(np.append(groups, table.num_rows))
        part = np.cumsum(crowd) // 2000
        cuts = groups[np.flatnonzero(np.diff(part, prepend=-1))]
        for a, b in zip(cuts, np.append(cuts[1:], table.num_rows)):
            own = table.slice(a, b - a).combine_chunks()
            data, offsets = text_buffer(own.column("span").chunk(0))
            low, high, ids = (own.column(c).to_numpy() for c in ("low", "high", "id"))
            row = np.repeat(np.arange(len(low)), high - low + 1)
            start = np.arange(len(row)) - np.searchsorted(row, row)
            group = np.searchsorted(groups, np.arange(a, b), side="right")
            # Periodic text can bring the same start twice.
            _, once = np.unique(np.stack([group[row], ids[row], low[row] + start]), axis=1, return_index=True)
            row, start = row[once], start[once]
            hit = suffix_groups(data, offsets[row] + start, group[row], length)
            ids, start = ids[row[hit]], low[row[hit]] + start[hit]
            order = np.lexsort((start, ids))
            ids, start = ids[order], start[order]
            first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(ids, prepend=ids[:1] - 1) != 0))
            last = np.append(first[1:], len(start)) - 1 if len(first) else first
            yield pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(start[first]), pa.array(start[last])], ["id", "low", "high"])


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """``id``, ``n_bytes`` and ``sha256`` of all texts, and the texts with repeats.

    ``docs`` has ``id`` bigint and ``text``. The second table has ``id``, ``text``
    and ``spans``, an array of (low, high): first and last start of repeated strings.
    """
    if length % 8 or length <= SHALLOW:
        raise ValueError(f"the length must be a multiple of 8 above {SHALLOW}, not {length}")
    marked = staged(docs.mapInArrow(lambda b: _mark(b, length), "id bigint, n_bytes bigint, sha256 string, keys array<bigint>, again array<bigint>"), "anchors")
    # A text counts twice at most for an anchor, however often it repeats it.
    counted = marked.select(F.explode(F.concat("keys", "again")).alias("key")).groupBy("key").agg(F.count("*").alias("n"))
    # As a table of its own, it leaves Spark free to split the texts that share one anchor.
    repeated = staged(counted.filter("n > 1").select("key"), "repeated")
    wanted = marked.select("id", F.explode("keys").alias("key")).join(repeated, "key", "left_semi")
    wanted = wanted.groupBy("id").agg(F.collect_list("key").alias("keys"))
    texts = staged(docs.join(wanted, "id").select("id", "text", "keys"), "texts")

    kind = "id bigint, core bigint, whole bigint, anchor bigint, near bigint, far bigint, low bigint, high bigint"
    runs = staged(texts.mapInArrow(lambda b: _runs(b, length), kind), "runs")
    found = None
    while True:
        classes = runs.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "anchor", "near", "far", "low", "high")).alias("one"))
        classes = staged(classes, "classes")
        equal = runs.join(classes.filter("n > 1").select("core", "whole"), ["core", "whole"]).select("id", "low", "high")
        found = equal if found is None else found.union(equal)
        mixed = classes.groupBy("core").agg(F.count("*").alias("n_classes")).filter("n_classes > 1")
        mixed = classes.join(mixed, "core").filter("n_classes > 1").select("core", "n_classes", "one.*")
        spans = mixed.join(texts.select("id", "text"), "id")
        cut = F.substring(F.col("text").cast("binary"), (F.col("low") + 1).cast("int"), (F.col("high") - F.col("low") + length).cast("int"))
        small = spans.filter(F.col("n_classes") <= GROUP).select("core", "id", "low", "high", cut.alias("span"))
        small = small.repartition("core").sortWithinPartitions("core")
        found = found.union(small.mapInArrow(lambda b: _sort(b, length), "id bigint, low bigint, high bigint"))
        if mixed.filter(F.col("n_classes") > GROUP).isEmpty():
            break
        large = spans.filter(F.col("n_classes") > GROUP).select("id", "anchor", "near", "far", "text")
        runs = staged(large.mapInArrow(lambda b: _halves(b, length), kind), "runs")
    spans = found.groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return marked.select("id", "n_bytes", "sha256"), texts.select("id", "text").join(spans, "id")


def _covered(spans: pa.Array, length: int = LENGTH) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the strings that start in ``spans``."""
    out: list[list[int]] = []
    for low, high in sorted((s["low"], s["high"] + length) for s in spans.as_py()):
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return [(a, b) for a, b in out]


def _kept(raw: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *[x for run in runs for x in run], len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeat_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of every text once repeated strings are removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256`` (of the remaining bytes). Repeats are judged on the
    texts as given. A null text counts as empty. Ids are bigint and unique.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("spans")):
                runs = _covered(spans)
                rows.append((key, sum(b - a for a, b in runs), len(runs), hashlib.sha256(_kept(text.as_py().encode(), runs)).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["id", "n_removed", "n_spans", "kept"]) if rows else batch.slice(0, 0).select([])

    every, cut = repeated_strings(docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")))
    cut = cut.mapInArrow(digest, "id bigint, n_removed bigint, n_spans bigint, kept string")
    return every.join(cut, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"),
        F.coalesce("kept", "sha256").alias("kept_sha256"),
    )


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """The same rows and columns, with repeated strings of ``length`` bytes removed from the texts.

    A character goes as a whole if any of its bytes does. Null texts stay null.
    """

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                raw = text.as_py().encode()
                inner = lambda k: 0 < k < len(raw) and raw[k] & 0xC0 == 0x80
                runs = []
                for a, b in _covered(spans, length):
                    while inner(a):
                        a -= 1
                    while inner(b):
                        b += 1
                    runs.append((max(a, runs[-1][1]) if runs else a, b))
                texts.append(_kept(raw, runs).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["_id", "_shorter"])

    _, cut = repeated_strings(docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")), length)
    cut = cut.mapInArrow(shorten, "_id bigint, _shorter string")
    text = F.coalesce("_shorter", text_column).alias(text_column)
    return docs.join(cut, docs[id_column] == cut["_id"], "left").select(*[text if c == text_column else docs[c] for c in docs.columns])
