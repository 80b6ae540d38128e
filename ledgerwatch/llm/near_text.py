"""Near-duplicate texts by MinHash bands and odd sketches, confirmed on full shingle sets.

Every text becomes the set of its five-word shingles. A MinHash signature of the
set is used twice: cut into bands, whose equal values bring candidates together,
and folded into an odd sketch, a bitmap holding the parity of the samples that
fall on each bit. The XOR of two sketches has few bits set only if the sets are
much alike, so a population count settles most candidates without their texts.
What remains is confirmed on the full sets.

A band value shared by many texts would give a square number of pairs. So each
text of a band is first held against the band's smallest id only. Groups of
copies then fall into one component, and only texts of a band that are still in
different components are compared further, each with each, inside tasks of bounded
size. These tasks hold the full sets of their texts, so they give only the links
that join components, however many candidates there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerwatch.llm.batches import long_lists, slices, staged, text_buffer, whole_groups
from ledgerwatch.llm.components import components
from ledgerwatch.llm.words import U, mix, shingle_sets

WORDS, PERCENT = 5, 75
BANDS, ROWS = 45, 5
SKETCH_WORDS = 16
#: Estimated similarity below which a candidate is dropped: four standard errors of the signature under the threshold.
SURELY_BELOW = 0.63
#: Texts, and shingles of them, up to which a band is compared as a whole; larger ones are compared block against block.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 22
SALT_ROWS = 1000
#: What tells the groups of texts apart that are compared each with each: a band's value and two of its blocks.
GROUP = ["bucket", "left", "right"]

_rng = np.random.default_rng(7)
_FLIPS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_FACTORS = _rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ODD = mix(np.arange(1, BANDS * ROWS + 1, dtype=U))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each of the BANDS * ROWS hash functions over a set."""
    own = (shingles >> U(32)).astype(np.uint32)
    out = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for k in range(0, len(own), 1024):
        out = np.minimum(out, ((own[k : k + 1024] ^ _FLIPS[:, None]) * _FACTORS[:, None]).min(axis=1))
    return out


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Parity bitmaps, one row of SKETCH_WORDS 64-bit words per signature."""
    bits = SKETCH_WORDS * 64
    places = (mix(signatures.astype(U) ^ _ODD) % U(bits)).astype(np.int64)
    places += np.arange(len(signatures))[:, None] * bits
    odd = np.bincount(places.ravel(), minlength=len(signatures) * bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(-1, SKETCH_WORDS)


def largest_difference(similarity: float = SURELY_BELOW) -> int:
    """Most bits in which the sketches of two sets of this similarity are expected to differ."""
    bits, samples = SKETCH_WORDS * 64, BANDS * ROWS
    return int(bits * (1 - np.exp(-4 * samples * (1 - similarity) / bits)) / 2) + 1


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(*text_buffer(part.column("text")), WORDS)
            signed = np.array([signature(s) for s in sets]).reshape(len(sets), -1)
            bands = mix(signed.astype(U))
            bands = bands.reshape(len(sets), BANDS, ROWS)
            bands = mix((bands * _ODD[:ROWS]).sum(axis=2, dtype=U) + _ODD[:BANDS]).view(np.int64)
            sketches = odd_sketches(signed)
            flat = lambda x: long_lists(x.ravel(), np.arange(len(sets) + 1) * x.shape[1])
            total = lambda f: pa.array(np.array([f(s).sum(dtype=U) for s in sets], U).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), total(lambda s: s), total(mix), flat(sketches), flat(bands)],
                ["id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
            )


def _alike(a: str, b: str) -> Column:
    """Whether sizes and sketches of two sets leave the wanted similarity possible."""
    differing = F.aggregate(
        F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x
    )
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (small * 100 >= large * PERCENT) & (differing <= largest_difference())


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = [s.tobytes() for s in shingle_sets(*text_buffer(part.column("text")), WORDS)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _sets_of(part: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(s, U) for s in part.column("shingles").to_pylist()]


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity.

    Sets travel to the task of their ``a``, whose own set is sent once.
    An ``a`` with many partners is spread over several tasks.
    """
    crowd = pairs.groupBy("a").agg(F.ceil(F.count("*") / SALT_ROWS).alias("salts"))
    dealt = pairs.join(crowd, "a").withColumn("salt", F.pmod(F.xxhash64("b"), "salts"))
    wanted = dealt.select("a", "salt", F.col("b").alias("id")).union(dealt.select("a", "salt", "a").distinct())
    rows = wanted.join(sets, "id").select("a", "salt", "id", "shingles")
    rows = rows.repartition("a", "salt").sortWithinPartitions("a", "salt", F.col("a") != F.col("id"))
    return rows.mapInArrow(_confirm, "a bigint, b bigint")


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hub, own = None, None
    for batch in batches:
        for part in slices(batch, "shingles"):
            keys = zip(part.column("a").to_pylist(), part.column("salt").to_pylist(), part.column("id").to_pylist())
            found = []
            for (a, salt, b), other in zip(keys, _sets_of(part)):
                if a == b:
                    hub, own = (a, salt), other
                elif hub == (a, salt):
                    both = len(np.intersect1d(own, other, assume_unique=True))
                    if 100 * both >= PERCENT * (len(own) + len(other) - both):
                        found.append((a, b))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _still_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each group that could be alike to one of another component."""
    limit = largest_difference()
    for table, starts in whole_groups(batches, GROUP):
        comp, size = (table.column(c).to_numpy() for c in ("component_id", "n_shingles"))
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().view(U).reshape(-1, SKETCH_WORDS)
        likely = np.zeros(len(comp), bool)
        for lo, hi in zip(starts, [*starts[1:], len(comp)]):
            for k in range(lo, hi - 1, 256):
                rows = np.arange(k, min(k + 256, hi - 1))
                x, y = np.nonzero((comp[rows][:, None] != comp[k:hi]) & (rows[:, None] < np.arange(k, hi)))
                x, y = x + k, y + k
                fit = 100 * np.minimum(size[x], size[y]) >= PERCENT * np.maximum(size[x], size[y])
                x, y = x[fit], y[fit]
                apart = np.zeros(len(x), np.int64)
                for w in range(SKETCH_WORDS):
                    apart += np.bitwise_count(sketch[x, w] ^ sketch[y, w])
                likely[x[apart <= limit]] = likely[y[apart <= limit]] = True
        yield from table.select([*GROUP, "id", "component_id"]).filter(pa.array(likely)).to_batches()


def joining_links(ids: np.ndarray, component: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of alike sets that join the components of a group as far as all its alike pairs do.

    Every pair is compared unless links found before have put it into one component.
    """
    component = component.copy()
    size = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    codes = np.split(codes, np.cumsum(size)[:-1])
    own, found = np.zeros(size.sum(), bool), []
    for k in range(len(ids) - 1):
        other = k + 1 + np.flatnonzero(component[k + 1 :] != component[k])
        other = other[100 * np.minimum(size[k], size[other]) >= PERCENT * np.maximum(size[k], size[other])]
        if not len(other):
            continue
        own[codes[k]] = True
        both = np.array([np.count_nonzero(own[codes[j]]) for j in other])
        own[codes[k]] = False
        other = other[100 * both >= PERCENT * (size[k] + size[other] - both)]
        joined, at = np.unique(component[other], return_index=True)
        found += [(int(ids[k]), int(ids[j])) for j in other[at]]
        component[np.isin(component, joined)] = component[k]
    return found


def _join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def links() -> pa.RecordBatch:
        ids, component, sets = zip(*members)
        a, b = zip(*found) if (found := joining_links(np.array(ids), np.array(component), sets)) else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    group, members = None, []
    for batch in batches:
        for part in slices(batch, "shingles"):
            keys = zip(*(part.column(c).to_pylist() for c in GROUP))
            for key, *member in zip(keys, part.column("id").to_pylist(), part.column("component_id").to_pylist(), _sets_of(part)):
                if key != group and members:
                    yield links()
                    members = []
                group = key
                members.append(member)
    if members:
        yield links()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of 0.75 or more on five-word shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether the
    row is that smallest one). Null texts and texts without words have no shingle
    and link with nothing. Ids must be unique and not null; other columns are
    ignored.
    """
    plain = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signed = staged(
        plain.mapInArrow(_sign, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>, bands array<bigint>"),
        "signatures",
    )
    # Equal sets are one class from here on: its smallest id stands for all of them.
    same = ["n_shingles", "set_a", "set_b"]
    classes = staged(
        signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")),
        "classes",
    )
    sketches = classes.select("id", "n_shingles", "sketch")
    banded = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    shared = banded.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"), blocks.alias("blocks")).filter("low < high")
    banded = staged(banded.drop("n_shingles").join(shared.drop("high"), "bucket"), "bands")

    stars = banded.filter("id <> low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct()
    stars = (
        stars.join(sketches.alias("x"), F.col("a") == F.col("x.id"))
        .join(sketches.alias("y"), F.col("b") == F.col("y.id"))
        .filter(_alike("x", "y"))
        .select("a", "b")
    )
    sets = staged(plain.join(banded.select("id").distinct(), "id").mapInArrow(_full_sets, "id bigint, shingles binary"), "sets")
    links = staged(confirm(stars, sets), "links")
    groups = staged(components(links), "components")
    links = staged(links.union(_leftovers(banded, groups, sketches, sets)), "links")
    groups = components(links)

    joined = classes.select(*same, F.col("id").alias("_class")).join(groups.withColumnRenamed("id", "_class"), "_class", "left")
    joined = joined.select(*same, F.coalesce("component_id", "_class").alias("component_id"))
    return (
        signed.select("id", *same)
        .join(joined, same, "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def keep_first_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that a row of smaller id in their group stands for."""
    copies = near_duplicates(docs, id_column, text_column).filter(~F.col("kept")).select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs[id_column] == copies["_copy"], "left_anti")


def _leftovers(banded: DataFrame, groups: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within bands that join what is in different components so far."""
    member = banded.join(groups, "id", "left").select("bucket", "id", "blocks", F.coalesce("component_id", "id").alias("component_id"))
    mixed = member.groupBy("bucket").agg(F.min("component_id").alias("c1"), F.max("component_id").alias("c2")).filter("c1 < c2")
    rows = (
        member.join(mixed.select("bucket"), "bucket")
        .join(sketches, "id")
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "id", "component_id", "n_shingles", "sketch")
    )
    rows = rows.repartition(*GROUP).sortWithinPartitions(*GROUP)
    likely = staged(rows.mapInArrow(_still_apart, "bucket bigint, left int, right int, id bigint, component_id bigint"), "likely")
    rows = likely.join(sets, "id").select(*GROUP, "id", "component_id", "shingles")
    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP, "id").mapInArrow(_join_groups, "a bigint, b bigint")
