"""Near-duplicate documents by the similarity of their shingle sets.

Each distinct set gets MinHash values in bands, which bring similar sets
together, and an odd sketch: further MinHash samples folded into a bitmap that
keeps, for each bit, whether an odd number of samples fell on it. Equal samples
of two sets cancel when their bitmaps are combined by XOR, so the bits left over
tell how many samples differ, precisely so where few do. Pairs that may be
similar enough by that count are confirmed on the full sets.

Families of near copies can hold a large part of all documents. Sets that share
a band are first compared only with their centre, the one among them that meets
most others. What that leaves apart is compared through the differences from the
centre, in blocks, and gives one link for each group it belongs to, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from logframe.llm.bpe import copied
from logframe.llm.common import lowered, row_key, short_batches, text_slices
from logframe.llm.components import connected_components
from logframe.sources.tables import materialize

BANDS, ROWS = 32, 4
#: Bits of the bitmap, and bins of which each gives one MinHash sample.
BITS = 1024
#: Standard deviations that a pair may lie below the wanted similarity before the sets are compared.
MARGIN = 6
#: Hashes mixed at once, and members of a band's bucket compared in one task.
HASHES_AT_ONCE = 4096
BYTES_AT_ONCE = 4 << 20
BLOCK = 5000

_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(0, 2**63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RANDOM.integers(0, 2**64, (BANDS * ROWS, 1), np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio, made odd


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit numbers over all others."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``length`` words."""
    cut = pc.ascii_split_whitespace(lowered(texts))
    flat = cut.flatten()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    words = flat.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    of_word = hashes[words.indices.to_numpy()][filled]
    ends = np.append(0, np.cumsum(filled))[cut.offsets.to_numpy()]
    for start, end in zip(ends.tolist(), ends[1:].tolist(), strict=False):
        run = min(length, end - start)
        shingles = np.full(end - start - run + 1 if run else 0, run, np.uint64)
        for i in range(run):
            shingles = mixed(shingles + of_word[start + i : start + i + len(shingles)])
        yield np.unique(shingles)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One number per band from the smallest hashes of a set under different mixings."""
    least = np.full((BANDS * ROWS, 1), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), HASHES_AT_ONCE):
        least = np.minimum(least, (shingles[start : start + HASHES_AT_ONCE] * FACTORS + SHIFTS).min(axis=1, keepdims=True))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = mixed(keys + row)
    return keys.view(np.int64)


def odd_sketch(shingles: np.ndarray) -> bytes:
    """The parity bitmap of a set's samples: the smallest hash in each bin."""
    bins = shingles >> np.uint64(54)
    samples = shingles[np.flatnonzero(np.diff(bins, prepend=np.uint64(BITS)))]
    odd = np.bincount((mixed(samples) >> np.uint64(54)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def odd_bits_allowed(n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """How many bits may differ between sketches of sets of these sizes if they
    are as similar as wanted, with a wide margin for chance."""
    union = (n_a + n_b) / (1 + similarity)
    in_a, in_b, in_union = (BITS * -np.expm1(-n / BITS) for n in (n_a, n_b, union))
    # Of all elements of the union, as many are sampled as bins are filled.
    spread = np.sqrt(in_union * similarity * (1 - similarity) * np.maximum(0, 1 - in_union / np.maximum(union, 1)))
    differing = np.maximum(0, in_a + in_b - 2 * similarity * in_union) + MARGIN * (2 * spread + 0.5)
    left = np.exp(-2 * differing / BITS)
    chance = np.sqrt(np.maximum(0, BITS / 4 * (1 - left**2) - differing * left**2))
    return BITS / 2 * (1 - left) + MARGIN * chance


def may_be_similar(n_a, sketch_a, n_b, sketch_b, similarity: float) -> np.ndarray:
    """Whether sets of these sizes and sketches can be as similar as wanted."""
    sizes = np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b) - 1e-9
    return sizes & (np.bitwise_count(sketch_a ^ sketch_b).sum(axis=-1, dtype=np.int64) <= odd_bits_allowed(n_a, n_b, similarity))


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITS // 64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)]).view(np.int64)))


def _signatures(text: Column, length: int) -> Column:
    """Struct of a text's set: its size, a key that tells sets apart, band keys and sketch."""

    @arrow_udf("struct<n: bigint, key: bigint, bands: array<bigint>, sketch: binary>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = []
            for texts in text_slices(batch, BYTES_AT_ONCE):
                sets = [*shingle_sets(texts, length)]
                keys = np.fromiter((xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets), np.uint64, len(sets)).view(np.int64)
                columns = [pa.array([*map(len, sets)], pa.int64()), pa.array(keys), _lists([*map(band_keys, sets)]), pa.array([*map(odd_sketch, sets)], pa.binary())]
                done.append(pa.StructArray.from_arrays(columns, ["n", "key", "bands", "sketch"]))
            yield pa.concat_arrays(done)

    return of_batches(text)


def _full_sets(text: Column, length: int) -> Column:
    """The hashes of a text's set."""

    @arrow_udf("array<bigint>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([_lists([*shingle_sets(texts, length)]) for texts in text_slices(batch, BYTES_AT_ONCE)])

    return of_batches(text)


def around_centres(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """``(centre, key, n_centre, n, sketch, apart)``: each set with the centres of its buckets.

    ``shared`` has a row ``(bucket, key, members)`` for every set in a bucket
    with others. The centre of a bucket is the set that meets most others over
    all its bands, which is the least edited one of a family of copies. apart
    lists the shingles that only one of the two has. A centre stands beside
    itself.
    """
    met = shared.groupBy("key").agg(F.sum("members").alias("met"))
    centres = shared.join(met, "key").groupBy("bucket").agg(F.max(F.struct("met", "key")).alias("centre"))
    pairs = shared.join(centres, "bucket").select("key", F.col("centre.key").alias("centre")).distinct()
    full = sets.select(F.col("key").alias("centre"), F.col("n").alias("n_centre"), F.col("shingles").alias("of_centre"))
    both = pairs.join(sets, "key").join(full, "centre")
    apart = F.concat(F.array_except("shingles", "of_centre"), F.array_except("of_centre", "shingles"))
    return both.select("centre", "key", "n_centre", "n", "sketch", apart.alias("apart"))


def links_across(around: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between groups of ``roots (key, root)`` whose sets have a centre in common.

    Every set outside a centre's largest group is compared with all members of
    other groups: first by sketch, then exactly, since two sets differ in what
    sets only one of them apart from the centre. Many members are dealt to
    blocks, each of which gets all of those outsiders.
    """
    members = around.join(roots, "key")
    groups = members.groupBy("centre", "root").agg(F.count("*").alias("n_group"))
    main = groups.groupBy("centre").agg(F.max(F.struct("n_group", "root")).alias("main"), F.sum("n_group").alias("members"), F.count("*").alias("groups")).where("groups > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = members.join(main.select("centre", F.col("main.root").alias("main"), blocks.alias("blocks")), "centre")
    columns = ("centre", "root", "n", "sketch", "apart")
    outside = placed.where("root <> main").select(*columns, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("outside"))
    own = placed.select(*columns, F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block"), F.lit(False).alias("outside"))

    def close(table: pa.Table) -> pa.Table:
        root, n, outer = (table.column(c).to_numpy() for c in ("root", "n", "outside"))
        sketches, apart = _sketches(table.column("sketch").combine_chunks()), table.column("apart").combine_chunks()
        shingles, lengths = apart.flatten().to_numpy(), pc.list_value_length(apart).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        others = np.flatnonzero(~outer)
        found = set()
        for i in np.flatnonzero(outer):
            near = others[(root[others] != root[i]) & may_be_similar(n[i], sketches[i], n[others], sketches[others], percent / 100)]
            shared = np.isin(copied(shingles, starts[near], lengths[near]), shingles[starts[i] : starts[i] + lengths[i]])
            ends = np.cumsum(lengths[near])
            common = np.diff(np.append(0, np.cumsum(shared))[np.append(0, ends)])
            differing = lengths[near] + lengths[i] - 2 * common
            both = n[near] + n[i]
            linked = near[100 * (both - differing) >= percent * (both + differing)]
            found.update((int(root[i]), int(r)) for r in np.unique(root[linked]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return own.unionByName(outside).groupBy("centre", "block").applyInArrow(close, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, words_in_shingle: int = 3, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, row_key)`` for every row of ``docs``.

    A document's set holds its distinct runs of ``words_in_shingle`` words, A-Z
    lower-cased and words ending at ASCII white space; fewer words are one
    run. Documents are linked if their sets share ``percent`` percent of their
    union or more, and component_id is the smallest id that a chain of links
    reaches, the row's own included. Sets without an element, of null and blank
    texts, are linked with nothing. Null ids don't count: a component of null
    ids alone has a null component_id. Repeated rows give repeated results, an
    empty table an empty one, and further columns are not read.

    Sets are compared if one of 32 bands of 4 MinHash values agrees. At a
    similarity of 0.85 all bands differ for fewer than one pair in 10^10.
    """
    short_batches(docs.sparkSession, 500)
    text, key = F.col("text"), row_key(F.col("doc_id"), F.col("text")).alias("row_key")
    signed = docs.select("doc_id", key, _signatures(text, words_in_shingle).alias("s"))
    rows = materialize(signed.select("doc_id", "row_key", "s.*"), "shingle-sets")
    filled = rows.where("n > 0")
    firsts = filled.groupBy("key").agg(F.min("doc_id").alias("first_id"))

    distinct_sets = filled.groupBy("key").agg(F.min(F.struct("row_key", "n", "sketch", "bands")).alias("s")).select("key", "s.*")
    bucketed = distinct_sets.select("key", F.explode("bands").alias("bucket"))
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(bucketed.join(sizes, "bucket"), "shared-bands")
    # Only sets that meet others are built in full, from one text each.
    similar = distinct_sets.drop("bands").join(shared.select("key").distinct(), "key", "left_semi")
    texts = docs.select(key, "text").join(similar, "row_key").dropDuplicates(["row_key"])
    sets = materialize(texts.select("key", "n", "sketch", _full_sets(text, words_in_shingle).alias("shingles")), "similar-sets")

    around = materialize(around_centres(shared, sets), "around-centres")
    both, differing = F.col("n") + F.col("n_centre"), F.size("apart")
    centred = around.where("key <> centre").where(100 * (both - differing) >= percent * (both + differing))
    centred = connected_components(centred.select(F.col("key").alias("a"), F.col("centre").alias("b"))).withColumnRenamed("node", "key")
    roots = materialize(sets.select("key").join(centred, "key", "left").select("key", F.coalesce("root", "key").alias("root")), "centred")
    joined = connected_components(links_across(around, roots, percent)).select(F.col("node").alias("root"), F.col("root").alias("top"))
    tops = roots.join(joined, "root", "left").select("key", F.coalesce("top", "root").alias("top"))

    grouped = firsts.join(tops, "key", "left").withColumn("top", F.coalesce("top", "key"))
    components = grouped.groupBy("top").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(components, "top").select("key", "component_id")
    found = rows.select("doc_id", "n", "key", "row_key").join(members, "key", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), "row_key")
