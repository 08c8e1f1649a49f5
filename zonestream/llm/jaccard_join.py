"""Near-duplicate texts by the Jaccard similarity of their word n-grams, without missing a pair.

Two sets that are similar enough share one of their few rarest n-grams, whatever fixed
order says what is rare. So each set is posted under those only. Sets that meet there are
compared in tiles of like size: parity bitmaps of the sets give an upper bound of the
overlap by counting bits, and only pairs within the bound have their sorted n-gram
arrays intersected.

Large groups of near copies do not form all pairs. First every set is compared with one head,
the likeliest it meets; afterwards only sets from different groups are compared with each
other. Heads are the sets with the most common n-grams: an original has fewer n-grams of its
own than its edited copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonestream.llm.components import connected
from zonestream.llm.texts import LOWER, WHITESPACE, joined_bytes, mix, prefix_hash, slices, span_hash, word_counts_by_text, word_spans
from zonestream.sources.paths import remove_own
from zonestream.sources.tables import run_folder

PERCENT = 80
WIDTH = 5
_BITMAP_LONGS = 8
_WANTED_BITS = 1 << 24
_NO_BITS = bytes(4096)
_COUNTERS, _BLOCKS = 1 << 20, 16
#: Postings of one n-gram that may meet in a task, beyond what counters hold on average.
_TOGETHER, _SPREAD = 1 << 16, 1024
_BITS = [f"bits{i}" for i in range(_BITMAP_LONGS)]
_POSTING = ["gram", "set_id", "n", "place", "common", "spread"]
_PROFILE = "doc_id long, n_shingles long, set_id long, " + ", ".join(f"{b} long" for b in _BITS) + ", block int, counts binary"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct n-gram hashes, ascending. Words are runs of non-white-space with
    A-Z lower-cased; a text of fewer words has one n-gram of them all, one without words none."""
    data, offsets = joined_bytes(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, WHITESPACE)
    words = span_hash(prefix_hash(data), starts, ends)
    first = word_counts_by_text(starts, offsets)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    grams = mix(words)
    for j in range(1, min(width, len(words))):
        grams[:-j] += np.where(left[:-j] > j, mix(words[j:] + np.uint64(j)), 0).astype(np.uint64)
    grams = mix(grams)
    whole = np.zeros(len(words), dtype=bool)
    whole[first[:-1][first[1:] > first[:-1]]] = True
    keep = (left >= width) | whole
    bounds = np.concatenate([[0], np.cumsum(keep)])[first]
    grams = grams[keep]
    return [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _set_id(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams + np.uint64(99)).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].view(np.int64))


def _parity_bitmap(grams: np.ndarray) -> np.ndarray:
    """Bit i is set when an odd number of n-grams hash to i: two bitmaps differ in at most as
    many bits as the sets differ in n-grams."""
    odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) % (64 * _BITMAP_LONGS), minlength=64 * _BITMAP_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiler(width: int):
    names = [part.split()[0] for part in _PROFILE.split(", ")]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, dtype=np.uint32)
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            if any(map(len, sets)):
                where = (np.concatenate(sets) & np.uint64(_COUNTERS - 1)).astype(np.int64)
                counts += np.bincount(where, minlength=_COUNTERS).astype(np.uint32)
            bits = np.stack([_parity_bitmap(s) for s in sets])
            sizes, none = [len(s) for s in sets], pa.nulls(len(sets), pa.int32())
            arrays = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64())]
            arrays += [pa.array(bits[:, i]) for i in range(_BITMAP_LONGS)] + [none, pa.nulls(len(sets), pa.binary())]
            yield pa.record_batch(arrays, names)
        parts = [x.tobytes() for x in np.split(counts, _BLOCKS)]
        empty = [pa.nulls(_BLOCKS, pa.int64())] * (3 + _BITMAP_LONGS)
        yield pa.record_batch([*empty, pa.array(range(_BLOCKS), pa.int32()), pa.array(parts, pa.binary())], names)

    return profile


def _add_counts(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_COUNTERS // _BLOCKS, dtype=np.uint64)
    for batch in batches:
        for counts in batch.column("counts"):
            total += np.frombuffer(counts.as_buffer(), dtype=np.uint32)
    capped = np.minimum(total, 0xFFFFFFFF).astype(np.uint32)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([capped.tobytes()], pa.binary())], ["block", "counts"])


def prefix_size(n: int, percent: int) -> int:
    """So many n-grams of a set of ``n`` that any set similar enough shares one of them."""
    return n - (percent * n + 99) // 100 + 1


def _poster(width: int, percent: int, frequency):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = frequency.value.astype(np.uint64), set()
        hot = _TOGETHER + 16 * int(counts.mean())
        for batch in slices(batches):
            keys, ids, sizes, places, common, spread = [], [], [], [], [], []
            for grams in shingle_sets(batch.column("text"), width):
                if not len(grams) or (set_id := _set_id(grams)) in seen:
                    continue
                seen.add(set_id)
                often = counts[(grams & np.uint64(_COUNTERS - 1)).astype(np.int64)]
                order = (often << np.uint64(32)) | (grams >> np.uint64(32))
                chosen = np.argsort(order, kind="stable")[: prefix_size(len(grams), percent)]
                rare = grams[chosen]
                keys.append(rare.view(np.int64))
                spread.append(np.where(often[chosen] > hot, 1 + set_id % _SPREAD, 0).astype(np.int32))
                ids.append(np.full(len(rare), set_id))
                sizes.append(np.full(len(rare), len(grams), np.int32))
                places.append(np.arange(len(rare), dtype=np.int32))
                common.append(np.full(len(rare), 1e6 * np.log(often).mean(), np.int32))
            if keys:
                columns = (keys, ids, sizes, places, common, spread)
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in columns], _POSTING)

    return post


def _in_several(posted: DataFrame, percent: int) -> DataFrame:
    """The postings whose n-gram lies in another set of like size too, after one shuffle.

    Similar sets differ little in size, so if neither neighbour in order of size is near enough, no
    set is. N-grams counted very often are spread over the tasks and all kept: one that lies in a
    single set after all forms no pair later.
    """
    by_size = Window.partitionBy("gram", "spread").orderBy("n", "set_id")
    near = {f"{c}_{side}": at(c).over(by_size) for c in ("n", "set_id") for side, at in (("below", F.lag), ("above", F.lead))}
    below = (F.col("set_id_below") != F.col("set_id")) & (100 * F.col("n_below").cast("long") >= percent * F.col("n"))
    above = (F.col("set_id_above") != F.col("set_id")) & (100 * F.col("n").cast("long") >= percent * F.col("n_above"))
    return posted.withColumns(near).filter(below | above | (F.col("spread") > 0)).drop(*near, "spread")


def _differing_bits() -> Column:
    return sum((F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in _BITS), F.lit(0))


def _overlap_possible(percent: int) -> Column:
    """Whether sizes and bit counts of ``x`` and ``y`` allow the similarity."""
    nx, ny = F.col("x.n_shingles"), F.col("y.n_shingles")
    most = nx + ny - _differing_bits()  # twice the greatest possible overlap
    return (100 * F.least(nx, ny) >= percent * F.greatest(nx, ny)) & ((100 + percent) * most >= 2 * percent * (nx + ny))


def _first_common_possible(percent: int) -> Column:
    """Whether this may be the rarest n-gram that ``x`` and ``y`` share: enough others must follow it in both."""
    least = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / (100 + percent) - 1e-9)
    return (F.col("x.place") <= F.col("x.n") - least) & (F.col("y.place") <= F.col("y.n") - least)


def _arrays(width: int, wanted: dict[int, bytes]):
    """The n-grams of those documents whose id may be in ``wanted``, bitmaps by bucket."""

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            places = mix(ids.view(np.uint64)) % np.uint64(_WANTED_BITS)
            keep = [wanted.get(int(p) >> 15, _NO_BITS)[(int(p) & 32767) >> 3] >> (int(p) & 7) & 1 for p in places]
            batch = batch.filter(pa.array(keep, pa.int8()).cast(pa.bool_()))
            if batch.num_rows:
                sets = shingle_sets(batch.column("text"), width)
                columns = [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([_short(s) for s in sets], pa.binary())]
                yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "set_id", "grams"])

    return arrays


def _short(grams: np.ndarray) -> bytes:
    """The lower 48 bits of each hash: enough to tell the n-grams of two texts apart."""
    return grams.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(data: pa.Buffer) -> np.ndarray:
    grams = np.zeros((len(data) // 6, 8), np.uint8)
    grams[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return grams.view(np.uint64).ravel()


def _intersect(percent: int):
    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = _long(left.as_buffer()), _long(right.as_buffer())
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return intersect


def _in_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings whose n-gram lies in several groups, with the ``root`` of each set's group."""
    members = shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    mixed = members.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    return members.join(mixed.select("gram"), "gram")


def _likeliest_heads(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: for each set ``a`` the head ``b`` that differs from it in the fewest bits, among the
    heads of its n-grams. An n-gram's head is its set with the most common n-grams."""
    heads = shared.groupBy("gram").agg(F.max_by("set_id", "common").alias("b"))
    pairs = shared.join(heads, "gram").filter("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct()
    x, y = sets.alias("x"), sets.alias("y")
    joined = pairs.join(x, F.col("a") == F.col("x.set_id")).join(y, F.col("b") == F.col("y.set_id"))
    return joined.filter(_overlap_possible(percent)).groupBy("a").agg(F.min_by("b", _differing_bits()).alias("b"))


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are similar enough, by exact intersection.

    Each set's n-grams are taken from one document. A bitmap of the documents concerned, of fixed
    size, spares the others' texts the shuffle.
    """
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("doc_id").alias(f"doc_{side}")), side)
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.col("doc_a").alias("doc_id")).union(pairs.select("doc_b")).distinct()
    bits = wanted.mapInArrow(_places, "place long").selectExpr("place div 32768 bucket", "place % 32768 place")
    maps = {r.bucket: bytes(r.bits) for r in bits.groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")).collect()}
    grams = docs.select("doc_id", "text").mapInArrow(_arrays(width, maps), "doc_id long, set_id long, grams binary")
    left, right = grams.toDF("doc_a", "a", "left"), grams.toDF("doc_b", "b", "right")
    joined = pairs.join(left, ["doc_a", "a"]).join(right, ["doc_b", "b"])
    return joined.select("a", "b", "left", "right").mapInArrow(_intersect(percent), "a long, b long")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        yield pa.record_batch([pa.array((mix(ids.view(np.uint64)) % np.uint64(_WANTED_BITS)).view(np.int64))], ["place"])


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``; doc_ids are distinct.

    Two texts link when the Jaccard similarity of their sets of ``width``-word n-grams is
    at least ``percent`` hundredths. ``component_id`` is the smallest doc_id reachable by
    links. A text without words, or null, has no n-grams and links with nothing. Sets are
    compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs.select("doc_id", "text").mapInArrow(_profiler(width), _PROFILE).write.parquet(f"{folder}/profile")
    profile = spark.read.schema(_PROFILE).parquet(f"{folder}/profile")
    counts = profile.filter("block is not null").select("block", "counts").groupBy("block")
    blocks = sorted(counts.applyInArrow(_add_counts, "block int, counts binary").collect())
    table = np.concatenate([np.frombuffer(b.counts, np.uint32) for b in blocks]) if blocks else np.zeros(_COUNTERS, np.uint32)
    frequency = spark.sparkContext.broadcast(table)

    profile = profile.filter("block is null").drop("block", "counts")
    same = profile.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("n_shingles", *_BITS)])
    same.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    posted = docs.select("doc_id", "text").mapInArrow(_poster(width, percent, frequency), "gram long, set_id long, n int, place int, common int, spread int")
    _in_several(posted, percent).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    links = _similar(_likeliest_heads(shared, sets, percent), sets, docs, width, percent).checkpoint()
    members = _in_groups(shared, connected(links))
    tiled = members.select("gram", "set_id", "n", "place", "root").join(sets.drop("doc_id"), "set_id")
    tiled = tiled.withColumn("own", F.floor(F.log("n") / -math.log(percent / 100)).cast("int")).checkpoint()
    guests = tiled.withColumn("band", F.explode(F.array("own", F.col("own") + 1)))
    on_tile = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.band") == F.col("y.own")) & (F.col("x.root") != F.col("y.root"))
    in_order = (F.col("x.own") < F.col("y.own")) | (F.col("x.set_id") < F.col("y.set_id"))
    across = guests.alias("x").join(tiled.alias("y"), on_tile & in_order & _first_common_possible(percent) & _overlap_possible(percent))
    across = across.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    links = links.union(_similar(across, sets, docs, width, percent))

    groups = connected(links).join(sets.select(F.col("set_id").alias("node"), "doc_id"), "node")
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_set = groups.join(smallest, "root").select(F.col("node").alias("set_id"), "component_id")
    first = sets.select("set_id", F.col("doc_id").alias("first")).join(of_set, "set_id", "left")
    first = first.select("set_id", F.coalesce("component_id", "first").alias("component_id"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    joined = profile.select("doc_id", "n_shingles", "set_id").join(first, "set_id", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce(alone, "component_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id stays, and
    of rows that share an id only one."""
    groups = near_duplicates(docs, width, percent)
    return docs.join(groups.filter("component_id = doc_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
