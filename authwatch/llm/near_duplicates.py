"""Grouping near-duplicate documents.

Documents are compared as sets of word shingles. SuperMinHash gives each set a
signature: every element ranks the places of the signature in an order of its
own, the ranks of one element never repeat, and places keep the lowest rank.
That varies less than independent hashes, and a document is finished as soon
as no later rank can be lower. Documents that agree in a whole band of their
signature are candidates; candidates are linked only if their full sets are
similar enough; linked documents form a group.

Copies with equal sets are represented by one of them from the start. Inside a
band, documents are compared with one member, the hub, not with each other, so
a band with a third of all documents costs as many comparisons as documents.
Where that leaves a band in several groups, other members become hubs, until a
whole round of new hubs joins no more groups. Hubs are only a shortcut: the
documents of bands that still hold several groups are joined exactly, by their
rarest shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.llm.common import documents, stored

BANDS, ROWS = 42, 6
DRAWN_HUBS = 8
# Documents with one shingle that a task compares with others at a time.
BLOCK_DOCS = 2000
_MEMO = 1_000_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sets of hashed word shingles; A-Z count as lower case."""

    def __init__(self, width: int):
        self._width = width
        self._memo: dict[bytes, int] = {}

    def shingles(self, text: str) -> np.ndarray:
        """Distinct hashes in ascending order; a text of fewer words than a
        shingle has one for all of them, a text without words none."""
        words = text.encode().lower().split()
        memo = self._memo
        if len(memo) > _MEMO:
            memo.clear()
        for word in set(words).difference(memo):
            memo[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(memo.__getitem__, words), dtype=np.uint64, count=len(words))
        width = min(self._width, len(words))
        if not width:
            return hashes
        joined = np.full(len(words) - width + 1, width, dtype=np.uint64)
        for i in range(width):
            joined = _mixed(joined * _ODD[0] + hashes[i : len(words) - width + 1 + i])
        return np.unique(joined)


def super_minhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Signatures of non-empty sets, one row of `size` values each.

    In step j every element draws a fraction and, by a Fisher-Yates shuffle of
    its own, a place it has not had yet, and offers j + fraction there. Once
    all places of a set hold less than j, its later steps are skipped.
    """
    best = np.full(len(sets) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    values = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    swaps: list[np.ndarray] = []
    for step in range(size):
        draw = _mixed(values + np.uint64((step + 1) * int(_ODD[0]) % 2**64))
        swap = (draw >> np.uint64(32)).astype(np.int64) % (size - step) + step
        place = swap
        for earlier in range(step - 1, -1, -1):
            place = np.where(swaps[earlier] == place, earlier, place)
        offer = np.uint64(step << 32) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(best, owner * size + place, offer)
        unfinished = best.reshape(-1, size).max(axis=1) >= np.uint64((step + 1) << 32)
        if not unfinished.any():
            break
        going = unfinished[owner]
        values, owner = values[going], owner[going]
        swaps = [s[going] for s in (*swaps, swap)]
    return best.reshape(-1, size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash of each band of each signature; equal only within one band number."""
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), bands))
    for i in range(rows):
        keys = _mixed(keys * _ODD[0] + signatures[:, i * bands : (i + 1) * bands])
    return keys


def sketches(docs: DataFrame, width: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, n_shingles, digest (of the set; null without words) and keys
    (array<long>, one for each band) of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                sets = [shingler.shingles(t or "") for t in batch["text"].to_pylist()]
                filled = [s for s in sets if len(s)]
                keys = band_keys(super_minhash(filled, bands * rows), bands, rows).view(np.int64).ravel()
                ends = np.cumsum([0, *(bands if len(s) else 0 for s in sets)])
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        pa.array(map(len, sets), type=pa.int64()),
                        pa.array(digests, type=pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(keys)),
                    ],
                    names=["doc_id", "n_shingles", "digest", "keys"],
                )

    schema = "doc_id long, n_shingles long, digest binary, keys array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and its full set of hashed shingles (array<long>)."""

    @F.arrow_udf("array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(width)
        for batch in batches:
            yield pa.array([shingler.shingles(t).view(np.int64) for t in batch.to_pylist()], type=pa.list_(pa.int64()))

    return docs.select(F.col("doc_id").cast("long"), shingles(F.coalesce("text", F.lit(""))).alias("shingles"))


def _joined_in_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one partition's links: each node with its root."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pd.DataFrame({"a": nodes, "b": [root(x) for x in nodes]}, dtype="int64")


def connected(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected to) for links a - b.

    Union-find shrinks each partition's links to at most one a node. Then every
    node repeatedly takes the smallest root of its neighbours and the root of
    that root, until nothing changes; paths halve in each round.
    """
    forest = stored(links.select("a", "b").mapInPandas(_joined_in_part, "a long, b long"), "links")
    ways = forest.union(forest.select("b", "a")).toDF("node", "other")
    roots = stored(ways.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "roots")
    while True:
        around = ways.join(roots.select(F.col("node").alias("other"), "root"), "other")
        lower = around.select("node", "root").union(roots).groupBy("node").agg(F.min("root").alias("low"))
        up = roots.select(F.col("node").alias("low"), F.col("root").alias("up"))
        moved = lower.join(up, "low").select("node", F.least("low", "up").alias("root"))
        old = roots.select("node", F.col("root").alias("old"))
        new = stored(moved.join(old, "node"), "roots")
        roots = new.select("node", "root")
        if new.where("root < old").isEmpty():
            return roots


def _similar(a: Column, b: Column, percent: int) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common * 100 >= (F.size(a) + F.size(b) - common) * percent


def rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs a > b of different groups that can be similar enough; all that are
    similar enough are among them.

    sets: doc_id (unique), root (its group), shingles.

    Shingles are ranked from the rarest to the most common. Sets that need k
    common elements share one within the first size - k + 1 of each, and the
    first they share has at least k - 1 behind it in both. The smaller set of a
    pair needs more in common for its size, so fewer of its shingles count.
    """
    each = sets.select("doc_id", "root", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("root") != F.max("root")).alias("mixed"))
    own = Window.partitionBy("doc_id")
    # Shingles of one document only come first and need no row.
    alone = F.col("size") - F.count("*").over(own)
    ranked = (
        each.join(held.where("n > 1"), "shingle")
        .withColumn("behind", F.col("size") - alone - F.row_number().over(own.orderBy("n", "shingle")))
        .where(F.col("mixed") & ((F.col("behind") + 1) * 100 >= F.col("size") * percent))
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK_DOCS))
    )
    ranked = stored(ranked.select("shingle", "doc_id", "root", "size", "behind", "blocks"), "rare")
    small = (
        ranked.where((F.col("behind") + 1) * (100 + percent) >= F.col("size") * 2 * percent)
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("shingle", "block", *[F.col(c).alias(f"small_{c}") for c in ("doc_id", "root", "size", "behind")])
    )
    large = ranked.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")).drop("blocks")
    in_order = F.struct("small_size", "small_doc_id") < F.struct("size", "doc_id")
    common = F.least("behind", "small_behind") + 1
    return (
        large.join(small, ["shingle", "block"])
        .where((F.col("root") != F.col("small_root")) & in_order)
        .where(common * (100 + percent) >= (F.col("size") + F.col("small_size")) * percent)
        .select(F.greatest("doc_id", "small_doc_id").alias("a"), F.least("doc_id", "small_doc_id").alias("b"))
        .distinct()
    )


def linked_groups(docs: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id and root for documents that have a similar one.

    docs: `doc_id`, `text`. sizes: doc_id, n_shingles, keys; one document of
        each set of equal ones.
    """
    keyed = sizes.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = stored(keyed.join(shared, "key"), "bands")
    ids = members.select("doc_id").distinct()
    sets = stored(shingle_sets(docs.join(ids, "doc_id", "left_semi"), width).dropDuplicates(["doc_id"]), "sets")

    def judged(pairs: DataFrame) -> DataFrame:
        found = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
        return stored(found.select("a", "b", _similar(F.col("a_set"), F.col("b_set"), percent).alias("linked")), "pairs")

    links = None
    groups = members.sparkSession.createDataFrame([], "doc_id long, root long")
    degrees = members.sparkSession.createDataFrame([], "doc_id long, degree long")
    tested = members.sparkSession.createDataFrame([], "a long, b long")
    turn = 0
    while True:
        # The first hub of a band is its smallest document, the second the one
        # with most links so far; after that, several are drawn.
        rank = (F.lit(0), F.coalesce("degree", F.lit(0)))[turn] if turn < 2 else F.xxhash64(F.lit(turn), "doc_id")
        placed = (
            members.join(groups, "doc_id", "left")
            .join(degrees, "doc_id", "left")
            .select("key", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root"), rank.alias("rank"))
        )
        hub = F.max(F.struct("rank", (-F.col("doc_id")).alias("last"), "root", "n_shingles")).alias("hub")
        side = F.lit(0) if turn < 2 else F.pmod("rank", F.lit(DRAWN_HUBS))
        hubs = placed.groupBy("key", side.alias("side")).agg(hub).select(
            "key", (-F.col("hub.last")).alias("b"), F.col("hub.root").alias("b_root"), F.col("hub.n_shingles").alias("b_size")
        )
        small, large = F.least("n_shingles", "b_size"), F.greatest("n_shingles", "b_size")
        pairs = (
            placed.join(hubs, "key")
            .where((F.col("root") != F.col("b_root")) & (small * 100 >= large * percent))
            .select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b"))
            .distinct()
            .join(tested, ["a", "b"], "left_anti")
        )
        seen = judged(pairs)
        tested = tested.union(seen.select("a", "b"))
        new = seen.where("linked").select("a", "b")
        turn += 1
        if new.isEmpty():
            if turn > 2:
                break
            continue
        links = new if links is None else links.union(new)
        groups = connected(links).toDF("doc_id", "root")
        ends = links.select(F.explode(F.array("a", "b")).alias("doc_id"))
        degrees = ends.groupBy("doc_id").agg(F.count("*").alias("degree"))

    placed = members.join(groups, "doc_id", "left").select("key", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    parted = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    unsure = placed.join(parted.select("key"), "key").select("doc_id", "root").distinct()
    pairs = rare_pairs(stored(sets.join(unsure, "doc_id"), "unsure"), percent)
    new = judged(pairs.join(tested, ["a", "b"], "left_anti")).where("linked").select("a", "b")
    if new.isEmpty():
        return groups
    return connected(new if links is None else links.union(new)).toDF("doc_id", "root")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    docs: `doc_id` (integer), `text`; other columns are ignored. width: words
        in a shingle. percent: least size of the intersection of two linked
        sets, of that of their union.
    Returns one row per row of docs: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (the row is that one). Null texts
    and texts without words are alone in their group. Rows without a doc_id
    are kept, with a null component_id. Rows that repeat a doc_id and its text
    get the same answer.

    Two sets of similarity 0.8 share a band of the default signature in all but
    3 of a million cases.
    """
    known = stored(sketches(docs, width), "sketches")
    first = F.min(F.struct("doc_id", "n_shingles", "keys")).alias("first")
    equal = stored(known.where("digest is not null and doc_id is not null").groupBy("digest").agg(first), "equal")
    groups = linked_groups(docs, equal.select("first.*"), width, percent)
    named = equal.select("digest", F.col("first.doc_id").alias("first_id")).join(
        groups.toDF("first_id", "root"), "first_id", "left"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first_id", "doc_id"))
    return (
        known.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents without all but the first of each group.

    Of rows that repeat a doc_id and its text, one stays.
    """
    groups = near_duplicate_groups(docs, **options).where("doc_id is not null")
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    rest = docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")
    often = stored(groups.where("kept").groupBy(F.col("doc_id").alias("_often")).count().where("count > 1").select("_often"), "often")
    if often.isEmpty():
        return rest
    again = docs["doc_id"] == F.col("_often")
    once = rest.join(often, again, "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(often, again, "left_anti").union(once)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicate_groups(documents(spark, data_dir), width=4)
