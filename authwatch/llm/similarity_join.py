"""Joining documents whose sets of word shingles are similar.

Inverted lists hold, for each shingle, the documents with it. A document's
partners occur in at least T of its shingles' lists, where T follows from the
sizes and the threshold. The search merges the shorter lists, keeps documents
that can still reach T, and looks those up in the few longest lists by
bisection, so the lists of common shingles are never read through.

Lists of all documents would not fit anywhere, so documents first meet those
they can be similar to, and nothing is lost on the way:

* documents with equal sets are represented by one of them;
* of two similar sets, the parts with the lowest hashes overlap too, so
  documents that share too few of those with anyone have no partner;
* the others form families: in the order of their hashes, two similar sets have
  a run of shingles in common. Texts that merely share a phrase have none, so
  families stay as small as the groups of near copies, however many texts there are.

A family is searched in parts of bounded size, first each within itself. One
document of each group found then stands for it in a search across parts. What
is still apart after that is searched for in every part of its family.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.llm.common import documents, stored
from authwatch.llm.near_duplicates import Shingler, connected, shingle_sets

# Shingles in a part of a family: about 2,000 documents of 250 words.
PART_SHINGLES = 500_000
# Weighs reading a list against looking documents up in it.
_LOOKUP = 0.01


def lacking(size, percent: int):
    """The most elements of a set of `size` that a similar set may lack."""
    return size - (size * percent + 99) // 100


class Lists:
    """Inverted lists of some sets, numbered in order, each in a group."""

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray, percent: int):
        self._sizes = np.array([len(s) for s in sets], np.int64)
        values = np.concatenate([*sets, np.empty(0, np.int64)])
        order = np.argsort(values, kind="stable")
        self._owners = np.repeat(np.arange(len(sets)), self._sizes)[order]
        self._values, starts = np.unique(values[order], return_index=True)
        self._bounds = np.append(starts, len(values))
        self._groups, self._percent = groups.copy(), percent

    def partners(self, wanted: np.ndarray, group: int) -> list[int]:
        """For each other group with sets similar to `wanted`, one of them."""
        size, percent = len(wanted), self._percent
        least = size - lacking(size, percent)
        place = np.searchsorted(self._values, wanted)
        inside = place < len(self._values)
        place, wanted = place[inside], wanted[inside]
        place = place[self._values[place] == wanted]
        if not size or len(place) < least:
            return []
        starts, ends = self._bounds[place], self._bounds[place + 1]
        by_length = np.argsort(ends - starts)
        starts, ends = starts[by_length], ends[by_length]
        aside = min(least - 1, int(least / (_LOOKUP * np.log2(ends[-1] - starts[-1] + 1) + 1)))
        short = len(starts) - aside
        merged = np.sort(np.concatenate([self._owners[s:e] for s, e in zip(starts[:short], ends[:short])]), kind="stable")
        first = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
        found, common = merged[first], np.diff(np.append(first, len(merged)))
        for s, e in [(0, 0), *zip(starts[short:], ends[short:])]:
            if e:
                owners = self._owners[s:e]
                common = common + (owners[np.minimum(np.searchsorted(owners, found), e - s - 1)] == found)
                aside -= 1
            reach = (common + aside) * (100 + percent) >= (self._sizes[found] + size) * percent
            reach &= self._groups[found] != group
            found, common = found[reach], common[reach]
            if not len(found):
                return []
        _, one = np.unique(self._groups[found], return_index=True)
        return found[one].tolist()

    def group(self, number: int) -> int:
        return int(self._groups[number])

    def join(self, group: int, other: int) -> None:
        self._groups[self._groups == other] = group


def _links(percent: int):
    """Searches a part: the documents that ask, among those listed."""

    def search(key: tuple, part: pa.Table) -> pa.Table:
        ids, groups = part["doc_id"].to_numpy(), part["root"].to_numpy()
        sets = [np.asarray(s) for s in part["shingles"].to_numpy()]
        listed, asks = np.flatnonzero(part["listed"].to_numpy()), np.flatnonzero(part["asks"].to_numpy())
        lists = Lists([sets[i] for i in listed], groups[listed], percent)
        now = dict(zip(groups.tolist(), groups.tolist()))

        def current(g: int) -> int:
            while now[g] != g:
                g = now[g]
            return g

        a, b = [], []
        for i in asks.tolist():
            own = current(int(groups[i]))
            for partner in lists.partners(sets[i], own):
                other = lists.group(partner)
                a.append(ids[i])
                b.append(ids[listed[partner]])
                lists.join(own, other)
                now[other] = own
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return search


def _first_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set (null if empty) and its lowest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                sets = [shingler.shingles(t or "").view(np.int64) for t in batch["text"].to_pylist()]
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                lowest = [s[: lacking(len(s), percent) + _in_common(len(s), percent)] for s in sets]
                columns = [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.array(lowest, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "lowest"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, lowest array<long>"
    )


def _in_common(size, percent: int):
    """How many of the lowest hashes two similar sets of this size have to share
    for `lacking + _in_common` of them to be compared."""
    return lacking(size, percent) // 2 + 1


def _with_company(known: DataFrame, equal: DataFrame, percent: int) -> DataFrame:
    """doc_id of the sets that share enough of their lowest hashes with other sets.

    known: digest and lowest hashes of each document. equal: digest, first_id and
        n_shingles of each set.

    At most `lacking` elements of a set come before its j-th one in common with
    a similar set that are not in common, so that one is among the first
    lacking + j of both.
    """
    smallest = F.ceil(F.col("n_shingles") * percent / 100).cast("long")
    spare = smallest - F.ceil(smallest * percent / 100).cast("long")
    needed = F.floor(spare / 2) + 1
    each = known.select(F.xxhash64("digest").alias("set"), F.explode("lowest").alias("shingle"))
    # Copies of one set are no company for each other.
    holders = Window.partitionBy("shingle")
    shared = F.min("set").over(holders) < F.max("set").over(holders)
    counts = each.select("set", shared.alias("shared")).where("shared").groupBy("set").count()
    sets = equal.select(F.xxhash64("digest").alias("set"), F.col("first_id").alias("doc_id"), needed.alias("needed"))
    return sets.join(counts, "set").where("count >= needed").select("doc_id")


def run_length(percent: int) -> int:
    """How many shingles in a row two similar, unequal sets have in common at least.

    With d elements in one set only, the others form at most d + 1 runs; these
    are shortest for d = 1 and the smallest sets that may differ by so much.
    """
    union = -(-100 // (100 - percent)) if percent < 100 else 2
    return max(1, union // 2)


def runs(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A hash of each run of `run_length` shingles, in ascending order of hashes.

    A similar set differs by at most d elements, so the first
    run_length * (d + 1) shingles have a run that both sets hold.
    """
    length = run_length(percent)
    first = shingles[: length * (len(shingles) * (100 - percent) // percent + 1)]
    count = max(0, len(first) - length + 1)
    # Equal sums of different runs only make a family larger.
    return sum((first[i : i + count] * (2 * i + 3) for i in range(length)), np.zeros(count, np.int64))


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """doc_id and family of sets that have a run of shingles in common."""

    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [runs(s, percent) for s in batch.to_numpy(zero_copy_only=False)]
            yield pa.array(found, type=pa.list_(pa.int64()))

    each = sets.select("doc_id", F.explode(keys("shingles")).alias("run"))
    first = F.min("doc_id").over(Window.partitionBy("run"))
    met = each.select("doc_id", first.alias("first")).where("first < doc_id").distinct()
    return connected(_through_lowest(met)).toDF("doc_id", "family")


def _through_lowest(met: DataFrame) -> DataFrame:
    """Links a - b that connect the same documents as doc_id - first does.

    A document and all it met are linked with the lowest of them. Members of a
    large group met many of its first documents, and these links are mostly equal.
    """
    firsts = met.groupBy("doc_id").agg(F.collect_set("first").alias("firsts"))
    ends = F.explode(F.array_append("firsts", F.col("doc_id")))
    return firsts.select(ends.alias("a"), F.array_min("firsts").alias("b")).where("a != b").distinct()


def _search(rows: DataFrame, percent: int) -> DataFrame:
    """Links a - b found in each part of a family.

    rows: family, part, turn, doc_id, root, shingles, listed and asks; the rows
        of a family, part and turn that ask are looked up among those listed.
    """
    found = rows.groupBy("family", "part", "turn").applyInArrow(_links(percent), "a long, b long")
    return stored(found, "links")


def _parted(rows: DataFrame, part_shingles: int, salt: int) -> DataFrame:
    """rows with the number of parts of their family, and the part they are in."""
    sizes = rows.groupBy("family").agg(F.ceil(F.sum(F.size("shingles")) / part_shingles).alias("parts"))
    # Few families are large, so their table is small and the sets need not move to meet it.
    large = stored(sizes.where("parts > 1"), "parts")
    rows = rows.join(large, "family", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    return rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(salt)), "parts"))


def _each(count: str) -> Column:
    """A row for each number from 0 below `count`."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _asked_everywhere(rows: DataFrame, part_shingles: int) -> DataFrame:
    """Rows for `_search` that compare all groups that a family still has.

    rows: members of families with several parts, with their root.
    Members of a family's largest group are listed but need not ask.
    """
    sizes = rows.groupBy("family", "root").count()
    largest = sizes.groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("largest"), F.count("*").alias("groups"))
    rows = rows.join(largest.where("groups > 1"), "family")
    asking = rows.where("root != largest")
    turns = asking.groupBy("family").agg(F.ceil(F.sum(F.size("shingles")) / part_shingles).alias("turns"))
    columns = ["family", "part", "turn", "doc_id", "root", "shingles", "listed", "asks"]
    listed = rows.join(turns, "family").withColumns({"turn": _each("turns"), "listed": F.lit(True), "asks": F.lit(False)})
    own_turn = F.pmod(F.xxhash64("doc_id", F.lit("turn")), "turns")
    asks = asking.join(turns, "family").withColumns({"turn": own_turn, "listed": F.lit(False), "asks": F.lit(True)})
    return listed.select(columns).union(asks.withColumn("part", _each("parts")).select(columns))


def linked_sets(sets: DataFrame, families: DataFrame, percent: int, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """doc_id and root of the sets that have a similar one.

    sets: doc_id (unique), shingles. families: doc_id, family; only sets of one
        family are compared.
    """
    members = stored(sets.join(families, "doc_id"), "families")
    groups = sets.sparkSession.createDataFrame([], "doc_id long, root long")
    links = None
    all_in_one = {"turn": F.lit(0).cast("long"), "listed": F.lit(True), "asks": F.lit(True)}
    going, count, salt = members.withColumn("root", F.col("doc_id")), members.count(), 0
    while count:
        parted = _parted(going, part_shingles, salt)
        new = _search(parted.withColumns(all_in_one), percent)
        links = new if links is None else links.union(new)
        groups = connected(links).toDF("doc_id", "root")
        # The document with most links stands for its group in the next round.
        degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("degree"))
        apart = parted.where("parts > 1").select("family", "doc_id", "shingles").join(groups, "doc_id", "left")
        apart = apart.join(degrees, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
        central = F.max(F.struct(F.coalesce("degree", F.lit(0)).alias("degree"), "doc_id"))["doc_id"].alias("doc_id")
        chosen = apart.groupBy("root").agg(central).select("doc_id")
        going = stored(apart.join(chosen, "doc_id", "left_semi").select("family", "doc_id", "shingles", "root"), "centres")
        before, count, salt = count, going.count(), salt + 1
        if not count and salt == 1:
            # No family has more than one part.
            return groups
        if count * 2 > before:
            break
    if links is None:
        return groups
    rows = _parted(members, part_shingles, 0).where("parts > 1").join(groups, "doc_id", "left")
    rows = rows.withColumn("root", F.coalesce("root", "doc_id"))
    new = _search(_asked_everywhere(rows, part_shingles), percent)
    return groups if new.isEmpty() else connected(links.union(new)).toDF("doc_id", "root")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """Groups of documents linked by similar sets of shingles; no link is missed.

    docs: doc_id (integer), text; other columns are ignored. width: words in a
        shingle; fewer words are one shingle, and A-Z count as lower case.
        percent: least size of the intersection of two linked sets, of that of
        their union. part_shingles: bounds what one task searches.
    Returns one row per row of docs: doc_id, n_shingles and component_id, the
    smallest doc_id of the group. Null texts and texts without words are alone.
    Rows without a doc_id have no component.
    """
    known = stored(_first_shingles(docs, width, percent), "shingles")
    filled = known.where("digest is not null and doc_id is not null")
    equal = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"))
    equal = stored(equal, "equal")
    company = stored(_with_company(filled, equal, percent), "company")
    # Texts take less room than their sets, so repeated rows go first.
    texts = docs.select("doc_id", "text").join(company, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(shingle_sets(texts, width), "sets")
    roots = linked_sets(sets, _families(sets, percent), percent, part_shingles)
    named = equal.drop("n_shingles").join(roots.toDF("first_id", "root"), "first_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first_id", "doc_id"))
    return (
        known.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
    )


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents by four-word shingles and a similarity of 0.85."""
    return similar_documents(documents(spark, data_dir), width=4, percent=85)
