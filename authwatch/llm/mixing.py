"""Mixing sources to target weights.

Every source gets a share of a token budget by its weight, limited to a number
of passes over its own text. The budget is cut into blocks of equal size, and
Sainte-Lague apportionment hands the blocks to the sources: a source with v
words due and k blocks so far bids v / (2k + 1), and the highest bids win. The
words a source has won are shared out to shards by the text it has there, with
remainders carried on, so none are lost however thinly it is spread. Within a
shard, a source's documents lie in seeded order, and its words are taken from
the front, starting over when the text ends.

All steps are DataFrame operations. The text is read once, to count words;
what follows works on a narrow table of counts. A source is spread over all
shards, so a source that holds a third of the corpus is never one task's work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.llm.common import WORD, documents, stored, with_text

WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of words in `text`; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    totals: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.5, max_passes: float = 2.0
) -> DataFrame:
    """Words due to each source.

    totals: one row per source with `source` and `source_size`; other columns
        are kept. Sources in code point order, null last, take the weights
        (all positive) in turn. They share `budget` times all words; no target
        passes `max_passes` times the source's size, and what is cut off goes
        to the others by weight.
    Adds target (double).

    The level that the uncapped sources share is found in one sweep over the
    sources by cap per weight: the first one that stays below its cap with what
    the ones before it have left fixes the level. The sweep holds one row per
    source.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    everything = Window.partitionBy()
    before = Window.orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    swept = (
        totals.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("_rank", F.row_number().over(Window.orderBy(F.col("_cap") / F.col("_weight"), "_weight")))
        .withColumn("_due", F.sum("source_size").over(everything) * F.lit(float(budget)))
        .withColumn("_left", F.col("_due") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_open"))
    )
    fits = F.col("_level") * F.col("_weight") <= F.col("_cap")
    level = F.min_by("_level", F.when(fits, F.col("_rank"))).over(everything)
    target = F.least(F.col("_cap"), level * F.col("_weight"))
    return swept.withColumn("target", target).select(*totals.columns, "target")


def apportion(cells: DataFrame, block_words: int) -> DataFrame:
    """Blocks won by each cell of a shard, by the highest quotients.

    cells: `shard`, `key` (unique in a shard, not null) and `due` (double,
        words due to the cell). A shard hands out round(sum of due /
        block_words) blocks; equal bids go to the smaller key.
    Returns shard, key, blocks (long) of the cells that won any.

    With m bidders for n blocks, a bidder's result lies within m / 2n of its
    exact share, plus a half. The blocks below that range are given at once
    and only the bids inside it are ranked: about three for each bidder.
    """
    shard = Window.partitionBy("shard")
    share = F.col("due") / F.col("all_due") * F.col("seats")
    room = F.col("bidders") / (2 * F.col("seats"))
    bids = (
        cells.where(F.col("due") > 0)
        .select("shard", "key", "due", F.sum("due").over(shard).alias("all_due"), F.count("due").over(shard).alias("bidders"))
        .withColumn("seats", F.round(F.col("all_due") / block_words).cast("long"))
        .where(F.col("seats") > 0)
        .withColumn("sure", F.greatest(F.lit(0.0), F.floor(share * (1 - room) - 0.5)).cast("long"))
        .withColumn("most", F.ceil(share * (1 + room) + 0.5).cast("long"))
        .withColumn("open", F.col("seats") - F.sum("sure").over(shard))
        .withColumn("block", F.explode(F.sequence("sure", "most")))
    )
    order = shard.orderBy(F.desc(F.col("due") / (2 * F.col("block") + 1)), "key", "block")
    wins = bids.withColumn("won", (F.row_number().over(order) <= F.col("open")).cast("long"))
    return wins.groupBy("shard", "key").agg((F.first("sure") + F.sum("won")).alias("blocks")).where("blocks > 0")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = 1.5,
    max_passes: int = 2,
    block_words: int = 32,
    shard_words: int = 250_000,
    seed: int = 17,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How often, and how far, the mix takes each document.

    docs: `doc_id`, `text`, `source`; other columns are ignored.
    block_words: size of the blocks that are handed out; a source's result is
        within about half a block of its target, at every size of the corpus.
    shard_words: about how many words a shard holds. The number of shards
        follows the corpus, so a shard's work stays the same at every size.
    keep: further columns of docs to return.

    Returns one row per row of docs: doc_id, source, size, source_size, target
    (words due to the source), copies (whole passes), part (words taken from
    the start of one more pass), taken = copies * size + part. Null and empty
    texts have size 0 and are never taken. Rows that repeat a doc_id are
    separate documents. A null source is a source of its own. An empty table
    gives an empty result. The same input and seed give the same mix.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    # Rows without a doc_id are told apart by their text.
    by_text = F.xxhash64(F.lit(seed), "text")
    place = F.when(F.col("doc_id").isNull(), by_text).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    counted = docs.select(
        "doc_id", "source", *keep, key.alias("key"), word_count(F.col("text")).alias("size"), place.alias("place")
    )
    sizes = stored(counted, "mix-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-total // shard_words))
    dealt = sizes.withColumn("shard", F.pmod("place", F.lit(shards)))

    held = dealt.groupBy("shard", "key").agg(F.first("source").alias("source"), F.sum("size").alias("cell_size"))
    totals = held.groupBy("key").agg(F.first("source").alias("source"), F.sum("cell_size").alias("source_size"))
    targets = source_targets(totals, weights, budget, max_passes).drop("source")
    sources = stored(targets, "mix-sources")
    won = apportion(sources.select(F.lit(0).alias("shard"), "key", F.col("target").alias("due")), block_words).drop("shard")
    words = F.least(F.coalesce("blocks", F.lit(0)) * block_words, F.col("source_size") * max_passes).cast("long")
    granted = sources.join(won, "key", "left").withColumn("words", words).drop("blocks")

    # Whole passes go to every shard alike; the rest by the text up to each shard's end.
    in_turn = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passes, rest = F.expr("words div source_size"), F.expr("words % source_size")
    up_to = lambda end: F.round(rest / F.col("source_size") * end).cast("long")
    quota = passes * F.col("cell_size") + up_to(F.col("upto")) - up_to(F.col("upto") - F.col("cell_size"))
    quotas = (
        held.drop("source")
        .withColumn("upto", F.sum("cell_size").over(in_turn))
        .join(granted, "key")
        .withColumn("quota", F.when(F.col("source_size") > 0, quota).otherwise(F.lit(0)))
        .select("shard", "key", "cell_size", "source_size", "target", "quota")
    )

    cell = Window.partitionBy("shard", "key").orderBy("place", "doc_id", "size", *keep)
    end = F.sum("size").over(cell.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    copies = F.when(F.col("cell_size") > 0, F.expr("quota div cell_size")).otherwise(F.lit(0)).cast("long")
    rest = F.col("quota") - F.col("copies") * F.col("cell_size") - (F.col("end") - F.col("size"))
    return (
        dealt.join(quotas, ["shard", "key"])
        .withColumn("end", end)
        .withColumn("copies", copies)
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), rest)).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "part", "taken", *keep)
    )


def first_words(text: Column, n: Column) -> Column:
    """The start of `text` up to the end of its n-th word, white space kept."""
    after_word = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    return F.array_join(F.slice(F.split(text, after_word, -1), F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time cut.

    Returns the columns of docs; documents that are not taken are absent. Rows
    without a doc_id, or with one that others have too, are documents like all
    others. Takes the options of mix_sources.
    """
    columns = docs.columns
    # Written, so that a row has the same number whenever it is read.
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-rows")
    mix = mix_sources(docs, keep=["_row"], **options).where("taken > 0")
    taken = mix.select(F.col("_row").alias("_mix_row"), F.col("copies").alias("_copies"), F.col("part").alias("_part"))
    whole = F.array_repeat(F.lit(-1).cast("long"), F.col("_copies").cast("int"))
    passes = F.when(F.col("_part") > 0, F.array_append(whole, F.col("_part"))).otherwise(whole)
    rows = docs.join(taken, docs["_row"] == taken["_mix_row"]).withColumn("_pass", F.explode(passes))
    cut = F.when(F.col("_pass") < 0, F.col("text")).otherwise(first_words(F.col("text"), F.col("_pass")))
    return with_text(rows, cut).select(*columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    return mix_sources(documents(spark, data_dir))
