"""Token counts with a cache of what was counted before.

A text is known by the digest of its normalised content together with the
digest of the tokenizer's file. Texts are joined to the cached counts; only
distinct texts that are missing get encoded, and their counts are appended to
the cache. Copies of a text, in one run or over many, are encoded once, and a
changed tokenizer file never meets old counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.common import documents, work_folder

CACHE_SCHEMA = "version string, digest binary, n_tokens long"
_MEMO, _AT_ONCE = 500_000, 500


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


class TokenCounter:
    """Counts tokens as the file's own library gives them, without added
    special tokens.

    by_word: the tokenizer drops white space and never joins text across it,
        so a text's count is the sum over its words. Recurring words are then
        encoded once; how many are remembered is bounded.
    """

    def __init__(self, path: str, by_word: bool):
        self._memo: dict[bytes, int] | None = {} if by_word else None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: list(map(len, model.encode(texts, num_threads=1)))
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if self._memo is None:
            return self._encode(texts)
        if len(self._memo) > _MEMO:
            self._memo.clear()
        split = [t.encode().split() for t in texts]
        new = list({w for text in split for w in text if w not in self._memo})
        self._memo.update(zip(new, self._encode([w.decode() for w in new])))
        return [sum(map(self._memo.__getitem__, text)) for text in split]


def content_digest(text: Column, by_word: bool) -> Column:
    """Digest of what a count depends on: for a tokenizer that drops white
    space, the words; otherwise the whole text."""
    content = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")) if by_word else text
    return F.unhex(F.sha2(content, 256))


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str | None = None, limit: int = 2048, by_word: bool = True
) -> DataFrame:
    """Tokens of every document.

    docs: `doc_id`, `text`; other columns are ignored.
    tokenizer: a `.json` file of the tokenizers library or a sentencepiece
        `.model`, readable under this path on every machine.
    cache: folder of cached counts on a shared file system, which this call
        appends to; a fresh one if not given.
    by_word: see TokenCounter; set it only for tokenizers that drop white
        space.
    Returns one row per row of docs: doc_id, n_bytes (UTF-8), n_tokens,
    over_limit (more than `limit` tokens). A null text counts as empty, with 0
    bytes and 0 tokens.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    folder = cache or work_folder(spark, "token-counts")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(folder)

    def cached() -> DataFrame:
        known = spark.read.schema(CACHE_SCHEMA).parquet(folder).where(F.col("version") == version)
        # Two jobs may have counted the same text at the same time.
        return known.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer, by_word)
        for batch in (whole.slice(i, _AT_ONCE) for whole in batches for i in range(0, len(whole), _AT_ONCE)):
            counts = pa.array(counter.count(batch["text"].to_pylist()), type=pa.int64())
            yield pa.record_batch([pa.array([version] * len(counts), type=pa.string()), batch["digest"], counts], names=["version", "digest", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("digest", content_digest(F.col("text"), by_word))
    missing = keyed.select("digest", "text").join(cached(), "digest", "left_anti").dropDuplicates(["digest"])
    missing.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(folder)

    sizes = keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return sizes.join(cached(), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, for a lower-casing word tokenizer."""
    return count_tokens(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
