"""From raw documents to a token stream for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written to the shared checkpoint folder and read again as the next stage's
documents. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm import byte_bpe, line_rules, mixing, near_duplicates, pii
from authwatch.llm.common import documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that are not prose, and documents that lose too much."""
    return line_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pii.pseudonymize(docs, pii.session_key(spark)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their shares."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    coded = byte_bpe.encode_documents(docs, byte_bpe.read_ranks(byte_bpe.rank_file()))
    return coded.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonyms),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in `data_dir`."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
