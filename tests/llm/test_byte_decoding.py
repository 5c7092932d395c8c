"""Decoding of token ids to bytes."""

import pytest
from pyspark.sql import functions as F

from authwatch.llm.byte_bpe import decoded_bytes

RANKS = {b"a": 0, b"\xff": 1, b"ab": 3}


def _decoded(spark, rows):
    ids = spark.createDataFrame([(i, x) for i, x in enumerate(rows)], "n int, ids array<int>").coalesce(1)
    found = ids.select("n", decoded_bytes(F.col("ids"), RANKS).alias("b")).orderBy("n").collect()
    return [None if r["b"] is None else bytes(r["b"]) for r in found]


def test_null_empty_and_filled_rows(spark):
    assert _decoded(spark, [[3, 0], None, [], [1]]) == [b"aba", None, b"", b"\xff"]
    assert _decoded(spark, [None, []]) == [None, b""]


@pytest.mark.parametrize("unknown", [2, 9])
def test_unknown_ids_are_an_error(spark, unknown):
    with pytest.raises(Exception):
        _decoded(spark, [[0, unknown]])
