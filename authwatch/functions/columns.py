"""Column helpers for optional inputs and derived flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_or(df: DataFrame, name: str, default, dtype: str) -> Column:
    """The column when the input has it (nulls stay null), else a typed default.

    This mirrors reading an optional attribute: absent means the default,
    present-but-null means null.
    """
    if name in df.columns:
        return F.col(name).cast(dtype)
    return F.lit(default).cast(dtype)


def succeeded(exit_code: Column) -> Column:
    """True exactly when the exit code equals 0; a null code is not success."""
    return exit_code.eqNullSafe(F.lit(0))


def outcome_from_success(success: Column) -> Column:
    """'success' / 'failure' from a boolean; null stays null."""
    return F.when(success, F.lit("success")).when(~success, F.lit("failure"))


def stable_uuid(*parts: Column, namespace: str = "authwatch") -> Column:
    """UUID-formatted text derived from the given columns.

    Deterministic, so a retried task or a re-read plan yields the same ids;
    unique whenever the parts are.
    """
    h = F.md5(F.concat_ws("\u001f", F.lit(namespace), *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def is_json_object(text: Column) -> Column:
    """Whether `text` is exactly one complete, valid JSON object; false for null.

    Parsers stop behind the first value they can read. As the only element of
    an array, followed by one more field, the text must be valid to its end.
    """
    framed = F.concat(F.lit('{"only":['), text, F.lit('],"closed":true}'))
    options = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"}
    read = F.from_json(framed, "only array<string>, closed boolean, broken string", options)
    single = read["broken"].isNull() & read["closed"] & (F.size(read["only"]) == 1)
    return F.coalesce(single & F.json_object_keys(text).isNotNull(), F.lit(False))
