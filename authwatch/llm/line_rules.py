"""Cleaning documents line by line, then judging what is left.

Each line is tested on its own for decorated text (more stray symbols than
prose has), navigation (words parted by bars) and boilerplate (licence, cookie
and copyright notices). Failing lines are removed. A document that loses too
much of its text this way was not prose and is rejected, and so is one that is
too short or mostly repeats itself.

Everything is computed inside the row, in the JVM: no shuffle, no Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.common import bind, documents, with_text, words

SYMBOLS = "#*$%&|<>"
# Characters that prose hardly uses, apart from the bar, which navigation has.
DECORATION = "#*$%&<>=~^{}\\_"
BARS = "|»›•·"
# A bullet that opens a line, and quotes around words, are not counted.
PLAIN = r"^\s*[*•·›»]\s+|[«‹]([^«»‹›]*)[»›]|[»›]([^«»‹›]*)[«‹]"
# Openings of lines that are notices about a text rather than part of it.
NOTICES = (
    "licensed under",
    "released under",
    "distributed under",
    "all rights reserved",
    "copyright",
    "©",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "this site uses cookies",
    "we use cookies",
    "accept cookies",
    "please enable javascript",
    "click here",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "share this",
)


def _count(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit("[" + re.sub(r"([\\^\]\[-])", r"\\\1", characters) + "]"))


def line_fault(
    line: Column,
    n_words: Column,
    max_decoration: float = 0.3,
    max_bars: float = 0.15,
    min_marks: int = 2,
    notice_words: int = 15,
) -> Column:
    """Why a line of `n_words` words is removed: `navigation`, `decoration`,
    `notice`, or null. The first two limits are characters per word, and hold from `min_marks`
    characters on; a notice has at most `notice_words` words."""
    notice = r"(?i)^\W*(?:" + "|".join(NOTICES) + r")(?!\p{L})"
    plain = F.regexp_replace(line, PLAIN, "$1$2")
    too_many = lambda marks, limit: (_count(line, marks) >= min_marks) & (
        _count(plain, marks) > F.greatest(n_words * limit, F.lit(min_marks - 1))
    )
    return (
        F.when(too_many(BARS, max_bars), F.lit("navigation"))
        .when(too_many(DECORATION, max_decoration), F.lit("decoration"))
        .when((n_words <= notice_words) & line.rlike(notice), F.lit("notice"))
    )


def repeated_words(found: Column, window: int = 3) -> Column:
    """Words of the array variable `found` that lie in a window of `window` words which
    occurs twice or more in it; the first occurrence counts as well.

    Windows are hashed to 64 bits and sorted with their places, so repeats lie
    side by side; cost is n log n in the length of the text.
    """

    def repeats(ranked: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            before = F.get(ranked, i - 1)["hash"]
            after = F.get(ranked, i + 1)["hash"]
            return F.coalesce(x["hash"] == before, F.lit(False)) | F.coalesce(x["hash"] == after, F.lit(False))

        return F.sort_array(F.transform(F.filter(ranked, same), lambda x: x["place"]))

    def covered(starts: Column) -> Column:
        none = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        step = lambda so_far, x: F.struct(
            (so_far["n"] + F.least(F.lit(window), x - so_far["last"])).alias("n"), x.alias("last")
        )
        return F.aggregate(starts, none, step, lambda so_far: so_far["n"])

    def counted(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        repetitive = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repetitive, bind(ranked, lambda r: covered(repeats(r)))).otherwise(F.lit(0))

    starts = F.sequence(F.lit(0), F.size(found) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(window)]))
    return F.when(F.size(found) >= window, bind(hashes, counted)).otherwise(F.lit(0))


def judge_lines(
    docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.3
) -> DataFrame:
    """Clean each text line by line and judge the document.

    docs: has `text`; its other columns are kept, unless they are named like
        one of the results.
    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words in
    three-word windows found twice or more), base_failed (too few words or too
    many repeated ones), lost_words (words in removed lines), clean_text (the
    lines that stay) and kept: not base_failed, and at most `max_lost` of the
    words lost. A null text counts as empty; a text without words is rejected.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = F.transform(F.split(text, "\n", -1), lambda x: F.struct(x.alias("text"), words(x).alias("words")))

    def measures(lines: Column) -> Column:
        filled = F.transform(F.filter(lines, lambda x: F.size(x["words"]) > 0), lambda x: x["text"])
        good = F.filter(lines, lambda x: line_fault(x["text"], F.size(x["words"])).isNull())
        in_text = bind(
            F.flatten(F.transform(lines, lambda x: x["words"])),
            lambda w: F.struct(
                F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeated_words(w).alias("repeated")
            ),
        )
        stay = lambda g: F.struct(
            F.array_join(F.transform(g, lambda x: x["text"]), "\n").alias("text"),
            F.aggregate(g, F.lit(0), lambda n, x: n + F.size(x["words"])).alias("n"),
        )
        return F.struct(
            in_text.alias("all"),
            bind(good, stay).alias("clean"),
            bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("dup_lines"),
        )

    named = {
        "n_words": F.col("_text.all.n").cast("long"),
        "word_chars": F.col("_text.all.chars").cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "n_dup_lines": F.col("_text.dup_lines").cast("long"),
        "n_repeat_words": F.col("_text.all.repeated").cast("long"),
        "lost_words": (F.col("_text.all.n") - F.col("_text.clean.n")).cast("long"),
        "clean_text": F.col("_text.clean.text"),
    }
    measured = docs.withColumn("_text", bind(cut, measures)).withColumns(named).drop("_text")
    too_short = F.col("n_words") < min_words
    repetitive = F.col("n_repeat_words") > F.col("n_words") * max_repeated
    return (
        measured.withColumn("base_failed", too_short | repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= F.col("n_words") * max_lost))
    )


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass, with failing lines removed from their text."""
    judged = judge_lines(docs.select(F.struct(*docs.columns).alias("doc"), "text"), **limits).where("kept")
    return with_text(judged.select("doc.*", "clean_text"), F.col("clean_text")).select(*docs.columns)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict of the line rules for every document."""
    judged = judge_lines(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_words",
    )
