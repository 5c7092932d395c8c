"""Corpus operators on small invented texts, against plain computations."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from authwatch.llm import (
    byte_bpe,
    line_rules,
    mixing,
    near_duplicates,
    pii,
    quality,
    repeats,
    token_counts,
    url_rules,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size long, n string, anchor int, key string, kept string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def texts() -> list:
    base = prose(1, 300)
    near = base.split()
    near[150] = "changed"
    return [
        base, " ".join(near), base, prose(2, 200), None, "", " \n\t ", "one", "one two", "é ü  \n x\x1cy",
        "again and again " * 60, prose(3, 100) + "\n" + base[200:500], "a" * 50_000, "home | about | help\n" * 30,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("a", None, "b")[i % 3], i, "x", None, None, "no") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


OPERATORS = {
    "mix": mixing.mix_sources,
    "mixed": mixing.mixed_documents,
    "lines": line_rules.judge_lines,
    "clean": line_rules.clean_documents,
    "pseudonyms": lambda d: pii.pseudonymize(d, "k"),
    "groups": near_duplicates.near_duplicate_groups,
    "repeats": repeats.remove_repeats,
    "counts": lambda d: token_counts.count_tokens(d, TOKENIZER),
    "codes": lambda d: byte_bpe.encoding_digests(d, byte_bpe.read_ranks(byte_bpe.rank_file())),
    "quality": lambda d: quality.score_quality(d, d.select("doc_id", F.lit(1).alias("quality")), F.lit(True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_mix_meets_targets_and_cut_texts_hold_the_words_taken(docs):
    mix = by_id(mixing.mix_sources(docs, block_words=1))
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts())}
    assert {i: r["size"] for i, r in mix.items()} == sizes
    assert all(r["taken"] <= 2 * r["size"] for r in mix.values())
    for source in ("a", "b", None):
        rows = [r for r in mix.values() if r["source"] == source]
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 2
    assert sum(r["target"] for r in {r["source"]: r for r in mix.values()}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    held = Counter()
    for r in mixing.mixed_documents(docs, block_words=1).collect():
        held[r["doc_id"]] += len(WORD.findall(r["text"]))
    assert held == Counter({i: r["taken"] for i, r in mix.items() if r["taken"]})


def test_rows_that_share_or_lack_a_doc_id_are_mixed_one_by_one(spark):
    rows = [(None, prose(i, 40), "a") for i in range(5)] + [(7, prose(20, 40), "a")] * 10
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix_sources(docs).agg(F.sum("taken")).first()[0]
    mixed = [r["text"] for r in mixing.mixed_documents(docs).collect()]
    assert sum(len(WORD.findall(t)) for t in mixed) == taken > 0
    once = near_duplicates.without_near_duplicates(docs)
    assert Counter(r["doc_id"] for r in once.collect()) == {None: 5, 7: 1}


def test_a_source_of_short_texts_stays_in_a_mix_of_many_shards(spark):
    rows = [(i, prose(i, 7), "small") if i % 10 == 0 else (i, prose(i, 100), "large") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, shard_words=1000).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) <= 32 for r in mix.collect())


def test_apportionment_follows_the_highest_quotients(spark):
    rng = random.Random(4)
    rows = [(shard, f"s{i}", rng.random() ** 3 * 1000) for shard in range(20) for i in range(rng.randint(1, 9))]
    got = {(r["shard"], r["key"]): r["blocks"] for r in mixing.apportion(spark.createDataFrame(rows, "shard int, key string, due double"), 10).collect()}
    for shard in range(20):
        due = {k: v for s, k, v in rows if s == shard}
        won = Counter()
        for _ in range(int(sum(due.values()) / 10 + 0.5)):
            won[min(due, key=lambda k: (-due[k] / (2 * won[k] + 1), k))] += 1
        assert won == Counter({k: n for (s, k), n in got.items() if s == shard})


def test_line_measures_and_verdict(docs):
    got = by_id(line_rules.judge_lines(docs.select("doc_id", "text")))
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = got[i]
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(again))
        assert (row["word_chars"], row["n_dup_lines"]) == (sum(map(len, words)), len(lines) - len(set(lines)))
    assert {i for i, r in got.items() if r["kept"]} == {0, 1, 2, 3, 11}


def test_failing_lines_go_and_the_rest_stays(spark):
    text = prose(5, 80) + "\nLicensed under the terms below.\n" + prose(6, 20)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert line_rules.clean_documents(docs).first()["text"] == text.replace("Licensed under the terms below.\n", "")


def test_short_clean_lines_stay(spark):
    law = "Copyright law changed in 1976, and " + prose(8, 20)
    lines = ["How are you?", "Well!", "• Two eggs", "Il dit « bonjour » hier", law, "a | b | c", "*** $$$ sale"]
    docs = spark.createDataFrame([(1, "\n".join([prose(5, 80), *lines]))], "doc_id long, text string")
    assert line_rules.clean_documents(docs).first()["text"].split("\n")[1:] == lines[:5]


def test_repeated_passages_match_a_plain_search(docs):
    seen, got = set(), by_id(repeats.remove_repeats(docs))
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            gone[start : start + 100] |= part in seen
            seen.add(part)
        assert got[i]["kept"] == bytes(np.frombuffer(data, dtype=np.uint8)[~gone])


def test_prefix_search_at_short_lengths():
    rng = random.Random(2)
    for _ in range(100):
        pieces = [bytes(rng.choices(b"ab", k=rng.randint(0, 25))) * rng.choice([1, 3]) for _ in range(5)]
        length, seen = rng.choice([3, 6, 11]), set()
        for piece, got in zip(pieces, repeats.repeated_starts(pieces, length)):
            parts = [piece[s : s + length] for s in range(len(piece) - length + 1)]
            expected = []
            for start, part in enumerate(parts):
                expected += [start] * (part in seen)
                seen.add(part)
            assert got.tolist() == expected


def test_near_duplicates_share_the_smallest_id(docs):
    got = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: r["component_id"] for i, r in got.items() if not r["kept"]} == {1: 0, 2: 0}
    assert got[4]["n_shingles"] == got[5]["n_shingles"] == 0
    assert near_duplicates.without_near_duplicates(docs).count() == len(texts()) - 2


def test_the_only_pair_in_a_large_family_is_found(spark):
    # Invented texts on one template; two have little text of their own.
    rows = [(i, f"{prose(9, 104)} {prose(100 + i, 10 if i in (301, 702) else 30)}") for i in range(1000)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(r["doc_id"], r["component_id"]) for r in got.where("not kept").collect()] == [(702, 301)]


def test_super_minhash_estimates_similarity():
    a, b = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    one, two = near_duplicates.super_minhash([a, b], 1024)
    assert np.mean(one == two) == pytest.approx(800 / 1200, abs=0.06)


def test_byte_bpe_equals_the_library_and_edits_are_exact():
    ranks, rng = byte_bpe.read_ranks(byte_bpe.rank_file()), random.Random(3)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    samples = ["".join(rng.choices(" \n\t\x1c ab'sé1.!", k=rng.randint(0, 12))) for _ in range(3000)]
    samples += [t or "" for t in texts()] + ["<|endoftext|>"]
    coded = byte_bpe.TextCoder(ranks).encode(samples)
    assert [np.frombuffer(c, dtype=np.int32).tolist() for c in coded] == [library.encode_ordinary(t) for t in samples]
    coder = byte_bpe.PrefixCoder(ranks)
    for _ in range(100):
        old, last = bytes(rng.choices(b"the and ing", k=rng.randint(0, 300))), [b""]
        coder.extend(old, last)
        at = rng.randint(0, len(old))
        new, edited = coder.edited(old, last, at, min(3, len(old) - at), b"in")
        again = [b""]
        coder.extend(new, again)
        assert edited == again


def test_decoding_restores_the_text(docs):
    got = by_id(byte_bpe.encoding_digests(docs, byte_bpe.read_ranks(byte_bpe.rank_file())))
    for i, text in enumerate(texts()):
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_counts_equal_the_library_and_fill_the_cache(spark, docs, scratch):
    from tokenizers import Tokenizer

    library, cache = Tokenizer.from_file(TOKENIZER), f"{scratch}/token-cache"
    for _ in range(2):
        got = by_id(token_counts.count_tokens(docs, TOKENIZER, cache))
        for i, text in enumerate(texts()):
            assert got[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False))
        # Copies, and texts without words, are counted once; the second run adds none.
        assert spark.read.parquet(cache).count() == len({tuple(WORD.findall(t or "")) for t in texts()})


def test_pseudonyms_keep_format_and_link_values(spark):
    # Invented addresses, numbers and keys.
    rows = [
        "to ann.lee@mail.example.com or +1 (988) 555-2485.",
        "card 4041894974608795, host 42.144.35.254, on 1975-02-28",
        "4041894974608795 again; 4041894974608796 is no card, 31.02.2001 no date",
        'token = "04dbebab91ab85687d33"',
        "version 3.0 of 12 things",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = by_id(pii.pseudonymize(docs, "k"))
    assert [got[i]["n_replaced"] for i in range(6)] == [2, 3, 1, 1, 0, 0]
    assert [got[i]["text"] for i in (4, 5)] == rows[4:]
    card = re.search(r"\d{16}", got[1]["text"])[0]
    assert card in got[2]["text"] and "4041894974608796 is no card, 31.02.2001" in got[2]["text"]
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(card))]
    assert sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_secrets_go_whole_and_dates_may_start_with_the_month(spark):
    # Invented secrets.
    secrets = ["k3Y" * 70, "eyJhbGci.eyJzdWIi.c2lnbmF0", "S3cret!pw9", "x" * 20_000, 'two words\\"more']
    shapes = ["token={}, then", "token: {}", "password: {}.", "secret={}", '{{"password": "{}", "a": 1}}']
    rows = [shape.format(secret) for shape, secret in zip(shapes, secrets)] + ["on 03/25/2021"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = by_id(pii.pseudonymize(docs, "k"))
    for i, (shape, secret) in enumerate(zip(shapes, secrets)):
        before, after = shape.format("\n").split("\n")
        text = got[i]["text"]
        assert text.startswith(before) and text.endswith(after) and len(text) == len(rows[i])
        assert re.fullmatch("[0-9a-f]+", text[len(before) : len(text) - len(after)])
    month, day = re.fullmatch(r"on (\d\d)/(\d\d)/\d{4}", got[5]["text"]).groups()
    assert got[5]["n_replaced"] == 1 and int(month) <= 12 < int(day)


def test_digit_permutation_is_one_to_one(spark):
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert digits.select(pii.permuted_digits(F.col("d"), "k", "t").alias("p")).distinct().where("length(p) = 3").count() == 1000


def test_quality_is_learnt_and_needs_both_labels(spark):
    rows = [(i, prose(i, 60) if i % 2 else "BUY!! NOW!! " * 30, i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.score_quality(docs.drop("quality"), docs.drop("text"), F.col("doc_id") < 200)
    held = [r for r in got.collect() if r["doc_id"] >= 200]
    assert len(held) == 100 and all((r["score"] > 0.5) == r["doc_id"] % 2 for r in held)


def test_urls_follow_the_longest_rule(spark):
    rows = [
        ("https://A.Example.net/en/1?q", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/es/", "example.net", "/es/", "net/", "block"),
        ("http://badexample.com/de/1", "badexample.com", "/de/1", None, "allow"),
        ("http://x.example.org?fr/", "x.example.org", "", None, "allow"),
        ("https://best-casino.example.org/en", "best-casino.example.org", "/en", None, "block"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, r[0], "x") for i, r in enumerate(rows)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages).collect()}
    assert got == {i: r[1:] for i, r in enumerate(rows)}
    assert url_rules.judge_urls(pages.limit(0)).count() == 0
