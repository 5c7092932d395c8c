"""Aligning the tokens of two tokenizers.

Two tokenizers cut a text at different bytes. Where both have a token end, the
text falls into groups: the tokens of one between two such ends spell the same
bytes as those of the other. That is what carrying token-level labels, losses or
embeddings over to another vocabulary needs.

Shared ends are found by divide and conquer: of each stretch of tokens, the
middle one's end is looked up by bisection among the other's ends, then those
beside it, until one is shared; it parts the stretch in two. A stretch without
any is one group. All stretches of one depth are halved together as arrays.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.common import documents, stored

# How byte-level BPE files split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text that is tokenized at a time; a longer document is one such piece.
_PIECE_BYTES = 1 << 18


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level BPE files: printable
    Latin-1 characters for themselves, the others by letters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """Byte-level BPE from a tokenizers file (.json); special tokens are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = _byte_letters()
        special = {x for x in model["vocab"] if not set(x) <= set(letters)}
        ids = {bytes(map(letters.__getitem__, x)): i for x, i in model["vocab"].items() if x not in special}
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        merged = [model["vocab"]["".join(x)] for x in pairs]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        merges = {i for i in merged}
        ranks = {token: i for token, i in ids.items() if len(token) == 1 or i in merges}
        self.pieces = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in ids.items():
            self.pieces[i] = token
        self._coder = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._coder.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]


class Pieces:
    """A sentencepiece model (.model) that puts a space before each text itself."""

    def __init__(self, path: str):
        self._coder = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._coder.get_piece_size())
        names = self._coder.id_to_piece(list(ids))
        self.pieces = [bytes([int(x[3:5], 16)]) if self._coder.is_byte(i) else x.replace("▁", " ").encode() for i, x in zip(ids, names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._coder.encode(texts, num_threads=1)


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which tokens of a end where one of b does.

    a_ends, b_ends: ascending byte offsets. firsts, lasts: the first and last
        token of a in each text; the last one's end is shared.
    """
    shared = np.zeros(len(a_ends), dtype=bool)
    shared[lasts] = True
    low, high = firsts, lasts
    while len(low):
        inside = low < high
        low, high = low[inside], high[inside]
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        open_ = np.arange(len(low))
        away = 0
        while len(open_):
            for token in (middle[open_] + away, middle[open_] - away)[: 1 + (away > 0)]:
                within = (token >= low[open_]) & (token < high[open_]) & (cut[open_] < 0)
                at, token = open_[within], token[within]
                end = a_ends[token]
                hit = b_ends[np.searchsorted(b_ends, end)] == end
                cut[at[hit]] = token[hit]
            away += 1
            left, right = middle[open_] - away >= low[open_], middle[open_] + away < high[open_]
            open_ = open_[(cut[open_] < 0) & (left | right)]
        parted = cut >= 0
        low, high, cut = low[parted], high[parted], cut[parted]
        shared[cut] = True
        low, high = np.column_stack([low, cut + 1]).ravel(), np.column_stack([cut, high]).ravel()
    return shared


@dataclass
class Aligned:
    """The tokens of some texts, one after another, and which of them end groups."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray
    # Tokens of each text; none where a vocabulary can't spell it.
    a_counts: np.ndarray
    b_counts: np.ndarray

    def per_text(self, flags: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[np.append(0, np.cumsum(counts))])


class Aligner:
    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteLevel(a_path), Pieces(b_path)
        self._a_sizes = np.array([len(x) for x in self.a.pieces])
        self._b_sizes = np.array([len(x) for x in self.b.pieces])

    def align(self, texts: list[str]) -> Aligned:
        """Tokens and groups of texts; an empty text has none."""
        a_all, b_all = self.a.encode(texts), self.b.encode(texts)
        for i, text in enumerate(texts):
            spelled = b" " + text.encode()
            spells = all(
                b"".join(map(coder.pieces.__getitem__, ids)) == spelled
                for coder, ids in ((self.b, b_all[i]), (self.a, a_all[i].tolist()))
            )
            if not text or not spells:
                a_all[i], b_all[i] = a_all[i][:0], []
        a_counts, b_counts = np.array([len(x) for x in a_all], int), np.array([len(x) for x in b_all], int)
        a_ids = np.concatenate([*a_all, np.empty(0, np.uint32)]).astype(np.int64)
        b_ids = np.fromiter(chain.from_iterable(b_all), np.int64, b_counts.sum())
        a_ends, b_ends = np.cumsum(self._a_sizes[a_ids]), np.cumsum(self._b_sizes[b_ids])
        lasts = np.cumsum(a_counts)[a_counts > 0] - 1
        firsts = lasts + 1 - a_counts[a_counts > 0]
        a_last = shared_ends(a_ends, b_ends, firsts, lasts)
        b_last = np.zeros(len(b_ids), dtype=bool)
        b_last[np.searchsorted(b_ends, a_ends[a_last])] = True
        return Aligned(a_ids, b_ids, a_last, b_last, a_counts, b_counts)


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def _aligned_pieces(batch: pa.RecordBatch, a_path: str, b_path: str) -> Iterator[tuple[pa.Array, Aligned]]:
    """The rows of a batch, some bytes at a time, with their alignment."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        rows = max(1, int(np.searchsorted(sizes, before + _PIECE_BYTES, side="right")) - start)
        piece = batch.slice(start, rows)
        yield piece["doc_id"], _aligner(a_path, b_path).align([t or "" for t in piece["text"].to_pylist()])
        start += rows


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))


def token_groups(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The tokens of every text by both tokenizers, and how they group.

    docs: doc_id (integer), text; other columns are ignored. a_path: byte-level
        BPE (.json), which gets a space before each text. b_path: sentencepiece
        (.model), which adds it.
    Returns doc_id, a_ids, b_ids, and a_sizes and b_sizes, the tokens of each
    group. The lists are empty for texts that are null or empty, or that a
    vocabulary can't spell byte for byte. One row per row of docs.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, found in _aligned_pieces(batch, a_path, b_path):
                groups = found.per_text(found.a_last, found.a_counts)
                a_sizes = np.diff(np.append(-1, np.flatnonzero(found.a_last)))
                b_sizes = np.diff(np.append(-1, np.flatnonzero(found.b_last)))
                lists = [_lists(found.a_ids, found.a_counts), _lists(found.b_ids, found.b_counts), _lists(a_sizes, groups), _lists(b_sizes, groups)]
                yield pa.record_batch([ids, *lists], ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    schema = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def _group_digests(found: Aligned, a_names: list[bytes], b_names: list[bytes]) -> list[str]:
    """SHA-256 of each text's groups as `a1,a2|b1;a3|b2,b3`; '' without tokens.

    a_names, b_names: an id's number with a comma and, as many places behind,
        with the mark that ends its side of a group.
    """
    a_total, b_total = len(found.a_ids), len(found.b_ids)
    a_ends, b_ends = np.flatnonzero(found.a_last) + 1, np.flatnonzero(found.b_last) + 1
    a_group = np.cumsum(found.a_last) - found.a_last
    b_group = np.cumsum(found.b_last) - found.b_last
    names = np.empty(a_total + b_total, np.int64)
    names[np.arange(a_total) + np.append(0, b_ends)[a_group]] = found.a_ids + found.a_last * (len(a_names) // 2)
    names[np.arange(b_total) + a_ends[b_group]] = found.b_ids + found.b_last * (len(b_names) // 2) + len(a_names)
    spelled = (a_names + b_names).__getitem__
    digests, start = [], 0
    for count in (found.a_counts + found.b_counts).tolist():
        text = b"".join(map(spelled, names[start : start + count].tolist()))
        digests.append(hashlib.sha256(text[:-1]).hexdigest() if count else "")
        start += count
    return digests


def _numbers(count: int, end: str) -> list[bytes]:
    return [f"{i}{mark}".encode() for mark in (",", end) for i in range(count)]


def alignment_report(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How each text's tokens align, and how usual its links are in all of docs.

    A link is a token of each tokenizer that end together. Returns one row per
    row of docs: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair of
    ids is the most frequent one of its second id, ties included), count_sum
    (the frequencies of its links' pairs, summed) and groups_sha256.

    Of two tokens that end together, one ends with the other. So an id has no
    more partners than the bytes of its own token and of those that hold it:
    the table of pairs is bounded by the vocabularies, however many documents
    there are, and fits into each task.
    """
    spark = docs.sparkSession
    b_total = sentencepiece.SentencePieceProcessor(model_file=b_path).get_piece_size()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = _aligner(a_path, b_path)
        a_names, b_names = _numbers(len(coders.a.pieces), "|"), _numbers(len(coders.b.pieces), ";")
        for batch in batches:
            for ids, found in _aligned_pieces(batch, a_path, b_path):
                groups = found.per_text(found.a_last, found.a_counts)
                pairs = found.a_ids[found.a_last] * b_total + found.b_ids[found.b_last]
                links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(groups)), pa.int32()), pa.array(pairs))
                columns = [ids, pa.array(found.a_counts), pa.array(found.b_counts), links, pa.array(_group_digests(found, a_names, b_names))]
                yield pa.record_batch(columns, ["doc_id", "n_a", "n_b", "links", "groups_sha256"])

    schema = "doc_id long, n_a long, n_b long, links array<long>, groups_sha256 string"
    aligned = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema), "aligned")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, counts = np.unique(batch["links"].flatten().to_numpy(zero_copy_only=False), return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    counted = aligned.select("links").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = counted["pair"].to_numpy()
    in_order = np.argsort(pairs)
    pairs, counts = pairs[in_order], counted["n"].to_numpy()[in_order]
    highest = np.zeros(b_total, np.int64)
    np.maximum.at(highest, pairs % b_total, counts)
    table = spark.sparkContext.broadcast((pairs, counts, counts == highest[pairs % b_total]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often, best = table.value
        for batch in batches:
            place = np.searchsorted(known, batch["links"].flatten().to_numpy(zero_copy_only=False))
            sizes = np.diff(batch["links"].offsets.to_numpy())
            ends = np.append(0, np.cumsum(sizes))
            sums = [pa.array(np.diff(np.append(0, np.cumsum(x[place]))[ends])) for x in (best, often)]
            columns = [batch["doc_id"], batch["n_a"], batch["n_b"], pa.array(sizes, pa.int64()), pa.array(sizes, pa.int64()), *sums, batch["groups_sha256"]]
            yield pa.record_batch(columns, names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.mapInArrow(weigh, ", ".join(f"{x} {'string' if x == names[-1] else 'long'}" for x in names))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary on all documents.

    tokenizers: folder of the two files; by default the one TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment_report(documents(spark, data_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
