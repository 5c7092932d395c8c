"""Byte-level BPE encoding by dynamic programming over prefixes.

BPE merges the adjacent pair of lowest rank until none is left. Its result has
a property that makes merging unnecessary: the encoding of a prefix never
depends on what follows, so every prefix has exactly one possible last token.
It is the token t whose own encoding is t and which BPE would leave next to
the last token of the prefix before it. Storing that token for every prefix
makes appending exact without touching what is there, and an edit needs new
entries only until they agree with the old ones again.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.common import documents

# How the rank files' vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space beside other white space, where cutting at spaces would differ.
_UNEVEN = regex.compile(r"[\s\x1c-\x1f] (?:[\s\x1c-\x1f]|\Z)")
# Remembered matches and words, and pairs of tokens; texts taken apart at a time.
_MEMO, _TRIED, _AT_ONCE = 300_000, 1_000_000, 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token, space, id)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixCoder:
    """Encodes byte strings with a vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        # Finds all tokens that end at a place, the longest first; with each go
        # the tokens it was tried behind. Latin-1 gives a character per byte.
        self._endings = ahocorasick.Automaton()
        self._tried: list[dict[bytes, bool]] = []
        for token in ranks:
            self._tried.append({})
            self._endings.add_word(token.decode("latin-1"), (token, len(token), self._tried[-1]))
        self._endings.make_automaton()
        self._n_tried = 0
        self._edges: dict[bytes, tuple[list, list] | None] = {b"": ([], [])}

    def merged(self, data: bytes, below: float = float("inf")) -> list[bytes]:
        """BPE by its definition: merge the lowest-ranked pair, leftmost first,
        as long as ranks are under `below`. Used on single tokens only."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edges(self, token: bytes) -> tuple[list, list] | None:
        """What stands at a token's left and right edge while BPE builds it,
        each with the rank of the merge that takes it in; None for a token that
        BPE never builds."""
        if token not in self._edges:
            rank = self.ranks[token]
            halves = self.merged(token, rank) if len(token) > 1 else []
            inner = [self.edges(h) for h in halves]
            if len(halves) > 2 or None in inner:
                self._edges[token] = None
            else:
                left = [(part, min(end, rank)) for part, end in inner[0][0]] if halves else []
                right = [(part, min(end, rank)) for part, end in inner[1][1]] if halves else []
                whole = (token, float("inf"))
                self._edges[token] = ([*left, whole], [*right, whole])
        return self._edges[token]

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether BPE leaves `token` as it is behind the token `before`: no
        merge across the border comes before those that build the two."""
        here, there = self.edges(before), self.edges(token)
        fits = here is not None and there is not None
        if fits:
            never = float("inf")
            for a, a_end in here[1]:
                for b, b_end in there[0]:
                    rank = self.ranks.get(a + b, never)
                    if rank < a_end and rank <= b_end and rank < never:
                        fits = False
        return fits

    def extend(self, data: bytes, last: list[bytes], stop: int | None = None) -> None:
        """Add the last tokens of longer prefixes of `data`, up to length `stop`.

        last: `last[n]` is the last token of the first n bytes; starts as [b""].
        """
        stop = len(data) if stop is None else stop
        first = max(0, len(last) - self.longest)
        end = len(last)
        for at, (token, length, tried) in self._endings.iter(data[first:stop].decode("latin-1")):
            at += first + 1
            if at == end:
                before = last[at - length]
                fits = tried.get(before)
                if fits is None:
                    fits = tried[before] = self._fits(before, token)
                    self._n_tried += 1
                if fits:
                    last.append(token)
                    end += 1
            elif at > end:
                break
        if end <= stop:
            raise ValueError(f"no token for byte {data[end - 1]}")
        if self._n_tried > _TRIED:
            for tried in self._tried:
                tried.clear()
            self._n_tried = 0

    def edited(self, old: bytes, last: list[bytes], at: int, removed: int, added: bytes) -> tuple[bytes, list[bytes]]:
        """Replace `removed` bytes at `at` by `added`; `last` is that of `old`.

        Entries before the edit stay. Behind it, a last token depends on no
        more than the entries one token length back, so once that many in a row
        agree with the old ones, all the rest do.
        """
        new = old[:at] + added + old[at + removed :]
        shift = len(added) - removed
        entries = last[: at + 1]
        self.extend(new, entries, at + len(added))
        agree = 0
        while len(entries) <= len(new) and agree < self.longest:
            self.extend(new, entries, len(entries))
            agree = agree + 1 if entries[-1] == last[len(entries) - 1 - shift] else 0
        return new, entries + last[len(entries) - shift :]

    def tokens(self, last: list[bytes]) -> list[int]:
        """The ids of the whole string, read from its end."""
        found, end = [], len(last) - 1
        while end > 0:
            found.append(self.ranks[last[end]])
            end -= len(last[end])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        last = [b""]
        self.extend(data, last)
        return self.tokens(last)

    def encode_sorted(self, strings: list[bytes]) -> Iterator[list[int]]:
        """Encode strings in sorted order; what one shares with the string
        before it, its table keeps."""
        before, last = b"", [b""]
        for data in strings:
            same = min(len(before), len(data))
            while data[:same] != before[:same]:
                same -= 1
            del last[same + 1 :]
            self.extend(data, last)
            before = data
            yield self.tokens(last)


class TextCoder:
    """Encodes texts; every match of the split pattern is encoded on its own.

    Recurring matches and words are encoded once; how many are remembered
    between calls is bounded.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._coder = PrefixCoder(ranks)
        self._split = regex.compile(SPLIT).findall
        self._pieces: dict[str, bytes] = {}
        self._spaced: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of 32-bit integers.

        A single space always opens a new match, so text is cut there and
        whole words are looked up. Where a space has white space on both sides
        the match is longer, and the text is not cut.
        """
        for memo in (self._pieces, self._spaced):
            if len(memo) > _MEMO:
                memo.clear()
        heads, words = [], []
        for text in texts:
            head, *rest = [text] if _UNEVEN.search(text) else text.split(" ")
            heads.append(self._split(head))
            words.append(rest)
        new_words = {
            w: [" " + w] if w.isascii() and w.isalpha() else self._split(" " + w)
            for w in set().union(*words).difference(self._spaced)
        }
        new = set().union(*heads, *new_words.values()).difference(self._pieces)
        order = sorted(piece.encode() for piece in new)
        for piece, ids in zip(order, self._coder.encode_sorted(order)):
            self._pieces[piece.decode()] = array("i", ids).tobytes()
        piece_ids, word_ids = self._pieces.__getitem__, self._spaced.__getitem__
        for word, pieces in new_words.items():
            self._spaced[word] = b"".join(map(piece_ids, pieces))
        return [b"".join((*map(piece_ids, h), *map(word_ids, w))) for h, w in zip(heads, words)]


def _slices(batch: pa.Array) -> Iterator[list]:
    for start in range(0, len(batch), _AT_ONCE):
        yield batch.slice(start, _AT_ONCE).to_pylist()


def token_ids(text: Column, ranks: dict[bytes, int]) -> Column:
    """Ids of a text as array<int>; none for null."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = TextCoder(ranks)
        for batch in batches:
            packed = [x for texts in _slices(batch) for x in coder.encode(texts)]
            ids = np.frombuffer(b"".join(packed), dtype=np.int32)
            ends = np.cumsum([0, *map(len, packed)]) // ids.itemsize
            yield pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(ids))

    return encode(F.coalesce(text, F.lit("")))


def _joined(rows: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    """The bytes of each row of ids; null for a null row."""
    found = vocabulary.take(rows.flatten())
    if found.null_count:
        raise ValueError("an id is not in the vocabulary")
    # The tokens lie in one buffer already; rows only need its borders.
    starts = np.zeros(len(found) + 1, dtype=np.int64)
    np.cumsum(pc.binary_length(found), out=starts[1:])
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
    data = found.buffers()[2] if len(found) else b""
    whole = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(starts[ends].astype(np.int32)), pa.py_buffer(data)])
    return pc.if_else(rows.is_valid(), whole, None)


def decoded_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for; null for null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = dict(zip(ranks.values(), ranks))
        vocabulary = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], type=pa.binary())
        for batch in batches:
            parts = [_joined(batch.slice(i, _AT_ONCE), vocabulary) for i in range(0, len(batch), _AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], type=pa.binary())

    return decode(ids)


def rank_file(folder: str | None = None) -> str:
    """The byte-level rank file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add token_ids (array<int>) to documents.

    docs: has `text`; other columns are kept. Null and empty texts have no
    ids. Special tokens are never produced: their strings are ordinary text.
    """
    return docs.withColumn("token_ids", token_ids(F.col("text"), ranks))


def encoding_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every document, decode the ids again, and return doc_id, n_tokens
    and the SHA-256 of the ids (decimal, one space between) and of the decoded
    bytes, which is that of the text if nothing was lost."""
    coded = encode_documents(docs.select("doc_id", "text"), ranks).drop("text")
    back = coded.withColumn("bytes", decoded_bytes(F.col("token_ids"), ranks))
    return back.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and a round trip through them, as digests."""
    return encoding_digests(documents(spark, data_dir), read_ranks(rank_file()))
