"""Removing long passages that occur earlier in the corpus.

Every byte string of the minimum length that occurs twice is found, wherever it
starts, and all but its first occurrence is removed.

Exact matching of all suffixes of a corpus would move many times its size. So
each string of the minimum length is first filed under its anchor, the short
gram in it with the lowest hash. Equal strings have equal anchors, and
neighbouring strings mostly share one, so a text is a row of overlapping
stretches with one anchor each. Stretches that are equal as a whole need no
further look: all but the first are repeats. What is left are different
stretches around the same gram, a small part of the corpus. Those go to blocks
of bounded size, where a Burrows-Wheeler transform is searched breadth-first:
extending every common prefix by the byte before it yields the lengths of all
common prefixes in increasing order, up to the minimum length. Suffixes that are
still together then share a string of that length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.llm.common import bind, documents, stored

GRAM = 24
# Bytes that UTF-8 never has: between stretches, and after the last one.
BETWEEN, END = 0xFF, 0xFE
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _B
    return x ^ (x >> np.uint64(29))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` values in a row, from running minima
    forwards and backwards in blocks of that width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forwards = np.minimum.accumulate(blocks, axis=1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backwards[:count], forwards[width - 1 : width - 1 + count])


def stretches(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Cut texts into stretches whose strings of `length` bytes share an anchor.

    Returns text (its number), start, size, anchor and content (hashes of the
    gram and of the whole stretch). Texts shorter than `length` have none.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    first = np.cumsum(sizes) - sizes
    inner = np.maximum(0, sizes - length + 1)
    owner = np.repeat(np.arange(len(texts)), inner)
    starts = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + first[owner]
    if not len(starts):
        none = np.empty(0, dtype=np.int64)
        return {"text": none, "start": none, "size": none, "anchor": none, "content": none}
    # Hashes of 2, 4, ... 64 bytes from each place; GRAM is 16 + 8.
    hashes = {1: np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint64) + np.uint64(1)}
    for half in (1, 2, 4, 8, 16, 32):
        part = hashes[half]
        hashes[2 * half] = part[:-half] * (_A + np.uint64(2 * half)) + (part[half:] ^ (part[half:] >> np.uint64(31)))
    grams = _mixed(hashes[16][: -(GRAM - 16)] * _C + hashes[8][16:])
    # The lower bits name the place, so that of equal grams the first counts.
    place = np.uint64(2**28 - 1)
    ranked = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_lowest(ranked, length - GRAM + 1)[starts] & place).astype(np.int64)
    begin = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    count = np.diff(np.concatenate((begin, [len(anchors)])))
    start, size = starts[begin], count + length - 1
    # Runs of 64 bytes that together cover the stretch.
    covers = np.full(len(start), 1, dtype=np.uint64) * size.astype(np.uint64)
    for offset in range(0, 2 * length, 56):
        covers = _mixed(covers * _A + hashes[64][start + np.minimum(offset, size - 64)])
    text = owner[begin]
    return {
        "text": text,
        "start": start - first[text],
        "size": size,
        "anchor": grams[anchors[begin]].view(np.int64),
        "content": covers.view(np.int64),
    }


def common_prefix_groups(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of `data` in sorted order, and where groups of them begin that
    share their first `length` bytes.

    data: ends with a byte that occurs only there.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8))).astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + n]
    known = 8
    while True:
        order = np.argsort(key)
        fresh = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        if known >= length or fresh[-1] == n - 1:
            break
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = fresh + 1
        behind = np.zeros(n, dtype=np.uint64)
        behind[:-known] = rank[known:]
        key = (rank << np.uint64(32)) | behind
        known *= 2

    before = data[order - 1]  # the Burrows-Wheeler transform
    back = np.empty(n, dtype=np.int32)  # from a suffix to the one a byte longer
    back[np.argsort(before, kind="stable")] = np.arange(n)
    heads = data[order]
    ended = np.zeros(n + 1, dtype=bool)  # ended[i]: suffix i shares less than `length` bytes with i - 1
    ended[[0, n]] = True
    members, group = np.arange(n, dtype=np.int32), np.zeros(n, dtype=np.int32)
    number = np.empty(n, dtype=np.int32)
    present = np.zeros(n, dtype=bool)
    for _ in range(length):
        # Suffixes with one prefix, each a byte longer, form one run per byte.
        longer = back[members]
        number[longer] = group
        if len(longer) > n // 30:  # marking and reading off beats sorting
            present[longer] = True
            longer = np.flatnonzero(present).astype(np.int32)
            present[longer] = False
        else:
            longer.sort()
        group = number[longer]
        last = np.ones(len(longer), dtype=bool)
        last[:-1] = (group[1:] != group[:-1]) | (heads[longer[1:]] != heads[longer[:-1]])
        ends = np.flatnonzero(last)
        new = ~ended[longer[ends] + 1]
        ended[longer[ends] + 1] = True
        runs = np.diff(np.concatenate(([-1], ends)))
        members = longer[np.repeat(new, runs)]
        group = np.repeat(np.arange(new.sum(), dtype=np.int32), runs[new])
        if not len(members):
            break
    return order, np.flatnonzero(ended[:n])


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, the starts of strings of `length` bytes that an earlier
    start, in this or an earlier piece, has as well."""
    data = np.frombuffer(bytes([BETWEEN]).join(pieces) + bytes([END]), dtype=np.uint8)
    order, begins = common_prefix_groups(data, length)
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    again = np.ones(len(data), dtype=bool)
    again[np.minimum.reduceat(order, begins)] = False
    # Strings that would run over the end of a piece are none.
    return [np.flatnonzero(again[a : a + max(0, s - length + 1)]) for a, s in zip(first, sizes)]


def _filed(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of all documents. Of equal ones in a batch only the first
    is filed under its anchor; the others are known to be repeats, which keeps
    a passage that many documents share from piling up in one place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            ids, texts = whole["doc_id"].to_numpy(zero_copy_only=False), whole["text"].to_pylist()
            begin = 0
            while begin < len(texts):
                end, held = begin, 0
                while end < len(texts) and (held == 0 or held < 2_000_000):
                    held += len(texts[end])
                    end += 1
                found = stretches(texts[begin:end], length)
                doc = ids[begin:end][found["text"]]
                order = np.lexsort((found["start"], doc, found["content"], found["anchor"]))
                anchor, content = found["anchor"][order], found["content"][order]
                again = np.zeros(len(order), dtype=bool)
                again[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
                columns = [anchor, content, doc[order], found["start"][order], found["size"][order], again]
                # Known repeats need no partners and may go anywhere.
                columns[0] = np.where(again, columns[2] * 7919 + columns[3], anchor)
                yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "content", "doc_id", "start", "size", "again"])
                begin = end

    schema = "anchor long, content long, doc_id long, start long, size long, again boolean"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, schema)


def _searched(pieces: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """doc_id, start, size of repeats between different stretches.

    pieces: anchor, doc_id, start, piece. Blocks hold whole anchors.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeats(rows: list[tuple]) -> pa.RecordBatch:
            rows.sort(key=lambda r: r[1:3])
            out = []
            for (_, doc, start, _), at in zip(rows, repeated_starts([r[3] for r in rows], length)):
                for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else ():
                    out.append((doc, start + int(run[0]), len(run) + length - 1))
            columns = zip(*out) if out else ((), (), ())
            return pa.record_batch([pa.array(c, type=pa.int64()) for c in columns], names=["doc_id", "start", "size"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "start", "piece"))):
                if size >= block_bytes and row[0] != held[-1][0]:
                    yield repeats(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield repeats(held)

    sorted_ = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_.mapInArrow(search, "doc_id long, start long, size long")


def find_repeats(docs: DataFrame, length: int = 100, block_bytes: int = 300_000) -> DataFrame:
    """Byte ranges of `text` covered by strings that occur earlier.

    docs: `doc_id` (unique integer), `text`. length: bytes of the shortest
        repeat, 88 to 160. A string occurs earlier if it does in a document
        with a smaller doc_id, or further ahead in the same one.
    Returns doc_id, start, size; ranges may overlap.
    """
    if not 88 <= length <= 160:
        raise ValueError("length must be between 88 and 160")
    same_anchor = Window.partitionBy("anchor")
    equal = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    judged = (
        _filed(docs, length)
        .withColumn("mixed", F.min("content").over(same_anchor) != F.max("content").over(same_anchor))
        .withColumn("again", F.col("again") | (F.row_number().over(equal) > 1))
        .where("again or mixed")
        .select("anchor", "doc_id", "start", "size", "again")
    )
    marked = stored(judged, "stretches")
    unsure = marked.where("not again").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("at"))
    cut = lambda text: F.transform(
        "at", lambda x: F.struct(x["anchor"], x["start"], F.substring(text, x["start"].cast("int") + 1, x["size"].cast("int")).alias("piece"))
    )
    pieces = docs.join(unsure, "doc_id").select("doc_id", F.explode(bind(F.col("text").cast("binary"), cut)).alias("x"))
    return marked.where("again").select("doc_id", "start", "size").union(
        _searched(pieces.select("x.anchor", "doc_id", "x.start", "x.piece"), length, block_bytes)
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut repeated passages out of every document.

    docs: `doc_id` (unique integer), `text`; other columns are ignored.
    Returns doc_id, n_bytes, spans (the removed byte ranges, merged, as structs
    of start and end) and kept (binary: what is left may end inside a
    character). Null texts count as empty. Texts shorter than `length` bytes
    stay whole. Rows without a doc_id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = find_repeats(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
                merged, rest, at = [], [], 0
                for start, end in sorted((r["start"], r["start"] + r["size"]) for r in ranges or ()):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], end)
                    else:
                        merged.append({"start": start, "end": end})
                for span in merged:
                    rest.append(text[at : span["start"]])
                    at = span["end"]
                spans.append(merged)
                kept.append(b"".join((*rest, text[at:])))
            sizes = pa.array([len(t) for t in batch["text"].to_pylist()], type=pa.int64())
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch(
                [batch["doc_id"], sizes, pa.array(spans, type=span_type), pa.array(kept, type=pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    joined = texts.join(ranges, "doc_id", "left").select("doc_id", F.col("text").cast("binary").alias("text"), "ranges")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document as a repeat of 100 bytes or more."""
    done = remove_repeats(documents(spark, data_dir))
    return done.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
