"""Token alignment, against a plain walk over the ends of both tokenizers' tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from authwatch.llm.token_alignment import ByteLevel, alignment_report, shared_ends, token_groups

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(A), reason="needs the tokenizer files")

DOCS = "doc_id long, text string, a_ids int, links string, n int"
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "   spaces   at\t\tthe \n\n ends   ",
    "unspellable ▁ mark", "<|endoftext|> and <s>", "Größe, façade, 中文字, 🙂🙂", "a" * 5_000, " " * 3_000 + "x",
    "antidisestablishmentarianism " * 3_000, "0123456789" * 30, "\x00\x1f\x7f", "I'll we've don't",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 1, "x", 2)], DOCS).repartition(3)


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of ids, from each token's bytes as the libraries name them."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    if not text:
        return []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    names = ByteLevel(A).pieces
    a_bytes = [names[i] for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(a_bytes) != b"".join(b_bytes):
        return []
    groups, left, right, ahead = [], [], [], 0
    while a_ids or b_ids or left:
        if left and not ahead:
            groups.append((left, right))
            left, right = [], []
        elif ahead < 0 or not left:
            left.append(a_ids.pop(0))
            ahead += len(a_bytes.pop(0))
            if not right:
                right.append(b_ids.pop(0))
                ahead -= len(b_bytes.pop(0))
        else:
            right.append(b_ids.pop(0))
            ahead -= len(b_bytes.pop(0))
    return groups


@pytest.fixture(scope="module")
def expected():
    return {i: plain_groups(t) for i, t in enumerate(TEXTS)}


def test_groups_equal_a_plain_walk(docs, expected):
    rows = token_groups(docs, A, B).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        a, b, groups = list(row["a_ids"]), list(row["b_ids"]), []
        for m, n in zip(row["a_sizes"], row["b_sizes"]):
            groups.append((a[:m], b[:n]))
            a, b = a[m:], b[n:]
        assert groups == expected[row["doc_id"]] and not a and not b


def test_report_counts_links_in_all_documents(docs, expected):
    copies = [*expected.values(), expected[0]]
    often = Counter((a[-1], b[-1]) for groups in copies for a, b in groups)
    highest = defaultdict(int)
    for (_, b), n in often.items():
        highest[b] = max(highest[b], n)
    rows = alignment_report(docs, A, B).collect()
    assert len(rows) == len(copies)
    for row in rows:
        groups = expected[row["doc_id"]]
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(often[x] == highest[x[1]] for x in links), sum(often[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


def test_no_documents_no_rows(spark):
    assert alignment_report(spark.createDataFrame([], DOCS), A, B).collect() == []


def test_shared_ends_of_drawn_stretches():
    rng = random.Random(3)
    for _ in range(200):
        a, b, firsts, lasts, start = [], [], [], [], 0
        for _ in range(rng.randint(1, 4)):
            size = rng.randint(1, 60)
            firsts.append(len(a))
            for ends in (a, b):
                ends += sorted(start + x for x in {size, *rng.sample(range(1, size + 1), rng.randint(0, size))})
            lasts.append(len(a) - 1)
            start += size
        found = shared_ends(np.array(a), np.array(b), np.array(firsts), np.array(lasts))
        assert found.tolist() == [x in set(b) for x in a]
