"""Similarity join, against comparing all pairs of small invented texts."""

import random

import numpy as np
import pytest

from authwatch.llm import similarity_join
from authwatch.llm.similarity_join import Lists, _families, runs, similar_documents

DOCS = "doc_id long, text string, shingles int, root string, family int, part int"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcde", k=3)) for _ in range(count)]


def invented_texts() -> list[str | None]:
    """Two families of edited copies, a passage that many share, odd texts."""
    rng = random.Random(11)
    passage, found = words(rng, 30), []
    for size in (40, 150):
        base = words(rng, size)
        for _ in range(30):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(size)] = "edit" + str(rng.randrange(99))
            found.append(" ".join(copy))
    found += [" ".join(words(rng, 25) + passage) for _ in range(30)]
    found += ["One two three", "one TWO three", "one two", "ONE", "", None, " \t\n", "x " * 20_000, "x " * 30, found[0], found[0].upper()]
    return found


def shingles(text: str | None, width: int) -> frozenset:
    found = (text or "").lower().split()
    return frozenset(tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))) if found else frozenset()


def components(texts: list, width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize(("width", "percent", "part"), [(4, 85, 500_000), (4, 85, 700), (5, 80, 2_500), (2, 60, 1_500)])
def test_groups_equal_comparing_all_pairs(spark, width, percent, part):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, 1, "r", 2, 3) for i, t in enumerate(texts)], DOCS).repartition(4)
    rows = similar_documents(docs, width, percent, part).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == components(texts, width, percent)
    assert len(rows) == len(texts)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(words(random.Random(1), 60))
    rows = [(3, text), (3, text), (None, text), (9, text + " end"), (4, None)]
    docs = spark.createDataFrame([(*r, 1, "r", 2, 3) for r in rows], DOCS)
    found = [(r["doc_id"], r["component_id"]) for r in similar_documents(docs).collect()]
    assert sorted(found, key=str) == sorted([(3, 3), (3, 3), (None, None), (9, 3), (4, 4)], key=str)
    assert similar_documents(docs.limit(0)).collect() == []


def test_lists_find_one_partner_in_each_other_group():
    rng = random.Random(4)
    for _ in range(60):
        base = rng.sample(range(200), 40)
        sets = [np.array(sorted(set(rng.sample(base, rng.randint(20, 40)) + rng.sample(range(200), 3)))) for _ in range(25)]
        groups = np.array([rng.randrange(8) for _ in sets])
        lists = Lists(sets, groups, 70)
        for i, wanted in enumerate(sets):
            near = [j for j, s in enumerate(sets) if 100 * len(np.intersect1d(s, wanted)) >= 70 * len(np.union1d(s, wanted))]
            found = lists.partners(wanted, int(groups[i]))
            assert set(found) <= set(near)
            assert sorted(groups[found]) == sorted({int(groups[j]) for j in near} - {int(groups[i])})


@pytest.mark.parametrize("percent", [60, 80, 85, 97])
def test_similar_sets_have_a_run_in_common(percent):
    rng = np.random.default_rng(percent)
    for size in [3, 7, 8, 14, 20, 27, 40, 300] * 40:
        union = np.sort(rng.choice(2**62, size, replace=False))
        apart = size * (100 - percent) // 100
        # The sets differ at even distances, or at the lowest hashes.
        odd = np.linspace(0, size - 1, apart + 2).astype(int)[1:-1] if rng.random() < 0.7 else np.arange(apart)
        side = rng.random(len(odd)) < rng.random()
        a, b = np.delete(union, odd[side]), np.delete(union, odd[~side])
        if len(a) != len(union) or len(b) != len(union):
            assert len(np.intersect1d(runs(a, percent), runs(b, percent)))


def test_sets_of_shared_passages_are_no_family(spark):
    """Invented sets that share a passage with every other one, and a near copy."""
    rng = np.random.default_rng(5)
    passages = rng.integers(-(2**62), 2**62, size=(41, 41, 40))
    sets = [np.unique([passages[min(i, j), max(i, j)] for j in range(41) if j != i]) for i in range(41)]
    sets.append(sets[0][5:])
    table = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(sets)], "doc_id long, shingles array<long>")
    family = {r["doc_id"]: r["family"] for r in _families(table, 85).collect()}
    assert family[41] == family[0]
    assert max(list(family.values()).count(f) for f in family.values()) < 10


def test_near_copies_need_few_links(spark, monkeypatch):
    """Invented near copies: 300 sets that each lack other elements of one large set."""
    rng = np.random.default_rng(8)
    whole = np.sort(rng.choice(2**62, 330, replace=False))
    sets = [np.delete(whole, rng.choice(330, 25, replace=False)) for _ in range(300)]
    table = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(sets)], "doc_id long, shingles array<long>")
    counts, connected = [], similarity_join.connected
    monkeypatch.setattr(similarity_join, "connected", lambda links: counts.append(links.count()) or connected(links))
    assert {r["doc_id"]: r["family"] for r in _families(table, 85).collect()} == dict.fromkeys(range(300), 0)
    assert counts[0] < 2 * len(sets)
