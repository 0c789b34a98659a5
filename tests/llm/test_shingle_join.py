"""Similar documents against a plain comparison of all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from marquee.llm import common, shingle_join


def expected(docs, width=4, percent=85):
    sets = {}
    for k, (_, text) in enumerate(docs):
        words = (text or "").lower().translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ")
        words = [w for w in words if w]
        sets[k] = {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()
    group = list(range(len(docs)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for k, (doc_id, _) in enumerate(docs):
        least[root(k)] = min(least.get(root(k), doc_id), doc_id)
    return sorted((doc_id, len(sets[k]), least[root(k)]) for k, (doc_id, _) in enumerate(docs))


def made_up_docs(seed):
    """Random texts, near copies by a few changed words, chains of them, and one passage shared by many."""
    rng = random.Random(seed)
    words = ["w%d" % k for k in range(60)]
    shared = " ".join(rng.choices(words, k=60))
    docs = [None, "", " \t\n", "one", "One ", "one two three", "one  two\nthree", "a b c d", "a b c d e"]
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([7, 12, 40, 90, 200]))
        for _ in range(rng.choice([1, 3, 9])):
            docs.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 2, 3])):
                text[rng.randrange(len(text))] = rng.choice(words)
    docs += [shared + " " + " ".join(rng.choices(words, k=rng.choice([3, 8, 12]))) for _ in range(30)]
    docs.append("Été " * 5000 + "end")
    rng.shuffle(docs)
    return [(k * 3 + 1, text) for k, text in enumerate(docs)]


@pytest.mark.parametrize("block", [1 << 20, 1500])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    docs = made_up_docs(block)
    found = shingle_join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == expected(docs)


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(1)
    for size in (7, 8, 13, 20, 57, 300, 4000):
        for _ in range(30):
            one = np.unique(rng.integers(0, 2**64, size, np.uint64))
            gone = int(rng.integers(0, size * 15 // 185 + 1))
            other = np.unique(np.concatenate((one[gone:], rng.integers(0, 2**64, gone, np.uint64))))
            both = len(np.intersect1d(one, other))
            if 100 * both >= 85 * (len(one) + len(other) - both) and gone:
                assert len(np.intersect1d(shingle_join.part_hashes(one), shingle_join.part_hashes(other)))


def test_odd_rows(spark):
    rows = [(None, "a b c d e", 1), (2, "a b c d e", 1), (2, "a b c d e", 1), (3, None, 2), (None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    found = shingle_join.similar_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 0, 0), (0, 2, 2), (2, 2, 2), (2, 2, 2), (3, 0, 3)]
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_a_link_between_a_query_and_another_set_is_found():
    """The second query is linked to the first, and a set that is no query only to the second."""
    sets = [np.arange(start, start + 100, dtype=np.uint64) for start in (0, 7, 14)]
    a, b, _ = shingle_join.block_links(sets, 85, np.array([True, True, False]))
    assert {frozenset(link) for link in zip(a.tolist(), b.tolist(), strict=True)} == {frozenset((0, 1)), frozenset((1, 2))}


def test_texts_without_a_partner_are_left_out_before_a_join(spark):
    docs = spark.range(20000).selectExpr("struct(id) AS row", "id AS doc_id")
    few = spark.range(0, 20000, 100).selectExpr("struct(id) AS row", "explode(array(1, 2)) AS place")
    found = {r.doc_id for r in common.likely_partners(docs, few, "row").collect()}
    assert found >= set(range(0, 20000, 100))
    assert len(found) < 3000
    assert common.likely_partners(docs, few.limit(0), "row").isEmpty()
