"""The mix follows its schedule: shares of sources in any stretch, and what is taken, against plain Python; on made-up documents."""

from collections import Counter

import pytest

from marquee.llm import mixing, queries
from marquee.session import new_run_dir

SIZES = {"a": 600, "b": 300, "c": 900, None: 200}
WORDS = 20


@pytest.fixture(scope="module")
def folder(spark):
    made, path = [], new_run_dir(spark, "mix-documents")
    for source, count in SIZES.items():
        made += [(len(made) + k, "word " * WORDS, source, "own") for k in range(count)]
    made += [(len(made), None, "a", "own"), (len(made) + 1, " \n", "b", "own")]
    spark.createDataFrame(made, "doc_id long, text string, source string, slot string").repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def targets():
    """Targets in words by trying again: sources over their limit stay at it, the others share what is left."""
    weights = dict(zip(("a", "b", "c", None), (3, 1, 2, 3), strict=True))
    sizes = {s: n * WORDS for s, n in SIZES.items()}
    full = {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(full.values())
        open_weights = sum(w for s, w in weights.items() if s not in full)
        shares = {s: left * w / open_weights for s, w in weights.items() if s not in full}
        over = {s: 2 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]}
        if not over:
            return full | shares
        full |= over


def test_words_taken_per_source(spark, folder):
    rows = queries.mix_by_source(spark, folder).collect()
    source_of = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == len(source_of)
    taken, want = Counter(), targets()
    for r in rows:
        taken[source_of[r.doc_id]] += r.taken
        assert r.taken <= 2 * r.size and (r.first_slot is None) == (r.taken == 0)
        assert r.target == pytest.approx(want[source_of[r.doc_id]])
    assert dict(taken) == {s: round(t) for s, t in want.items()}
    again = queries.mix_by_source(spark, folder).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_every_stretch_has_the_shares_of_the_whole(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mixing.mixed_documents(docs, block_words=WORDS)
    assert mixed.columns == docs.columns
    order, want = [r.source for r in mixed.collect()], targets()
    assert Counter(order) == {s: round(t / WORDS) for s, t in want.items()}
    for start in range(0, len(order) - 200, 50):
        stretch = Counter(order[start : start + 200])
        for source, words in want.items():
            assert abs(stretch[source] - 200 * words / sum(want.values())) <= 8
