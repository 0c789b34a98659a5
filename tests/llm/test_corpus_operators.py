"""Small made-up documents and pages, odd ones included, against brute force and exact round trips."""

import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import byte_pairs, exact_dedup, mixing, near_copies, quality_model, quality_rules, secret_scan, token_records, url_filter, warc
from marquee.session import new_run_dir

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
PROSE = " ".join(f"word{k % 97} of the{k % 31}" for k in range(200))
#: The hexadecimal number stands for a leaked token; it is made up.
TEXTS = [None, "", " \n\t", "Hello, world's end", "Hello,world's end ", PROSE, PROSE, PROSE + " more", "x" * 9000 + " é\x1c\x85 \t ,", f'token = "{"0f1e2d3c" * 5}"']
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `row` string, counts string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k == 3 else "en", None if k % 4 == 0 else f"s{k % 2}", 0, "own", "own") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


def test_each_distinct_piece_is_encoded_once():
    pieces, bounds = token_records.cut_texts([b"To be, or not to be, or", b"", "été\u2003 or\u00a0 be".encode()])
    assert pieces.to_pylist() == [b"To", b" be", b",", b" or", b" not", b" to", b" be", b",", b" or", "été\u2003 or\u00a0 be".encode()]
    assert len(pieces.dictionary) == 7 and bounds.tolist() == [0, 9, 9, 10]


def test_pieces_have_the_ids_of_whole_texts():
    """Random mixtures of letters, marks and every kind of white space, made up for this test."""
    encoder, rng = token_records.PieceEncoder((TOKENIZERS / "byte_bpe_50k.json").read_text()), random.Random(1)
    parts = [*token_records.SPACES, *"abcZ019é×÷ɏɐ'’—,.;:!?|*#$%&\"()-_\x00\x1c\x1f一〇　ªЖ😀䀀", *[" "] * 12, "'s", "<|endoftext|>", " of"]
    texts = ["".join(rng.choices(parts, k=k % 30)) for k in range(20_000)]
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert encoder.encode([text.encode() for text in texts]) == [np.array(found.ids, "<u2").tobytes() for found in whole]


def test_token_records_round_trip(spark, docs):
    from tokenizers import Tokenizer

    folder, text = new_run_dir(spark, "test"), (TOKENIZERS / "byte_bpe_50k.json").read_text()
    token_records.write_token_records(docs, folder, text, 2)
    found = token_records.token_positions(token_records.read_token_records(spark, folder), spark.read.parquet(f"{folder}/index")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(text), 0
    for row, k in zip(found, sorted([*range(len(TEXTS)), 5]), strict=True):
        ids = [*tokenizer.encode(TEXTS[k] or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (k, start, ids)
        start += len(ids)


def test_a_damaged_record_is_noticed():
    import io

    data = bytearray(token_records.frame(b"payload"))
    data[14] ^= 1
    with pytest.raises(token_records.BadRecord):
        token_records.read_frame(io.BytesIO(bytes(data)))


def test_tree_encoding_equals_direct_encoding():
    ranks = byte_pairs.read_ranks((TOKENIZERS / "byte_bpe_multi_50k.tiktoken").read_bytes())
    codec = byte_pairs.TreeCodec(ranks, leaf_chars=5, leaf_tokens=3)
    for text in filter(None, [*TEXTS, "a  b\n\n c 'll don't x   ", "\x1c \x1d!? \n" * 9]):
        ids = codec.encode(text)
        assert ids == codec.words.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_exact_copies_and_a_second_batch(spark, docs):
    path = new_run_dir(spark, "test-index")
    kept = exact_dedup.drop_copies(docs, path)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 7, 8, 9]
    assert exact_dedup.drop_copies(docs, path, "first").count() == 6
    assert exact_dedup.drop_copies(docs, path, "second").count() == 0


def test_near_copies_by_brute_force(docs):
    rows = near_copies.group_near_copies(docs).collect()
    prints = {r.doc_id: r.fp for r in rows}
    label = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            label[a] = min(label[b] for b in prints if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == label
    assert near_copies.drop_near_copies(docs).count() == len(set(label.values()))


def test_crowded_groups_keep_every_link(spark):
    prints = np.unique(np.array([0b1111 << k for k in range(58)] + [3 << k for k in range(60)] + [(1 << 40) - 1], np.int64))
    links = near_copies.fingerprint_links(spark.createDataFrame([(int(p),) for p in prints], "fp long"), tile=8).collect()
    assert len({r.a for r in links} | {r.b for r in links}) == len(prints) - 1


def test_mix_meets_targets(docs):
    _, taken = mixing.mix_sources(docs, block_words=16)
    rows = taken.collect()
    assert len(rows) == len(TEXTS) + 1
    for target in {r.target for r in rows}:
        sources = {r.source_size for r in rows if r.target == target}
        assert abs(sum(r.taken for r in rows if r.target == target) - target * len(sources)) <= 1
    assert all(r.taken <= 2 * r.size for r in rows)


def test_counts_of_repeated_words_and_lines():
    words = [b"w%d" % k for k in range(10)]
    assert quality_rules.repeated_words([*words, b"x", *words]) == 20
    assert quality_rules.text_counts("a b\n\na b\n#é".encode())[:4] == (5, 6, 1, 1)


def test_symbols_are_outliers(spark):
    texts = [" ".join(f"word{(k * j) % 89}" for j in range(60)) for k in range(1, 80)] + [" ".join(f"w{j}###" for j in range(60)), None]
    docs = spark.createDataFrame([(k, t, "en", "s", "own") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, home string")
    kept = quality_rules.drop_rejected(docs)
    assert kept.columns == docs.columns
    assert not {79, 80} & {r.doc_id for r in kept.collect()}
    assert {r.doc_id for r in quality_rules.judge_documents(docs).where("not base_failed and not kept").collect()} == {79}


def test_copies_of_junk_stay_outliers(spark):
    """The texts are made up: prose of varied length, and one page full of symbols that a third of the rows repeat."""
    draw = random.Random(0).randrange
    prose = [" ".join(f"{'word' * draw(1, 4)}{'A' * (draw(7) == 0)}{j}" for j in range(40 + k)) for k in range(240)]
    junk = " ".join(f"w{j}###" for j in range(60))
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(prose + [junk] * 120)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.drop_rejected(docs).collect()} == set(range(240))


def counted(spark, documents, source, **own):
    """Made-up counts of documents that differ little, apart from those given."""
    usual = {"n_words": 200, "word_chars": F.col("id") % 100 + 900, "n_capitals": F.col("id") % 7 + 20}
    counts = F.struct(*((F.lit(0) + (usual | own).get(c, 0)).cast("long").alias(c) for c in quality_rules.COUNTS))
    return spark.range(documents).select(F.lit("en").alias("lang"), F.lit(source).alias("source"), counts.alias("counts"))


def test_sources_with_few_usable_documents_are_judged(spark):
    parts = counted(spark, 1000, "large"), counted(spark, 960, "short", n_words=3), counted(spark, 39, "short"), counted(spark, 1, "short", n_symbols=300)
    judged = quality_rules.judged(parts[0].union(parts[1]).union(parts[2]).union(parts[3])).where("not base_failed")
    assert {(r.source, r.kept): r["count"] for r in judged.groupBy("source", "kept").count().collect()} == {("large", True): 1000, ("short", True): 39, ("short", False): 1}


def test_a_source_keeps_its_estimate_in_a_large_table(spark):
    others = counted(spark, 1000, "large").union(counted(spark, 4_000_000, "short", n_words=3))
    judged = quality_rules.judged(others.union(counted(spark, 300, "figures", n_digits=500)))
    assert judged.where("source = 'figures' and kept").count() == 300


def test_labellers_are_weighed():
    votes = np.array([[1, 1, 1], [-1, -1, 0], [1, 1, -1]])
    good, right = quality_model.posteriors(votes, np.array([80, 15, 5]))
    assert good[0] > 0.9 > 0.1 > good[1] and right[0] > 0.9


def test_secrets_have_exact_places(docs):
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert spans[9] == [("assign", 0, 49), ("hex", 9, 49)]
    assert not any(spans[k] for k in range(9))


def test_short_random_keys_are_found(spark):
    """The key is made up; the other tokens are names and dates joined by hyphens, of much the same length."""
    texts = ["key q7RzK2mXv9TbL4wP here", "in Saint-Petersburg there", "the well-known-town2 road", "on 2021-05-24-report day"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert spans == {0: [("random", 4, 20)], 1: [], 2: [], 3: []}


def test_urls_follow_the_longest_rule(spark):
    urls = [None, "no url", "HTTP://A.COM/en/x?y", "http://b.net/es/", "http://xnet/es/", "https://casino-bets.org/slots/free-bet"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, [("com/", "allow"), ("a.com/en/", "block"), ("net/es/", "block")]).collect()}
    assert [(rows[k].host, rows[k].rule, rows[k].verdict) for k in range(4)] == [
        ("", None, "allow"), ("", None, "allow"), ("a.com", "a.com/en/", "block"), ("b.net", "net/es/", "block"),
    ]
    assert (rows[4].host, rows[4].rule) == ("xnet", None)
    assert rows[5].verdict == "block"


def test_archive_round_trip(spark):
    page = "<p>" + "é" * 100
    rows = [(7, "http://a.org/1", page), (3, "http://b.org/%0A\n2", page), (5, None, None), (6, None, "short"), (8, None, "short"), (7, "http://a.org/1", page)]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), new_run_dir(spark, "test-warc")
    warc.write_archive(pages, folder, "2020-01-01T00:00:00Z")
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    found = sorted((r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_captures(spark, folder, keys).collect())
    kind = {7: ("revisit", 3)}
    want = [(k, u, *kind.get(k, ("response", None)), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for k, u, h in rows]
    assert found == sorted(want)
    assert warc.read_captures(spark, folder, spark.createDataFrame([("org,none)/ 1",)], "key string")).isEmpty()


def test_empty_tables(docs):
    none = docs.where("false")
    for job in (exact_dedup.drop_copies, near_copies.drop_near_copies, mixing.mixed_documents, quality_rules.drop_rejected, quality_model.score_quality, secret_scan.scan_secrets):
        assert job(none).isEmpty()


def test_words_are_split_at_ascii_blanks_only():
    assert "a\xa0b\x85c".encode().split() == [re.findall(r"[^\x20\x09-\x0D]+", "a\xa0b\x85c")[0].encode()]


def test_secrets_in_long_texts(spark):
    """Texts of a megabyte, made up of random tokens, one run of letters, and known forms among emoji, against plain Python."""
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = [("".join(rng.choices(letters, k=24)) if k % 3 else "".join(rng.choices("0123456789abcdef", k=40))) for k in range(30_000)]
    texts = [" ".join(tokens), "".join(rng.choices(letters[26:52], k=1_000_000)), "é😀 " * 9 + "password = 'abc123' " * 600 + "f" * 30]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(rows).collect()}
    for k, text in enumerate(texts):
        forms = (("assign", r"password = 'abc123"), ("hex", "[0-9a-f]{24,}"))
        known = sorted((m.start(), m.end(), kind) for kind, form in forms for m in re.finditer(form, text))
        assert [(s.start, s.end, s.kind) for s in found[k] if s.kind != "random"] == known
    assert found[1] == []
    places = {(s.start, s.end) for s in found[0]}
    wanted = [(m.start(), m.end()) for m in re.finditer(r"\S+", texts[0])]
    assert places <= set(wanted) and len(places) > 0.98 * len(wanted)


def test_quality_scores_do_not_depend_on_how_rows_are_split(spark):
    """Made-up texts, of which the scorer learns from a third."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(PROSE.split(), k=80)) if k % 2 else "BUY!!! $$$ " * rng.randrange(1, 40) for k in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, other = (
        {r.doc_id: (round(r.score, 6), r.kept) for r in quality_model.score_quality(rows.repartition(n, "text"), training_docs=20).collect()} for n in (1, 7)
    )
    assert one == other and len(one) == 60
