"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from marquee.llm import phrases, word_hashes


def expected(docs, least, top, longest=5):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    hidden = set()
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            hidden |= {(lang, words[i : i + n]) for i in range(len(words) - n + 1) if a >= counts[lang, words[i : i + n]]}
    found = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in hidden:
            cuts = []
            for k in range(1, len(words)):
                l, r = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((1000 * a * totals[lang] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, p.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)
    }


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(4)
    common = ["New", "york", "city", "hall", "été", "de", "the", "a|b", "x"]
    docs = [(None, "the  city\thall. The city hall"), ("en", None), ("en", ""), ("fr", "!!\n ,")]
    for _ in range(60):
        words = [rng.choice(common) if rng.random() < 0.7 else "w%d" % rng.randrange(200) for _ in range(rng.randrange(300))]
        docs.append((rng.choice(["en", "en", "fr", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for w in words)))
    rows = spark.createDataFrame([(k, *row) for k, row in enumerate(docs)], "doc_id long, lang string, text string")
    found = phrases.mine_phrases(rows, least=8, top=40).drop("example").collect()
    assert len(found) > 60 and {tuple(r) for r in found} == expected(docs, 8, 40)
    assert phrases.mine_phrases(rows.limit(0)).count() == 0


def test_phrases_of_equal_fingerprint_are_counted_apart():
    words = word_hashes.hash_words(pa.array(["aa bb aa bb cc cc"]), phrases.BLANKS, phrases.BREAKS)
    clashing = words._replace(hashes=np.zeros_like(words.hashes))
    numbers = phrases.word_numbers(clashing)
    assert [numbers.tolist().index(n) for n in numbers] == [0, 1, 0, 1, 4, 4]
    found = dict.fromkeys(range(5), 0) | dict(phrases._occurrences(clashing, numbers, np.full(5, 9, np.uint64), 2))
    assert found == {0: 2, 1: 1, 2: 0, 3: 1, 4: 1}


def test_hashes_depend_only_on_the_words():
    texts = pa.array([None, "Zoë saw  it", "", "x\tzoë saw it ", "zoë saw"])
    words = word_hashes.hash_words(texts, b" \t")
    assert words.text.tolist() == [1, 1, 1, 3, 3, 3, 3, 4, 4]
    pairs = word_hashes.sequence_hashes(words, 2)
    assert pairs[0] == pairs[4] == pairs[7] and pairs[1] == pairs[5] != pairs[0]
    sliced = word_hashes.hash_words(texts.slice(3, 2), b" \t")
    assert sliced.hashes.tolist() == words.hashes[3:].tolist()
