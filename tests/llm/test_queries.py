"""What the jobs return for small made-up tables, compared with plain Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import xxhash

from marquee.llm import queries
from marquee.session import new_run_dir

BLANKS = r"[\x20\x09-\x0D]"
PROSE = " ".join(f"word{k % 89} of the{k % 31}" for k in range(150))
# The keys and passwords are made up.
TEXTS = [
    None, "", " \t\n", "One two three", "One  two\nthree", "Onetwothree ", PROSE, PROSE + " ", PROSE.upper(), PROSE + " end",
    "a line\na line\n\n a line\nother # $ | ", "same eight words come back again and again " * 4, "é \x1c\x85 ü " * 30,
    'PASSWORD = "hunter22" passwd: abc token=  x1y2z3.w api_key=\'k-9/8+7=\' secret:',
    "AKIA" + "A1B2" * 4 + " AKIA123 " + "0f1e2d3c" * 3 + "g " + "ab" * 11 + " Token:" + "9a" * 20,
]


@pytest.fixture(scope="module")
def folder(spark):
    path = new_run_dir(spark, "tables")
    rows = [(len(TEXTS) - k, t, None if k % 5 == 0 else "en", f"s{k % 2}") for k, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def _texts():
    return {len(TEXTS) - k: t or "" for k, t in enumerate(TEXTS)}


def _words(text):
    return [w for w in re.split(BLANKS, text) if w]


def test_exact_copies(spark, folder):
    groups = defaultdict(list)
    for i, text in _texts().items():
        groups[re.sub(BLANKS, "", text)].append((-len(text), i))
    want = set()
    for text, members in groups.items():
        keep, digest = min(members)[1], hashlib.sha256(text.encode()).hexdigest()
        want |= {(i, keep, len(members), i == keep, digest) for _, i in members}
    assert {tuple(r) for r in queries.find_exact_copies(spark, folder).collect()} == want


def test_text_statistics(spark, folder):
    found = {r.doc_id: r for r in queries.apply_quality_rules(spark, folder).collect()}
    for i, text in _texts().items():
        words = _words(text)
        lines = Counter(line for line in text.split("\n") if _words(line))
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        want = (len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed)
        assert tuple(found[i])[1:7] == want, i
        assert not (failed and found[i].kept)


def test_fingerprints(spark, folder):
    found = {r.doc_id: r.fingerprint for r in queries.find_near_copies(spark, folder).collect()}
    for i, text in _texts().items():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i] == f"{bits:016x}", i


def test_known_secrets(spark, folder):
    forms = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    found = {r.doc_id: r for r in queries.find_secrets(spark, folder).collect()}
    for i, text in _texts().items():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (form, least)) in enumerate(forms.items()) for m in re.finditer(form, text) if len(m[1]) >= least]
        counts = Counter(s[2] for s in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        row = found[i]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts[k] for k in forms), i
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), i
    assert sum(r.n_assign for r in found.values()) >= 3


def test_byte_pairs(spark, folder):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    from marquee.llm import byte_pairs

    ranks = load_tiktoken_bpe(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    coder = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in queries.encode_and_decode(spark, folder).collect()}
    for i, text in _texts().items():
        ids = coder.encode_ordinary(text)
        want = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        assert tuple(found[i])[1:4] == want, i
