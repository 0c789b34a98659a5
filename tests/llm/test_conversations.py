"""The prefix trie against one built turn by turn, on made-up chat turns."""

import random
from hashlib import sha256

from marquee.llm import conversations


def expected(talks):
    """Per node its values, from a dict of turn lists by conversation id."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = sorted(c for c in convs if len(talks[c]) == len(path))
        rows.append(
            (
                min(convs),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(convs),
                sum(len(p) == len(path) + 1 for p in below),
                sum(p not in parents for p in below),
                sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=lambda r: r[:2])


def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK", 3)
    monkeypatch.setattr(conversations, "ID_CHUNK", 4)
    rng = random.Random(8)
    talks, rows = {}, []
    for conv in range(70):
        base = talks.get(rng.randrange(conv), []) if conv else []
        keep = base[: rng.choice([0, 1, 2, 8, 16, 40])]
        talks[conv] = keep + [(rng.choice(["user", "bot", ""]), rng.choice(["hi", "été 1", "", "ok?"])) for _ in range(rng.choice([0, 0, 1, 2, 9, 20]))]
        rows += [(conv, None if k == 0 else k * 2, role or None, text or None, "own") for k, (role, text) in enumerate(talks[conv])]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "belongs to no conversation", "own"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(6)
    ids = spark.createDataFrame([(k,) for k in [*talks, 3]], "conv_id long")
    found = conversations.prefix_trie(turns, ids)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected(talks)
    assert conversations.prefix_trie(turns.limit(0)).count() == 0
