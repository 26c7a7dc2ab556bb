"""The trie of rebuilt conversations against one built from their texts.
All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from souk.llm import prefix_trie


def by_text(rows):
    """The same trie from full turn lists, as {(conv_id, depth): the other columns}."""
    stored = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            stored[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in stored.items()}
    rebuilt = {}
    for c in turns:
        head = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(turns.get(int(c / 20) * 20, [])[:head] + turns[c][head:])
    members = defaultdict(list)
    for c, ts in rebuilt.items():
        for depth in range(len(ts) + 1):
            members[ts[:depth]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, below = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if rebuilt[c] == node)
        out[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *below[node],
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def chats(rng):
    rows = []
    for conv_id in [*range(130), *range(5000, 5060), -45, -40]:
        shared = rng.random() < 0.6
        for turn in range(rng.choice([1, 2, 2, 3, 5, 9])):
            text = f"hi  there {turn}" if shared else " ".join(rng.choices(["so", "ok\n", "no", ""], k=3))
            rows.append((conv_id, turn, rng.choice(["user", "user", None]), text))
    rows += [(20, None, "system", None), (21, None, None, "ä b"), (None, 1, "user", "lost"), (60, 4000, "user", "late")]
    # One conversation is far longer than a block of turns.
    rows += [(40, turn, "user", str(turn % 7)) for turn in range(9, 3000)] + [(41, turn, "user", str(turn % 7)) for turn in range(9, 2500)]
    rows = [r for r in rows if r[0] not in (100, 80)] + rows[:9]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    rows = chats(random.Random(3))
    folder = str(tmp_path_factory.mktemp("chats"))
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns(
        {c: F.lit("taken") for c in ("place", "words", "base", "head", "depth")}).write.parquet(f"{folder}/conversations.parquet")
    return folder, rows


def rows_of(df):
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in df.collect()}


def test_equals_the_trie_of_texts(spark, table):
    folder, rows = table
    result = prefix_trie.conversation_prefixes(spark, folder)
    want = by_text(rows)
    assert result.count() == len(want) and rows_of(result) == want


def test_wrong_hashes_are_found(spark, monkeypatch):
    rows = [(c, t, "user", f"{c * t % 3}") for c in range(30) for t in range(4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    right, seeds = prefix_trie.hashed_turns, []

    def hashed(turns, seed):
        seeds.append(seed)
        same = {f"v{k}": F.lit(1).cast("long") for k in prefix_trie.PARTS}
        return turns.withColumns(same) if seed == 0 else right(turns, seed)

    monkeypatch.setattr(prefix_trie, "hashed_turns", hashed)
    trie = prefix_trie.prefix_trie(turns, F.col("conv_id"), F.lit(0), 0)
    paths = {tuple(r[3] for r in rows if r[0] == c)[:d] for c in range(30) for d in range(5)}
    assert trie.nodes.count() == len(paths) and seeds == [0, 1]
    assert prefix_trie.prefix_trie(turns.limit(0), F.col("conv_id"), F.lit(0), 0).nodes.count() == 0
