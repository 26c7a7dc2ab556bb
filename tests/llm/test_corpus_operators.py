"""Operators over a whole corpus against brute-force versions. All documents,
credentials and labels are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from souk.llm import line_dedup, near_duplicates, secrets, sharding, toxicity

WORDS = [a + b for a in ("ka", "lu", "mi", "so", "te", "ra", "no") for b in ("r", "sten", "vo", "lin", "da", "pe")]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_shards_have_the_smallest_capacity(spark, documents):
    rng = random.Random(1)
    texts = [None, ""] + [rng.choice("ab") * rng.choice([1, 3, 90, 400]) + str(rng.randrange(30)) for _ in range(150)]
    rows = sharding.minimax_shards(documents(texts), shards=4).collect()
    assert len(rows) == len(texts)
    groups: dict[int, int] = {}
    for row in rows:
        assert row.size == len((texts[row.doc_id] or "").encode()) + 1
        groups[row.group_hash] = groups.get(row.group_hash, 0) + row.size
    ordered = [groups[h] for h in sorted(groups)]

    def shards(capacity: int) -> int:
        count, held = 1, 0
        for size in ordered:
            count, held = (count + 1, size) if held + size > capacity else (count, held + size)
        return count

    best = next(c for c in range(max(ordered), sum(ordered) + 1) if shards(c) <= 4)
    loads = {s: sum(r.size for r in rows if r.shard == s) for s in range(4)}
    assert max(loads.values()) == best
    assert len({(r.group_hash, r.shard) for r in rows}) == len(groups)
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.minimax_shards(documents(["x"]).limit(0)).count() == 0


def test_repeated_passages_stay_only_in_their_first_document(spark, documents):
    rng = random.Random(2)
    long_line = _text(rng, 60)
    short_lines = "\n".join(_text(rng, 8) for _ in range(12))
    texts = [f"{_text(rng, 30)}\n{long_line}\n{_text(rng, 5)}", f"{_text(rng, 9)}\n{long_line}", long_line,
             f"{_text(rng, 7)}\n{short_lines}\n{_text(rng, 9)}", f"{_text(rng, 6)}\n{short_lines}\n{_text(rng, 8)}",
             "Same title\nother " + _text(rng, 40), "Same title\n" + _text(rng, 50), None, "", "\n\n"]
    rows = {r.doc_id: r for r in line_dedup.without_repeated_passages(documents(texts)).collect()}
    assert [rows[i].text for i in (0, 3, 5, 6, 7, 8, 9)] == [texts[i] for i in (0, 3, 5, 6, 7, 8, 9)]
    assert long_line not in rows[1].text and rows[2].text == "" and rows[1].removed_lines == 1
    assert rows[4].removed_lines == 12
    assert rows[4].text.split("\n")[0] == texts[4].split("\n")[0]
    assert line_dedup.without_repeated_passages(documents(texts).limit(0)).count() == 0


def test_a_passage_of_few_short_lines_goes_whole(spark, documents):
    rng = random.Random(13)
    texts, own = [], []
    for n in range(40):
        lines = [_text(rng, 60 // (2 + n % 5)) for _ in range(2 + n % 5)]
        for _ in range(2):
            own.append((_text(rng, 6), _text(rng, 7)))
            texts.append("\n".join([own[-1][0], *lines, own[-1][1]]))
    rows = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(documents(texts)).collect()}
    assert rows == {i: text if i % 2 == 0 else "\n".join(own[i]) for i, text in enumerate(texts)}


ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def test_secrets_equal_a_plain_scan(spark, documents):
    rng = random.Random(3)
    value = "fAke" + "0123456789abcdef"  # made up, like all values here
    texts = [None, "", f"é😀 API_KEY : '{value}' end", f"see {value} there", "token=a.token:abcdefghijklmnop",
             "AKIA" + "MADEUPMADEUP1234" + " AKIA12", "ab12" * 9, "secret=secret=abcdefghijkl"]
    texts += [" ".join(rng.choice(["token=", "secret: ", value, "AKIA" + "A1" * 8, "dead" * 5, "x", "é"])
                       for _ in range(30)) for _ in range(40)]
    docs = documents(texts + texts[2:4])
    rows = secrets.span_digests(docs, secrets.secret_spans(docs)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = (texts + texts[2:4])[row.doc_id] or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        written = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(row.spans.split(","))


def test_a_value_held_by_many_owners_is_an_example(spark, documents):
    shared, own = "password=fakeFAKE12345", "password=fakeOWN123456"
    docs = documents([shared, shared, shared, own, "note fakeOWN123456 again", "note fakeFAKE12345 again"])
    rows = {r.doc_id: r for r in secrets.span_digests(docs, secrets.secret_spans(docs)).collect()}
    assert [rows[i].n_live for i in range(6)] == [0, 0, 0, 1, 1, 0]
    assert rows[4].spans == "reused:5:18" and rows[5].spans == ""


def test_groups_equal_brute_force(spark, documents):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts: list[str | None] = [None, "", "one", "One", "a b", "A  b\n", "x y z"]
    for size in (10, 60, 150):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(max(2, size // 7))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    sets = [frozenset(near_duplicates.shingle_hashes(t or "", 2).tolist()) for t in texts]
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(group)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    rows = near_duplicates.near_duplicate_groups(documents(texts), words=2).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in rows} == {
        i: (group[i], len(sets[i]), group[i] == i) for i in range(len(texts))}


@pytest.mark.parametrize("words", [2, 5])
def test_a_large_family_of_copies_equals_all_pairs(spark, documents, words):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = [rng.choice(vocabulary) for _ in range(200)]
    texts = [" ".join(base)]
    for edits in [1, 2, 3, 4, 6] * 70:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(200)] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(80)) for _ in range(50)]
    split = [t.split() for t in texts]
    sets = [{tuple(t[i:i + words]) for i in range(len(t) - words + 1)} for t in split]
    group = list(range(len(texts)))

    def root(i):
        return i if group[i] == i else root(group[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    rows = near_duplicates.near_duplicate_groups(documents(texts), words=words).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: root(i) for i in range(len(texts))}


def test_toxicity_learns_the_label(spark, documents):
    rng = random.Random(10)
    texts, labels = [None, "", _text(rng, 4000)], [0, 0, 0]
    for i in range(400):
        words = _text(rng, 80).split()
        if i % 5 == 0:
            for _ in range(4):
                words[rng.randrange(80)] = rng.choice(["grumbol", "zwackers", "zwacking"])
        texts.append(" ".join(words))
        labels.append(int(i % 5 == 0))
    docs = documents(texts)
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i % 2], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, known).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= toxicity.REJECTED_FROM) == bool(y) for i, y in enumerate(labels) if i % 2 == 0]
    assert sum(right) / len(right) >= 0.97


def test_a_rare_telling_word_stays_and_near_copies_count_once(spark):
    rng = random.Random(12)
    rows = [(_text(rng, 30), 0) for _ in range(900)] + [(_text(rng, 30) + " grumbol", 1) for _ in range(220)]
    rows += [(_text(rng, 30) + " zwackers", 1) for _ in range(14)]
    copied = [f"{a}{b}q" for a in "bdfghjklmn" for b in ("ix", "ax", "ox", "ux", "ex", "yx")]
    rows += [(" ".join([*copied[:-1], f"{rng.choice(WORDS)}{i}"]), 1) for i in range(40)]
    roots = toxicity.telling_roots(spark.createDataFrame(rows, "text string, label int"))
    assert sorted(r[:3] for r in roots) == ["gru", "zwa"]


def test_toxicity_without_labels_is_undecided(spark, documents):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in toxicity.toxicity_scores(documents(["a b"]), none).collect()] == [0.5]


def test_nearest_examples_equal_a_full_scan():
    rng = random.Random(11)
    entries = {tuple(sorted(rng.sample(range(30), rng.randrange(1, 9)))) for _ in range(900)}
    idf = {t: 1 + t / 10 for t in range(30)}
    index = toxicity.ExampleIndex([(list(e), 1, i % 2, i) for i, e in enumerate(sorted(entries))], idf)
    ordered = sorted(map(list, entries))

    def cosine(a, b):
        norm = (sum(idf[t] ** 2 for t in a) * sum(idf[t] ** 2 for t in b)) ** 0.5
        return sum(idf[t] ** 2 for t in set(a) & set(b)) / norm

    for query in rng.sample(ordered, 60):
        want = sorted((-round(cosine(query, e), 9), i) for i, e in enumerate(ordered) if set(query) & set(e))[:15]
        got = index.nearest(query)
        assert [round(s, 9) for s, _ in got] == pytest.approx([-s for s, _ in want])
