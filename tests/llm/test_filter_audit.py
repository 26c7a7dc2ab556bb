"""Filter interactions against a plain walk through all orders. All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from souk.llm.filter_audit import filter_interactions, text_failures


def failures(rows):
    """The letters of the filters that each (doc_id, text) fails, by the definitions."""
    first = {}
    for doc_id, text in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = []
    for doc_id, text in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": bool(set(text) & set("#$%&*|")),
                  "E": doc_id is not None and doc_id > first[text]}
        out.append("".join(f for f in "ABCDE" if failed[f]))
    return out


def walked(rows, filters, losses):
    """rows: (part, failed letters, set of losses). Every order is applied for real."""
    out = {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        share = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                share[f] += len(gone)
                fails = sum(f in r[1] for r in mine)
                out[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), sum(r[1] == f for r in mine),
                                                   *(sum(x in r[2] for r in gone) for x in losses)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(share[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_all_orders_agree_with_a_walk(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["de", "en", ""]), "".join(f for f in "ABCDE" if rng.random() < 0.4),
             {x for x in ("good", "bad") if rng.random() < 0.3}) for _ in range(300)]
    table = spark.createDataFrame(
        [(part or None, *(f in failed or None for f in "ABCDE"), "good" in lost, "bad" in lost or None) for part, failed, lost in rows],
        "lang string, A boolean, B boolean, C boolean, D boolean, E boolean, good boolean, bad boolean")
    got = filter_interactions(table, list("ABCDE"), "lang", ["good", "bad"])
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()} == walked(rows, "ABCDE", ["good", "bad"])
    assert filter_interactions(table.limit(0), list("ABCDE"), "lang", []).count() == 0


def test_fewer_filters(spark):
    table = spark.createDataFrame([("x", True, True), ("x", True, False), ("x", False, False)], "p string, Q boolean, R boolean")
    rows = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley)
            for r in filter_interactions(table, ["Q", "R"], "p", []).collect()}
    assert rows == {("QR", 1): (1, 2, 0, 1, 3), ("QR", 2): (1, 0, 1, 0, 1), ("RQ", 1): (2, 1, 0, 0, 1), ("RQ", 2): (1, 1, 1, 1, 3)}


def test_text_failures(spark):
    rng = random.Random(5)
    many = [" ".join("".join(rng.choices("abcdeXY", k=4)) for _ in range(n)) for n in (199, 200, 201, 5000)]
    rows = list(enumerate([*many, "word " * 300, "a b c\x0bd", "", None, "PRICE", "50%", many[1], many[1], "x" * 100_000], 3))
    rows += [(3, many[0]), (None, many[1]), (2, many[3]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"E": F.lit("taken"), "first": F.lit(0), "same": F.lit(1)})
    got = text_failures(docs).collect()
    assert sorted((str(r.doc_id), "".join(f for f in "ABCDE" if r[f])) for r in got) == sorted(
        (str(doc_id), failed) for (doc_id, _), failed in zip(rows, failures(rows)))
    assert text_failures(docs.limit(0)).count() == 0
