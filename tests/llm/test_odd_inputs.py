"""Rows with nulls, repeats, empty and very long texts and clashing column names,
and tables without rows, through every corpus operator and the whole pipeline.
All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from souk.llm import (
    byte_bpe,
    decontamination,
    fertility,
    html_text,
    line_dedup,
    near_duplicates,
    secrets,
    sharding,
    toxicity,
    warc,
)

# Names that the operators use for their own columns.
CLASHING = ["score", "component_id", "component", "kept", "shard", "slot", "cell", "size", "removed_lines", "chunk", "kind",
            "owner", "region", "terms", "label", "n_words", "salt", "language", "token_ids", "decoded", "set_key", "a", "id"]
SYLLABLES = ["ber", "lin", "tos", "ka", "mure", "da", "ne", "sil", "or", "pex", "vi", "ul"]


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_documents(spark):
    rng = random.Random(30)
    same = _text(rng, 70)
    rows = [(1, same, "en", "s"), (1, same, "en", "s"), (2, same, None, None), (3, None, "en", "s"), (4, "", "en", "s"),
            (None, same, "en", "s"), (None, None, None, None), (5, _text(rng, 150_000), "en", "s"), (6, " \n\t\n ", "en", "s"),
            (7, "x" * 200_000, "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.select("*", F.length("text").cast("long").alias("n_chars"), *(F.lit("taken").alias(c) for c in CLASHING))


def _labels(spark):
    return spark.createDataFrame([(1, 1), (3, 0), (4, None), (None, 1), (5, 0), (5, 0)], "doc_id long, label int")


def _items(spark):
    return spark.createDataFrame([(1, None), (2, ""), (None, "berlintos kamureda nesilor pexviul")], "item_id long, text string")


PER_ROW = {
    "passages": lambda spark, docs: line_dedup.without_repeated_passages(docs),
    "secrets": lambda spark, docs: secrets.span_digests(docs, secrets.secret_spans(docs)),
    "tokens": lambda spark, docs: byte_bpe.decode(byte_bpe.encode(docs, byte_bpe.read_ranks(spark)), byte_bpe.read_ranks(spark)),
    "groups": lambda spark, docs: near_duplicates.near_duplicate_groups(docs),
    "shards": lambda spark, docs: sharding.minimax_shards(docs),
    "quality": lambda spark, docs: fertility.quality_verdicts(docs, fertility.read_model()),
    "toxicity": lambda spark, docs: toxicity.toxicity_scores(docs, _labels(spark)),
    "main text": lambda spark, docs: html_text.with_main_text(docs.withColumnRenamed("text", "html")),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_every_row_comes_back_once(spark, odd_documents, name):
    rows = PER_ROW[name](spark, odd_documents).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_documents.select("doc_id").collect())
    if name == "groups":
        assert {(r.doc_id, r.component_id) for r in rows} == {
            (1, 1), (2, 1), (3, 3), (4, 4), (None, None), (5, 5), (6, 6), (7, 7)}
    if name == "shards":
        assert sorted((r.shard, r.slot) for r in rows) == sorted({(r.shard, r.slot) for r in rows})
    if name == "tokens":
        assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    if name == "passages":
        texts = {(r.doc_id, r.text) for r in rows}
        assert (2, "") in texts and (3, None) in texts and len([r for r in rows if r.doc_id == 1 and r.text]) == 2


@pytest.mark.parametrize("name", PER_ROW)
def test_a_table_without_rows_gives_none(spark, odd_documents, name):
    assert PER_ROW[name](spark, odd_documents.limit(0)).collect() == []


def test_no_column_name_disturbs_the_cutting_of_passages(spark):
    passage = "A sentence that both documents hold, long enough to count. " * 4
    names = ["row", "held", "all_lines", "kept_lines", "of_doc", "of_text", "removed_lines", "first", "w", "digest", "with space"]
    docs = spark.createDataFrame([(1, passage, 10), (2, f"own\n{passage}", 10)], "doc_id long, text string, n_chars long").select(
        "*", *(F.lit(name).alias(name) for name in names))
    rows = {r.doc_id: r.asDict() for r in line_dedup.without_repeated_passages(docs, removed_lines="cut").collect()}
    assert [(rows[n]["text"], rows[n]["cut"]) for n in (1, 2)] == [(passage, 0), ("own", 1)]
    assert all(rows[2][name] == name for name in names)
    staged = corpus_pipeline.without_repeated_lines(spark, docs, "").where("doc_id = 2").first().asDict()
    assert staged == {"doc_id": 2, "text": "own", "n_chars": 3} | {name: name for name in names}


def test_benchmark_search_passes_over_odd_rows(spark, odd_documents):
    assert decontamination.benchmark_matches(odd_documents, _items(spark)).collect() == []
    assert decontamination.benchmark_matches(odd_documents.limit(0), _items(spark)).collect() == []


def test_archive_of_odd_pages(spark, tmp_path):
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<p>a</p>"), (3, "u", "<p>b</p>" * 200_000), (3, "u", "<p>b</p>" * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("taken"))
    warc.write_archives(pages, f"{tmp_path}/odd")
    back = warc.read_archives(spark, f"{tmp_path}/odd").collect()
    assert len(back) == len(rows) and all(r.problem is None for r in back)
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").collect() == []


def test_pipeline_removes_what_was_planted_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(31)
    texts = [_text(rng, 120) for _ in range(300)]
    toxic = set(range(0, 300, 5))
    for i in toxic:
        words = texts[i].split()
        for at in rng.sample(range(120), 6):
            words[at] = rng.choice(["grumbol", "zwackers", "zwacking"])
        texts[i] = " ".join(words)
    passage, item = _text(rng, 60), _text(rng, 30)
    texts[11] += "\n" + passage
    texts[12] += "\n" + passage
    texts[21] += " " + item
    texts += [texts[31], texts[32] + " ende", None, ""]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(kept) == set(range(len(texts))) - toxic - {21, 300, 301}
    assert kept[11].text == texts[11] and kept[12].text.strip() == texts[12].removesuffix(passage).strip()
    assert all(r.n_tokens == len(r.token_ids) for r in kept.values())


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, odd_documents, tmp_path, stage):
    _items(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    _labels(spark).withColumnRenamed("label", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    apply = dict(corpus_pipeline.STAGES)[stage]
    result = apply(spark, odd_documents, str(tmp_path))
    ids = {r.doc_id for r in result.select("doc_id").collect()}
    assert ids >= {None, 1, 3, 4, 5, 6, 7}
    if stage != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == odd_documents.columns
    assert apply(spark, odd_documents.limit(0), str(tmp_path)).collect() == []
