"""Tokens, quality rules, HTML text, WARC archives and benchmark matches against
plain versions of the same task. All texts and damaged bytes are made up."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken

from souk.llm import byte_bpe, decontamination, fertility, html_text, warc

ODD_TEXTS = [None, "", " ", "a", "Ça va?  it's 42\n\n x", "　\x1c\x85 ab\tc", "😀" * 40, "<|endoftext|>", "word " * 3000,
             "x" * 5000, "don't don't"]


def test_token_ids_equal_the_library_and_decode_exactly(spark, documents):
    ranks = byte_bpe.read_ranks(spark)
    plain = tiktoken.Encoding("plain", mergeable_ranks=ranks, special_tokens={}, pat_str=(
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"))
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choice("ab é\n1'st中.") for _ in range(rng.randrange(80))) for _ in range(300)]
    docs = documents(texts)
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts) and set(docs.columns) < set(rows[0].asDict())
    for row in rows:
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_short_and_long_matches_merge_alike(spark):
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(spark))
    rng = random.Random(5)
    matches = ["".join(rng.choice("therionabß") for _ in range(rng.randrange(2, 30))) for _ in range(500)]
    for match, ids in zip(matches, encoder.merge_all(matches)):
        assert np.frombuffer(ids, np.int32).tolist() == encoder.merge(match.encode())


def test_quality_counts_equal_a_plain_count(spark, documents):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    rng = random.Random(6)
    texts = ODD_TEXTS + ["\n".join(" ".join(rng.choice("ab#|é") for _ in range(rng.randrange(9))) for _ in range(9))
                         for _ in range(100)]
    for row in fertility.quality_verdicts(documents(texts), fertility.read_model()).collect():
        text = texts[row.doc_id] or ""
        words = word.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_band_rejects_symbol_noise_and_keeps_prose(spark, documents):
    rng = random.Random(7)
    words = [w for w in "the river runs past old stone houses where people meet and talk about weather food music".split()]
    prose = [" ".join(rng.choice(words) + rng.choice(["", "", "ly", "er"]) for _ in range(150)) for _ in range(60)]
    noise = [" ".join(rng.choice("#$%&*|") * 3 + rng.choice("qxzj") for _ in range(150)) for _ in range(3)]
    kept = {r.doc_id for r in fertility.quality_verdicts(documents(prose + noise), fertility.read_model()).collect() if r.kept}
    assert len(kept & set(range(60))) >= 57 and not kept & {60, 61, 62}


def test_line_ends_and_stray_characters_do_not_reject_prose(spark, documents):
    rng = random.Random(15)
    words = "the river runs past old stone houses where people meet and talk about weather food music".split()
    prose = [" ".join(rng.choice(words) + rng.choice(["", "", "ly", "er"]) for _ in range(150)) for _ in range(60)]
    changed = [prose[0].replace(" ", "\n", 1), prose[1] + " \U0001f9ff"]
    rows = {r.doc_id: r for r in fertility.quality_verdicts(documents(prose + changed), fertility.read_model()).collect()}
    assert rows[0].kept and rows[1].kept and rows[60].kept and rows[61].kept
    assert rows[60].byte_share == 0 < rows[61].byte_share


PAGE = """<html><head><title>No</title><script>var a="</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie notice">We use</div><article><h1>The  title</h1>
<p>First &amp; long paragraph with <b>bold</b> words<br>and more of them to read.<p>Second paragraph, just as long as the first one.
<aside>Also read</aside><ul><li>Point</li></ul></article><div id="comments"><p>Great post, thanks for all of it, I read it twice!</p></div>
<form>Name</form><footer>&copy; me</footer>"""


def test_main_text_is_the_article():
    assert html_text.main_text(PAGE) == ("The title\nFirst & long paragraph with bold words and more of them to read.\n"
                                         "Second paragraph, just as long as the first one.\nPoint")
    assert html_text.main_text("<p>only") == "only"
    assert html_text.main_text("") == html_text.main_text("<script>x") == ""


def test_an_article_in_a_marked_part_is_read():
    body = "<p>" + "A long paragraph of the article. " * 9 + "</p>"
    want = " ".join(("A long paragraph of the article. " * 9).split())
    side = '<div class="sidebar"><p>Other pages</p></div>'
    for opening in ('<div class="layout has-sidebar">', '<div class="elementor-widget-text">', "<form>"):
        for inner in (body, f"<article>{body}</article>"):
            assert html_text.main_text(f"<body>{opening}{inner}{side}</body>") == want
    comments = '<div id="comments"><article class="comment-body"><p>' + "Thanks for it. " * 90 + "</p></article></div>"
    assert html_text.main_text(f"<body><article>{body}</article>{comments}</body>") == want


def test_headings_and_paragraphs_beside_the_longest_part_are_read():
    long = "A long paragraph of the page. " * 60
    page = f"<body><div>Links</div><div><h1>Title</h1><p>Lead</p><div><p>{long}</p></div></div></body>"
    assert html_text.main_text(page) == f"Title\nLead\n{long.strip()}"
    apart = f"<body><div>Links</div><div><div><h1>Title</h1></div><div><p>{long}</p></div></div></body>"
    assert html_text.main_text(apart) == f"Title\n{long.strip()}"
    table = f"<body><div><p>Before</p><table><tr><td>{long}</td></tr></table><p>After</p></div></body>"
    assert html_text.main_text(table) == f"Before\n{long.strip()}\nAfter"


def test_articles_keep_sections_whose_names_only_contain_a_marked_word():
    long = "A long paragraph of the page. " * 20
    page = ("<body><article><h1>Title</h1><p>{long}</p><section id='social-impact'><p>It helps.</p></section>"
            "<div class='related-work'><p>Others wrote too.</p></div><p>Where <math><mi>x</mi><mo>=</mo><mn>2</mn>"
            "<annotation>x=2</annotation></math> holds.</p><div class='share-buttons'>Share</div><div class='big related-posts'>More"
            "</div><div class='ad'>Buy</div></article></body>").replace("{long}", long)
    assert html_text.main_text(page) == f"Title\n{long.strip()}\nIt helps.\nOthers wrote too.\nWhere x=2 holds."


def test_unclosed_parts_take_time_in_line_with_the_page():
    def seconds(parts):
        page = "<body><article>" + "<div><p>Some text.</p></form>" * parts
        start = time.process_time()
        assert html_text.main_text(page).count("\n") == parts - 1
        return time.process_time() - start
    assert min(seconds(32_000) for _ in range(2)) < 12 * min(seconds(4_000) for _ in range(3))


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, None)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r for r in html_text.with_main_text(pages).collect()}
    assert rows[2].text == "" and rows[2].n_chars == 0 and rows[1].n_chars == len(rows[1].text)


def test_archives_read_back_every_page(spark, tmp_path):
    big, bigger = "<p>é</p>" * 200, "WARC/1.0\r\n" * 300
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "c", None), (4, "c", "small"), (5, "c", "small"), (6, "d", bigger),
             (7, "e", big)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w")
    rows = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page_id in (1, 2):
            assert row.type == "revisit" and row.refers_to.endswith(":7") and row.payload is None
        else:
            assert row.type == "response" and bytes(row.payload) == payload


def _record(n: int, body: bytes) -> bytes:
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{n}>\r\nWARC-Payload-Digest: sha1:"
            f"{hashlib.sha1(body).hexdigest()}\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_reader_goes_on_after_damage(packed):
    parts = [_record(n, bytes([97 + n]) * 400) for n in range(5)]
    if packed:
        parts = [gzip.compress(p) for p in parts]
    broken = bytearray(parts[2])
    broken[len(broken) // 2] ^= 255
    rows = list(warc.read_archive(b"".join([*parts[:2], bytes(broken), *parts[3:4], parts[4][:-30]])))
    assert [r["record_id"][-1] for r in rows if "problem" not in r] == ["0", "1", "3"]
    gaps = [r for r in rows if "problem" in r]
    assert gaps[0]["start"] == len(parts[0] + parts[1]) or packed
    assert len(gaps) >= 2
    assert list(warc.read_archive(b"")) == []


def test_records_before_damage_in_a_large_member_stay():
    rng = random.Random(14)
    records = [_record(n, rng.randbytes(3000)) for n in range(10)]
    packed = bytearray(gzip.compress(b"".join(records)))
    packed[len(packed) * 7 // 10 + 1500:] = b"\xff" * 4000  # damage made up for the test
    rows = [r for r in warc.read_archive(bytes(packed)) if "problem" not in r]
    assert [r["record_id"][-1] for r in rows] == list("0123456")


def test_one_damaged_byte_costs_one_written_record(spark, tmp_path):
    pages = spark.createDataFrame([(n, "u", f"<p>{n}</p>" * 50) for n in range(40)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/w")
    for file in tmp_path.glob("w/part-*"):
        data = bytearray(file.read_bytes())
        assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len([r for r in warc.read_archive(bytes(data))])
        data[len(data) // 2] ^= 255  # damage made up for the test
        rows = list(warc.read_archive(bytes(data)))
        assert len([r for r in rows if "problem" not in r]) >= gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") - 1


def test_benchmark_items_are_found_with_edits_only(spark, documents):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ber", "lin", "tos", "ka", "mure") for b in ("da", "ne", "sil", "or")]

    def text(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    items = [text(30) for _ in range(12)]
    docs = [text(200) for _ in range(30)] + [None, "", "short"]
    for i, item in enumerate(items):
        copy = item.upper().replace(" ", "\n ")
        for _ in range(i % 6):
            at = rng.randrange(len(copy))
            copy = copy[:at] + "x" + copy[at + 1:]
        docs[i] = f"{text(i)} {copy} {text(40)}"
    docs[20] += " " + " ".join(items[0].split()[:12])  # a part of an item is no leak
    bench = spark.createDataFrame(list(enumerate(items)) + [(90, None), (91, "tiny")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(documents(docs), bench).collect()}
    assert found == {(i, i) for i in range(12)}
    assert decontamination.benchmark_matches(documents(docs), bench.limit(0)).count() == 0


def fewest_edits(item, text):
    """Edits between ``item`` and the part of ``text`` most like it, over all parts."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        new = [i]
        for k, other in enumerate(text):
            new.append(min(row[k] + (letter != other), row[k + 1] + 1, new[k] + 1))
        row = new
    return min(row)


def test_benchmark_matches_equal_a_search_of_every_part():
    rng = random.Random(8)
    items = [(n, " ".join(rng.choice(["ab", "abc", "bca", "ca", "b"]) for _ in range(rng.randrange(4, 40)))) for n in range(60)]
    items = [(n, text) for n, text in items if len(text) >= decontamination.GRAM]
    block, hits = decontamination.BenchmarkBlock(items), 0
    for _ in range(80):
        text = rng.choice(items)[1]
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", text[at] + "c"]) + text[at + 1:]
        text = "ab " * rng.randrange(20) + text + " ca b" * rng.randrange(20)
        expected = {n for n, item in items if fewest_edits(item, text) <= decontamination.edits_allowed(len(item))}
        assert {n for n, *_ in block.matches(text)} == expected
        hits += len(expected)
    assert hits > 40


def test_short_items_are_found_as_whole_words(spark, documents):
    bench = spark.createDataFrame([("a", "Four words"), ("b", "our wor"), ("c", "42"), ("d", "?!"), ("e", None)], "item_id string, text string")
    docs = documents(["Here are four  WORDS, 42 of them.", "fourwords 421", None, "42"])
    rows = decontamination.benchmark_matches(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.edits, r.first_word) for r in rows} == {(0, "a", 0, 2), (0, "c", 0, 4), (3, "c", 0, 0)}


def test_repeated_words_are_counted_in_bounded_memory():
    block = decontamination.BenchmarkBlock([(1, "again " * 99 + "again")])
    tracemalloc.start()
    assert [match[:2] for match in block.matches("again " * 60_000)] == [(1, 0)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20
