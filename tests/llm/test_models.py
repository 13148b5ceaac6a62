"""Tokens, packing, pages, urls and fitted models: round trips, brute force and held-out accuracy."""

import html
import os
import random
import re
import time
from binascii import crc32
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landmerge.llm import host_trust, html_text, importance, packing, prefix_tokens, sequences, toxicity
from landmerge.llm.byte_bpe import encode
from landmerge.llm.queries import page_texts, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


# Made-up scraps that meet the tokenizer's odd cases when strung together.
SCRAPS = [" ", "  ", "\n", "'", "re", "'ll", "r", "don", "the", "é", "ß", "12", "!", "...", " \n", "\t", "日本", "<|endoftext|>", "<|end", "\xa0", "ing", "　", "'s"]


def test_prefix_counts_equal_encoding_every_prefix(tokenizer):
    draw = random.Random(3)
    texts = ["".join(draw.choices(SCRAPS, k=draw.randint(0, 12))) for _ in range(400)] + [None, "x" * 300]
    for text, counts in zip(texts, prefix_tokens.count_prefixes(texts, tokenizer_path()), strict=True):
        prefixes = [(text or "")[:i] for i in range(1, len(text or "") + 1)]
        expected = [len(tokenizer.encode(p, add_special_tokens=False).ids) for p in prefixes]
        assert [counts[len(p.encode()) - 1] for p in prefixes] == expected
        assert encode(tokenizer_path(), text).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_prefix_counts_of_texts_without_spaces(tokenizer):
    draw = random.Random(5)
    # Made-up characters, some of them parts of longer tokens.
    signs = ["覚醒", "龍契士", "の", "ー", "é", "ab", "the", *map(chr, range(0x4E00, 0x4E40)), "한", "😀", "ไ"]
    texts = ["，".join("".join(draw.choices(signs, k=25)) for _ in range(3)) for _ in range(12)]
    texts += ["".join(draw.choices("abcdeing", k=400)), "=" * 150, "é" * 90]
    for text, counts in zip(texts, prefix_tokens.count_prefixes(texts, tokenizer_path()), strict=True):
        expected = [len(tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
        assert [counts[len(text[:i].encode()) - 1] for i in range(1, len(text) + 1)] == expected


def test_one_word_of_a_million_letters(tokenizer):
    text = "".join(random.Random(7).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    (counts,) = prefix_tokens.count_prefixes([text], tokenizer_path())
    assert len(counts) == len(text) and counts[-1] == len(encode(tokenizer_path(), text))


def test_budget(spark, tokenizer):
    texts = [None, "", "é" * 40, "some words and more words, then the end"]
    table = spark.createDataFrame([(t,) for t in texts], "text STRING")
    found = table.select("text", prefix_tokens.budget(F.col("text"), tokenizer_path(), 5).alias("b")).select("text", "b.*").collect()
    for row in found:
        text = row.text or ""
        sizes = [len(tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), sizes[-1])
        assert row.n_chars_within == max(i for i, n in enumerate(sizes) if n <= 5)


@pytest.mark.parametrize("size", [7, 64, 2048])
def test_plan_holds_every_piece(size):
    counts = np.zeros(size + 1, np.int64)
    lengths = np.random.default_rng(size).integers(1, size + 1, 3000)
    np.add.at(counts, lengths, 1)
    held, used = np.zeros_like(counts), 0
    for one, times in packing.plan(counts, size):
        assert sum(length * n for length, n in one.items()) <= size
        used += times
        for length, n in one.items():
            held[length] += n * times
    assert (held == counts).all() and used <= sum(times for _, times in packing.best_fit(counts, size))


@pytest.mark.parametrize("times", [1, 200])
def test_plan_fills_sequences_of_few_lengths(times):
    """Best fit alone puts 51 with 27 and leaves gaps: it needs 55 sequences for every 45."""
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 30 * times, 30 * times, 30 * times, 60 * times
    assert sum(n for _, n in packing.plan(counts, 100)) <= 46 * times


def test_pack_is_gapless_and_whole(spark, data_dir, tokenizer):
    corpus = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(900_001, None), (900_002, ""), (900_003, "same"), (900_003, "same"), (None, "w " * 9000)], "doc_id BIGINT, text STRING")
    docs = corpus.union(odd).selectExpr("*", "1 AS part", "2 AS length").cache()
    found = sequences.pack(docs, tokenizer_path(), with_ids=True).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length * 4 == len(r.ids) and r.ids_crc32 == crc32(bytes(r.ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    for row in docs.filter("doc_id <> 900003 OR doc_id IS NULL").collect():
        pieces = sorted(by_doc[row.doc_id], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert all(p.length == 2048 for p in pieces[1:])
    assert len(by_doc[900_003]) == 2
    assert sequences.pack(docs.limit(0), tokenizer_path()).isEmpty()


PARAGRAPH = "A paragraph of an article tells its readers something in a good many words, as this one does."
PAGE = f"""<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body class="with-sidebar">
<header><a href="/">Home</a></header><div class="cookie-notice"><p>{PARAGRAPH}</p></div>
<article><header><h1>A &amp; B</h1></header><p>{PARAGRAPH}<br>Next&nbsp;<b>line</b></p><p>Short.</p>
<aside><p>{PARAGRAPH}</p></aside><form>Name <input> <button>Send</button></form></article>
<section id="comments"><p>{PARAGRAPH}</p></section><footer>End</footer></body></html>"""


def test_main_text(spark, data_dir):
    assert html_text.main_text(PAGE) == f"A & B\n{PARAGRAPH} Next line\nShort."
    assert [html_text.main_text(x) for x in (None, "", "<p", "<nav>x</nav>")] == ["", "", "", ""]
    assert page_texts(spark, os.path.join(data_dir, "sf0.001")).filter("n_chars = 0").isEmpty()


@pytest.mark.parametrize(
    "above",
    [
        '<form><input list="x"><datalist id="x"><option value="a"><option value="b">B</datalist></form>',
        "<select><optgroup><option>A<option>B<optgroup><option>C</select>",
        '<svg width="1"/><math/>',
        "<svg><title/><svg><path d='M0'/></svg><text>No</text></svg>",
        "<div><button>Go</div>",
    ],
)
def test_silent_elements_end_where_their_content_ends(above):
    article = f"<article><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></article>"
    for below in ("", "<select><option>Z</option></select><svg></svg>"):
        assert html_text.main_text(f"<body>{above}{article}{below}</body>") == f"{PARAGRAPH}\n{PARAGRAPH}"


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="site header-image">{}</div>',
        '<div class="post-with-ads">{}</div>',
        '<div id="page" class="layout-sidebar-right">{}</div>',
        '<article class="post comments-open">{}</article>',
        '<div class="sidebar"><article>{}</article></div>',
        "<form>{}</form>",
    ],
)
def test_wrappers_do_not_hide_the_article(wrapper):
    page = wrapper.format(f"<p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>")
    menu = '<div class="main-menu"><a href=x>Home</a></div>'
    comments = f'<div id="comments"><article class="comment-body"><p>{PARAGRAPH}</p></article></div>'
    assert html_text.main_text(f"<body>{menu}{page}</body>") == f"{PARAGRAPH}\n{PARAGRAPH}"
    if "article" in wrapper:
        assert html_text.main_text(f"<body>{menu}{page}{comments}</body>") == f"{PARAGRAPH}\n{PARAGRAPH}"


def test_link_density_decides_where_no_element_does():
    words = "one two three four five six seven eight nine ten " * 5
    linked = "".join(f"<a href=x>{word} </a>" for word in words.split())
    page = "<div><p>{0}</p></div><div><p>{1}</p></div><div><p>{0}</p></div>"
    plain = html_text.main_text(page.format(PARAGRAPH, words)).split("\n")
    assert plain == [PARAGRAPH, words.strip(), PARAGRAPH]
    assert html_text.main_text(page.format(PARAGRAPH, linked)).split("\n") == [PARAGRAPH, PARAGRAPH]


def test_long_pages_with_odd_quotes_take_one_pass():
    start = time.time()
    for scrap in ('<p title="x>word ', "<b '>word ", "<div></x>word "):
        assert html_text.blocks(scrap * 60_000)
    assert time.time() - start < 20


def test_page_texts_equal_a_plain_reading_of_the_article(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pages.parquet"))
    pages = {row.page_id: row.html for row in table.collect()}
    for row in page_texts(spark, os.path.join(data_dir, "sf0.001")).collect():
        article = re.search("<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        parts = re.split(r"</?(?:h1|p|li|ul|div)\b[^>]*>", re.sub("<!--.*?-->", "", article, flags=re.S))
        texts = (html.unescape(re.sub("<[^>]*>", "", re.sub("<br[^>]*>", " ", part))) for part in parts)
        assert row.text == "\n".join(filter(None, (" ".join(text.split()) for text in texts)))


def test_url_rules_and_trust(spark):
    link = "<a class=x href='https://{}/a'>x</a>".format
    pages = [
        (1, "https://WWW.Example.com/en/x?q=/es/", link("good.org")),
        (2, "http://a.example.com/en/", None),
        (3, "http://site.net/es/1#x", link("hub.org")),
        (4, "http://site.net/en/1", None),
        (5, "http://example.com", None),
        (6, None, None),
        (7, "no scheme", None),
        (8, "https://bad.net/fr/", None),
        (9, "https://bad.net/de/", None),
        (10, "https://bad.net/fr/2", None),
        (13, "https://bad.net/es/", None),
        (11, "https://fan.org/", link("bad.net")),
        (12, "https://good.org/", link("good.org")),
        (12, "https://good.org/", link("good.org")),
    ]
    found = {r.page_id: r for r in host_trust.judged(spark.createDataFrame(pages, "page_id INT, url STRING, html STRING")).collect()}
    assert [(found[i].rule, found[i].verdict) for i in (1, 2, 3, 5, 6, 7)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/es/", "block"), (None, "allow"), (None, "allow"), (None, "allow")
    ]
    assert (found[1].host, found[1].path, found[5].path, found[6].host) == ("www.example.com", "/en/x", "", "")
    # A host with mostly blocked pages is blocked, and so is one that links to it only.
    assert [found[i].verdict for i in (9, 11, 12)] == ["block", "block", "allow"]


def test_walks_go_on_until_they_settle(spark):
    seeds = spark.createDataFrame([("trust", "a", 1.0)], "walk STRING, host STRING, seed DOUBLE")
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "source STRING, target STRING, n BIGINT")
    found = {r.host: r.score for r in host_trust.walked(seeds, links).collect()}
    assert found == pytest.approx({"a": 0.15 / (1 - 0.85**2), "b": 0.15 * 0.85 / (1 - 0.85**2)}, rel=0.01)


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    return docs, labels.filter("doc_id % 4 > 0"), labels.filter("doc_id % 4 = 0")


def test_toxicity_on_held_out_labels(labelled):
    docs, known, held_out = labelled
    found = toxicity.severity(docs, known).join(held_out.withColumnRenamed("toxic", "label"), "doc_id").select("label", "toxic", "expected_severity").collect()
    right = Counter((r.label, r.toxic) for r in found)
    assert right[1, True] >= 0.75 * (right[1, True] + right[1, False])
    assert right[0, True] <= 0.01 * (right[0, True] + right[0, False])


def test_thresholds_are_ordered():
    rows = [np.array([1, 2 + i % 4]) for i in range(400)]
    model = toxicity.fit(rows, np.arange(400) % 4)
    assert (np.diff(model.thresholds) > 0).all()
    severity = model.at_least(np.array([model.weights[r].sum() for r in rows[:4]])).sum(axis=1)
    assert (np.diff(severity) > 0).all()


def test_resampling_prefers_good_documents(labelled):
    docs, known, held_out = labelled
    drawn = importance.resampled(docs, known).select("doc_id").distinct()
    share = {r.quality: r.share for r in held_out.join(drawn.withColumn("drawn", F.lit(1)), "doc_id", "left").groupBy("quality").agg((F.count("drawn") / F.count("*")).alias("share")).collect()}
    assert share[1] > 0.9 and share[0] < 0.5


def test_kth_largest(spark):
    values = [random.Random(1).gauss(0, 1) ** 5 for _ in range(500)] + [0.0] * 400
    table = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    for k in (1, 7, 300, 500, 900):
        assert importance.kth_largest(table, "x", k, collected=5) == sorted(values)[-k]


def test_models_without_usable_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(None, 1, 1), (1, None, None)], "doc_id BIGINT, quality INT, toxic INT")
    assert toxicity.severity(docs, labels).filter("toxic").isEmpty()
    assert importance.resampled(docs, labels).isEmpty()
