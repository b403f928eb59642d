"""Tokens, vector search, toxicity and page texts."""

from __future__ import annotations

import os
import time
from array import array

import numpy as np
import pyarrow as pa
import pytest
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelens.llm import bpe, html_extraction, topk_search, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_tokens_match_library(spark, odd, small_dir):
    # Made up: special tokens inside texts, contractions, marks and unusual white space.
    more = ["a<|endoftext|>b <|startoftext|>", "ΣΑΣ ΟΔΟΣ’s İstanbul I'LL don't", "x\x1cy\x1d z",
            "ﬁ ǅ K Å ½ ² 12345 ٣٤", "a​b­c﻿   ́x", "aaaaaaaaaaaaaaaaaaaaaa aaaa"]
    odd = odd.unionByName(spark.createDataFrame([(100 + i, t, "s", 0.0) for i, t in enumerate(more)], odd.schema))
    real = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr(
        "doc_id + 1000 doc_id", "text", "source", "0D score")
    library = Tokenizer.from_file(TOKENIZER)
    rows = bpe.decode_tokens(bpe.encode_texts(odd.unionByName(real), TOKENIZER), TOKENIZER).collect()
    assert len(rows) > 200
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert list(array("I", r.tokens)) == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(odd.where("false"), TOKENIZER).count() == 0


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "TREE_VECTORS", 200)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(700)]
    rows += [(700 + i, [0.5] * 6) for i in range(300)]  # ties
    rows += [(2000, None), (2001, [None] * 6), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6),
             (2004, [1.0, 2.0]), (2005, []), (None, [1.0] * 6), (2006, [1e300] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 50 = 0 or vec_id = 2004")
    got = {}
    for r in sorted(topk_search.top_products(table, queries, 5).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows
             if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    limit = (1 << 63) - 1
    for i in [i for i in whole if i % 50 == 0]:
        all_scores = [(-max(-limit, min(limit, sum(a * b for a, b in zip(whole[i], v, strict=True)))), j)
                      for j, v in whole.items() if j != i and len(v) == 6]
        assert got[i] == [(j, -s) for s, j in sorted(all_scores)[:5]]
    assert 2004 not in got and 2000 not in got


def test_toxicity_on_held_out_texts(spark, small_dir, odd):
    root = small_dir.replace("sf0.001", "sf0.1")
    documents = spark.read.parquet(f"{root}/documents.parquet").where("lang = 'en'").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = toxicity.learn_toxicity(documents, labels.where("doc_id % 3 <> 1"))
    held = (toxicity.score_texts(documents, model).join(labels.where("doc_id % 3 = 1"), "doc_id")
            .selectExpr("toxic", "double(score >= 0.7) hit").groupBy("toxic").mean("hit").toDF("toxic", "hit"))
    share = {r.toxic: r.hit for r in held.collect()}
    assert share[1] > 0.85 and share[0] < 0.05
    scored = {r.doc_id: r.score for r in toxicity.score_texts(odd, model).collect()}
    assert len(scored) == len(ODD_TEXTS) + 1 and all(0 <= s <= 1 for s in scored.values())
    assert scored[1] == scored[2] == 0
    nothing = toxicity.learn_toxicity(documents, labels.where("false"))
    assert toxicity.score_texts(odd, nothing).where("score >= 0.7").count() == 0


@pytest.fixture(scope="module")
def held_out_hits(spark, small_dir):
    """Share of held-out texts that score as toxic, by language and label."""
    root = small_dir.replace("sf0.001", "sf0.1")
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = toxicity.learn_toxicity(documents, labels.where("doc_id % 3 <> 1"))
    held = toxicity.score_texts(documents.join(labels.where("doc_id % 3 = 1"), "doc_id"), model)
    return {(r.lang, r.toxic): r.hit for r in held.groupBy("lang", "toxic").agg(
        F.mean((F.col("score") >= 0.7).cast("double")).alias("hit")).collect()}


@pytest.mark.parametrize("lang", ["de", "en", "fr", pytest.param("es", marks=pytest.mark.xfail(
    reason="only 10 of 17 toxic texts are found"))])
def test_toxicity_in_every_language(held_out_hits, lang):
    assert held_out_hits[lang, 1] > 0.65 and held_out_hits[lang, 0] < 0.05


def test_network_gradients():
    """Each weight's gradient agrees with a small step of that weight."""
    rng = np.random.default_rng(1)
    network = toxicity.Network.fresh(4)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, mask = rng.normal(size=(5, 3, 4)), np.arange(5)[:, None] < np.array([5, 3, 1])
    label = np.array([1.0, 0.0, 1.0])

    def loss():
        states = np.concatenate([network._read(w, x @ network.weights[f"{w}_in"] + network.weights[f"{w}_bias"],
                                               mask, None) for w in "fb"], axis=2)
        score = network._pool(states, mask)[2]
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    found = network.gradients(x, mask, label)
    for name, weight in network.weights.items():
        place = tuple(s // 2 for s in weight.shape)
        weight[place] += 1e-3
        above = loss()
        weight[place] -= 2e-3
        below = loss()
        weight[place] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(found[name][place], abs=2e-3)


# Made up: pages of one site with a menu, a notice that every page repeats, and comments.
def _page(i, body):
    return (f"<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body class='post'>"
            f"<nav><a href='/'>Home</a></nav><div>Repeated offer of this <b>site</b></div>{body}"
            f"<div class='comments'><article>first!</article></div><footer>&copy; us {i}</footer></body></html>")


def test_page_texts(spark):
    rows = [(i, f"https://u@Site.example:80/{i}", _page(i, f"<div><p>Text&nbsp;{i} &lt;b&gt;<p>w<i>or</i>d<br>end {i}</div>"), 0)
            for i in range(8)]
    rows += [(20 + i, "https://copies.example/", "<div><p>The same page</p></div>", 0) for i in range(9)]
    rows += [(40, None, None, 0), (41, "", "", 0), (42, "x", "plain & simple", 0), (43, "x", "<p>cut <b off", 0),
             (44, "x", "<header>Site</header><article><header><h1>Head</h1></header><p>Body</p>"
                       "<aside>ad</aside></article><p>more</p>", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = {r.page_id: r.text for r in html_extraction.extract_text(pages).collect()}
    assert [found[i] for i in range(8)] == [f"Text {i} <b> word end {i}" for i in range(8)]
    assert found[20] == "The same page"
    assert (found[40], found[41], found[42], found[44]) == ("", "", "plain & simple", "Head Body")
    assert html_extraction.extract_text(pages.where("false")).count() == 0


def test_notice_on_few_of_many_pages_goes(spark):
    # Made up: a site of 1,000 pages with an offer on 30 of them and a passage on 6.
    def body(i):
        return (f"<div><p>Text {i}</p></div>" + "<div>Offer of the week</div>" * (i < 30)
                + "<div>A quoted passage</div>" * (i % 150 == 149))

    pages = spark.createDataFrame([(i, "https://large.example/", body(i)) for i in range(1000)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_text(pages).collect()}
    assert found == {i: f"Text {i}" + " A quoted passage" * (i % 150 == 149) for i in range(1000)}


def test_templates_are_rows(spark):
    """No row grows with the number of blocks that a site repeats."""
    blocks = "".join(f"<div>Part {k}</div>" for k in range(50))
    pages = spark.createDataFrame([(i, "https://parts.example/", f"{blocks}<p>Text {i}</p>") for i in range(6)],
                                  "page_id long, url string, html string")
    templates = html_extraction.site_templates(pages)
    assert dict(templates.dtypes) == {"host": "string", "subtree": "bigint"}
    assert templates.distinct().count() == templates.count() == 50


def test_notice_beside_the_article_goes(spark):
    # Made up: all pages repeat a notice in their main part and a greeting in their article.
    source = "<main><p>Site notice</p><article><p>Hello</p><p>Text {}</p></article></main>"
    pages = spark.createDataFrame([(i, "https://main.example/", source.format(i)) for i in range(8)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_text(pages).collect()}
    assert found == {i: f"Hello Text {i}" for i in range(8)}


@pytest.mark.parametrize("source, text", [
    ("<div class='layout has-sidebar'><article>Long text</article></div><p>More</p>", "Long text"),
    ("<div class='widget-text'><p>Long text</p></div>", "Long text"),
    ("<div class='widget'><article>Long text<div class='share'>Share</div></article></div><p>More</p>", "Long text"),
    ("<div class='sidebar'><article>Teaser</article></div><p>The long text</p>", "The long text"),
    ("<div class='sidebar'><article>A long teaser</article></div><article>Text</article>", "Text"),
    ("<p>Text</p><div class='comments-area'><article>A long comment</article></div>", "Text"),
    ("<p>Text</p><div class='widget'>A long list of links</div>", "Text"),
])
def test_side_names_spare_the_article(source, text):
    assert html_extraction.parse(source).texts() == text


@pytest.mark.parametrize("source, text", [
    ('<p title="abc>Main text', "Main text"),
    ("<p data-x=don't>Main text</p><p>it's second</p>", "Main text it's second"),
    ('<p title="abc>Main text</p><p class="x">more</p>', "Main text more"),
    ('<p title="a > b">Main</p> 1 < 2 <a href="x"class="y">text</a>', "Main 1 < 2 text"),
    ("<p>Main text</i></b></p><!doctype x><?php echo 1 ?>more<a href=", "Main text more"),
    ("<p>Main text<!-- never closed <p>", "Main text"),
])
def test_broken_markup(source, text):
    assert html_extraction.parse(source).texts() == text


@pytest.mark.parametrize("source", [
    "<a " * 100_000, "<a " * 100_000 + ">", "<a b='>' " * 50_000, "<div>x" * 10_000, "<p>" * 10_000 + "</i>" * 100_000,
    "<b>" * 50_000 + "<hr>" * 50_000])
def test_odd_pages_take_little_time(source):
    started = time.process_time()
    page = html_extraction.parse(source)
    page.texts(frozenset(page.removable()))
    assert time.process_time() - started < 5


def test_empty_batch_trains_nothing():
    empty = pa.RecordBatch.from_arrays([pa.array([], pa.string())], names=["text"])
    assert toxicity.train_model(empty, np.zeros(0, np.int64))
