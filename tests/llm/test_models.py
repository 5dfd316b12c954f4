"""Toxicity, language model, subword pieces and article text."""

import itertools
import math
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payline.llm import language_model, main_text, pieces, toxicity
from tests.llm.conftest import rows


def ranked_right(scores, labels):
    good = [s for s, y in zip(scores, labels) if y]
    bad = [s for s, y in zip(scores, labels) if not y]
    return np.mean([(a > b) + (a == b) / 2 for a in good for b in bad])


def insults(spark, n=600):
    """Made-up texts, a third of them with a made-up insult."""
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("aeioulnrst"), 6)) for _ in range(300)]
    out = []
    for i in range(n):
        text = list(draw.choice(words, 40))
        if i % 3 == 0:
            text[int(draw.integers(40))] = str(draw.choice(["grobnik", "grobnikal", "Fleck"]))
        out.append((i, " ".join(text), int(i % 3 == 0)))
    return spark.createDataFrame(out, "doc_id long, text string, toxic int")


def test_toxicity_on_texts_not_learnt_from(spark, odd_docs):
    docs = insults(spark)
    held_out = F.col("doc_id") % 4 == 1
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").where(~held_out))
    scored = toxicity.toxicity_scores(docs.where(held_out), model).join(docs, "doc_id").collect()
    assert ranked_right([r.score for r in scored], [r.toxic for r in scored]) > 0.95
    odd = rows(toxicity.toxicity_scores(odd_docs, model))
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd.values())
    assert odd[0].score == odd[1].score
    assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns


def test_toxicity_without_two_kinds_of_labels(spark, odd_docs):
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, toxic int")
    for given, expected in ((labels, 1.0), (labels.limit(0), 0.0)):
        model = toxicity.fit_toxicity(odd_docs, given)
        assert {r.score for r in toxicity.toxicity_scores(odd_docs, model).collect()} == {expected}


def tokens(text):
    return (text or "").encode().lower().split() + ["end"]


def sequence_counts(texts):
    return Counter(tuple(t[k:k + n]) for t in texts for n in (1, 2, 3) for k in range(len(t) - n + 1))


def chance(counts, before, word):
    """Probability of a word after up to two others, by the definition of the smoothing."""
    total = sum(c for s, c in counts.items() if len(s) == 1)
    p = (counts[word,] + 0.1) / (total + 0.1 * (sum(len(s) == 1 for s in counts) + 1))
    for n in range(1, len(before) + 1):
        state = tuple(before[-n:])
        p = (counts[*state, word] + language_model.PRIOR * p) / (counts[state] + language_model.PRIOR)
    return p


@pytest.mark.parametrize("block_words, range_sequences", [(1_500_000, 3_000_000), (2_000, 5_000)])
def test_language_model(spark, table, odd_docs, monkeypatch, block_words, range_sequences):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(language_model, "RANGE_SEQUENCES", range_sequences)
    docs = table("documents")
    found = rows(language_model.score_documents(docs, F.col("doc_id") % 5 != 0))
    texts = {r.doc_id: tokens(r.text) for r in docs.collect()}
    counts = Counter(itertools.chain.from_iterable(t for i, t in texts.items() if i % 5))
    n, v = sum(counts.values()), len(counts)
    gain = 0.0
    assert set(found) == set(texts)
    for i, own in texts.items():
        got = found[i]
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert got.base_score == pytest.approx(base, rel=1e-9) and got.learnt == (i % 5 != 0)
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(own), sum(t in counts for t in own), n)
        gain += (got.score - got.base_score) * (i % 5 == 0)
    assert gain > 0
    odd = rows(language_model.score_documents(odd_docs, F.lit(True)))
    assert len(odd) == odd_docs.count() and odd[0].score == odd[1].score and odd[0].n_tokens == 1
    assert {r.score for r in language_model.score_documents(odd_docs, F.lit(None)).collect()} == {0.0}
    assert language_model.score_documents(odd_docs.limit(0), F.lit(True)).collect() == []


def test_language_model_scores_by_definition(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 8)
    texts = ["a b c a b", "b a b c", "A b  a", None, "c", "a b c a b", "a b d", "d d"]
    docs = spark.createDataFrame([(None if k == 4 else k // 2, t, k < 6) for k, t in enumerate(texts)],
                                 "doc_id long, text string, score boolean")
    counts = sequence_counts([tokens(t) for t in texts[:6]])
    expected = [sum(math.log10(chance(counts, own[max(k - 2, 0):k], w)) for k, w in enumerate(own)) for own in map(tokens, texts)]
    got = [r.score for r in language_model.score_documents(docs, F.col("score")).collect()]
    assert sorted(got) == pytest.approx(sorted(expected))
    known = [s[0] for s in counts if len(s) == 1]
    for before in ([], [b"a"], [b"a", b"b"], [b"d", b"a"]):
        assert sum(chance(counts, before, w) for w in [*known, b"never seen"]) == pytest.approx(1)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_round_trip(odd_docs, table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for docs in (odd_docs, table("documents")):
        for r in pieces.with_pieces(docs, path).collect():
            assert r.decoded == (r.text or "") and r.n_pieces == len(r.piece_ids)


def test_best_split_beats_every_other(vocabulary):
    splitter = pieces.Splitter(vocabulary)
    score = {p: vocabulary.scores[i] for i, p in enumerate(vocabulary.pieces) if vocabulary.scores[i] is not None}
    for word in (" internat", " naïve", "  x", " 中y", "\x00a"):
        text = word.encode()
        cost = lambda parts: sum(score.get(p, splitter.byte_score * len(p) if len(p.decode("utf-8", "replace")) == 1 and "�" not in p.decode("utf-8", "replace") else -math.inf) for p in parts)
        splits = ([text[a:b] for a, b in itertools.pairwise([0, *cuts, len(text)])]
                  for k in range(len(text)) for cuts in itertools.combinations(range(1, len(text)), k))
        ids = splitter.best_split(text)
        got = sum(splitter.byte_score if vocabulary.scores[i] is None else vocabulary.scores[i] for i in ids)
        assert got == pytest.approx(max(map(cost, splits)))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/x">menu</a></li></ul></nav><!-- ad --><div class="ad">Buy &amp; save</div>
%s<footer>&copy; host</footer></body></html>"""


def test_article_text(spark):
    article = "<article><h1>Head &amp; line</h1><p><b>Bold\n text.<br><p>Next <a href='#'>link</a>, end.</p><div class='comments'><p>first!</p></div></article>"
    notice = "<div><p>we use small files to remember you on this host always</p></div>"
    pages = [(1, "http://a.b/1", PAGE % article), (2, "http://a.b/2", PAGE % f"{notice}<p>Own words of page two</p>"),
             (3, "http://a.b/3", PAGE % f"<p>Page three</p>{notice}"), (4, "http://c.d/1", PAGE % notice),
             (5, None, None), (6, "x", "")]
    found = rows(main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert {i: r.text for i, r in found.items()} == {
        1: "Head & line\nBold text.\nNext link, end.", 2: "Own words of page two", 3: "Page three",
        4: "we use small files to remember you on this host always", 5: "", 6: ""}


def test_articles_in_wrappers_named_after_other_parts():
    for page, expected in (
            ('<div class="content-with-sidebar"><p>menu</p><article><p>Text</p></article></div>', ["Text"]),
            ('<article class="post comments-open"><p>Text</p><article class="comment">first!</article></article>', ["Text"]),
            ('<form id="search-page"><div role="main" class="no-sidebar">Text</div></form>', ["Text"]),
            ('<ol class="comment-list"><li><article>first!</article></li></ol>', []),
            ('<div class="ad"><article>Buy</article></div><aside><article>Other</article></aside>', [])):
        assert [t for kind, t in main_text.blocks(page) if kind == main_text.ARTICLE] == expected


@pytest.mark.parametrize("inner, expected", [
    ('<header class="entry-header"><h1>Title</h1></header><p>Text</p>', ["Title", "Text"]),
    ('<h2 id="related-work">Related work</h2><h2 id="search">Search</h2>', ["Related work", "Search"]),
    ('<p>See <a class="social" href="/x">our page</a> for more</p>', ["See our page for more"]),
    ('<section id="notice-periods"><p>Text</p></section><div class="share">Share</div>', ["Text"]),
    ('<div class="related-posts">Other</div><ul class="wide breadcrumb"><li>Home</li></ul><p>Text</p>', ["Text"]),
    ('<p>One <a href="/x>link</a> and "quoted" words</p><p title="a > b">Two</p>', ['One link and "quoted" words', "Two"]),
    ("<p class='a'id='b'>One</p><p title=\"it's\">Two</p><p title=it's>Three</p>", ["One", "Two", "Three"]),
])
def test_article_keeps_its_own_text(inner, expected):
    assert [t for kind, t in main_text.blocks(f"<nav>menu</nav><article>{inner}</article>") if kind == main_text.ARTICLE] == expected


@pytest.mark.parametrize("piece", ["<div>", "<div><p>x</b></i>", "<a ", '<a href="x>', "<b class='", "<ul><li>x</ol>", "<!-", "<script>"])
def test_broken_markup_takes_linear_time(piece):
    started = time.process_time()
    main_text.blocks(piece * 50_000)
    assert time.process_time() - started < 5


def test_article_text_beside_clashing_columns_and_without_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.b/1", "<article>Text</article>", "x", 1, None)],
                                  "page_id long, url string, html string, text string, id int, host string")
    assert main_text.main_text(pages).collect() == [(1, "http://a.b/1", "Text")]
    assert main_text.main_text(pages.limit(0)).collect() == []


def test_copies_of_a_page_and_menus_of_short_blocks(spark):
    menu = "".join(f"<div>{w}</div>" for w in "Home News Sport Money Travel Food Health About Contact".split())
    body = "<p>this made up report is stored twice and must stay whole in both</p>"
    mixed = "<div>we use small files to remember you here always %s</div>"
    pages = [(1, "http://a.b/1", menu + body), (2, "http://a.b/1?again", menu + body), (3, "http://a.b/3", menu + "<p>Other</p>"),
             (4, "http://c.d/1", mixed % "first"), (5, "http://c.d/2", mixed % "second")]
    found = rows(main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert {i: r.text for i, r in found.items()} == {1: body[3:-4], 2: body[3:-4], 3: "Other", 4: "first", 5: "second"}


def test_notices_inside_articles_are_found_by_the_other_articles_of_the_host(spark):
    # The notices and the reports are made up for the test.
    notice = "<div>Get our letter</div><div>every morning and</div><div>read more</div><p>this text was sent to you by the made up news desk of the host</p>"
    quoted = "<p>a sentence that half of all reports quote must stay in them</p>"
    own = [f"report {k} " + " ".join(f"word{k}x{n}" for n in range(40)) for k in range(12)]
    article = "<article><p>%s</p>%s%s</article>"
    pages = [(k, f"http://a.b/{k}", article % (own[k], quoted if k % 2 else "", notice)) for k in range(12)]
    # Copies of one report do not make its own words a notice, nor do nine articles.
    pages += [(100 + k, f"http://a.b/0?copy={k}", pages[0][2]) for k in range(60)]
    pages += [(200 + k, f"http://c.d/{k}", article % (own[k], "", notice)) for k in range(9)]
    found = rows(main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    whole = "\nGet our letter\nevery morning and\nread more\nthis text was sent to you by the made up news desk of the host"
    expected = {k: own[k] + ("\n" + quoted[3:-4] if k % 2 else "") for k in range(12)}
    expected |= {100 + k: own[0] for k in range(60)} | {200 + k: own[k] + whole for k in range(9)}
    assert {i: r.text for i, r in found.items()} == expected
