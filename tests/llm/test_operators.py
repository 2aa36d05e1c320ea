"""Each corpus operator against a brute-force version or the library it stands for, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epilake.llm import near_duplicates as near
from epilake.llm.components import components
from epilake.llm.contamination import mark_contamination
from epilake.llm.html_text import page_text
from epilake.llm.languages import language, train_language_model
from epilake.llm.line_quality import apply_quality_rules
from epilake.llm.quality_model import quality_score, train_quality_model
from epilake.llm.repeats import remove_repeats
from epilake.llm.sentence_pieces import SentencePieces
from epilake.llm.token_counts import count_tokens
from epilake.llm.url_lists import judge_captures

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(7)
    shared, long_line = sentence(rng, 60), sentence(rng, 3000)
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += [f"{sentence(rng, 20)}\n{shared} {sentence(rng, 9)}" for _ in range(5)]
    texts += [texts[0], texts[41], None, "", " \n\t ", "one", long_line, "é ü ñ 漢字 😀", "a b c " * 40, "x\r\ny\x0bz"]
    out = [(i, t, "en" if i % 2 else "de", "host" if i % 3 else None, "clash") for i, t in enumerate(texts)]
    return [*out, out[3], out[40], (None, shared, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, rows):
    count = Counter(tuple(w[i : i + 35]) for _, t, *_ in rows for w in [split(t)] for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, gone = split(text), set()
        for i in range(len(words) - 34):
            if count[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        expected[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(split(r.text))) for r in found) == expected
    assert sum(r.n_removed > 0 for r in found) >= 8
    assert remove_repeats(docs.limit(0)).count() == 0


def test_contamination(spark, docs, rows):
    word = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    passage = rows[41][1].split("\n")[1]
    items = [(1, passage.upper()), (10, "One"), (2, rows[5][1]), (3, None), (4, "..."), (None, "w1 w2"), (1, passage.upper()), (5, "É ü ñ")]
    windows = defaultdict(set)
    for item, text in items:
        words = word(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, hit, ids = word(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if met := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    ids |= {str(x) for x in met if x is not None}
        expected[doc_id, len(words), len(hit), tuple(sorted(ids))] += 1
    found = mark_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect()) == expected
    nothing = mark_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert nothing.where("contaminated or n_hit > 0").count() == 0


def test_token_counts_equal_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = spark.createDataFrame([(100, "it's  we'll\n\n 'sup <|endoftext|>x<|endoftext|>"), (101, "\t\tڳ٣ ½!?' s")], "doc_id long, text string")
    found = count_tokens(docs.select("doc_id", "text").union(odd)).collect()
    assert len(found) == docs.count() + 2
    assert all(r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False)) for r in found)


def test_sentence_pieces_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(3)
    texts = ["".join(rng.choice("  \n\tabesthinrTHE.,'é漢1😀") for _ in range(rng.randrange(50))) for _ in range(300)] + ["ab" * 700, " " * 50]
    both = docs.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    pieces = SentencePieces(spark)
    found = both.withColumn("ids", pieces.encode("text")).withColumn("back", pieces.decode("ids")).collect()
    assert all(r.ids == (None if r.text is None else library.encode(r.text)) and r.back == r.text for r in found)
    at_once = both.select("text", pieces.round_trip("text").alias("coded")).select("text", "coded.ids", "coded.decoded")
    plain = docs.select(pieces.round_trip("text").alias("coded")).select("coded.ids", "coded.decoded")
    assert plain._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(map(repr, map(tuple, at_once.collect()))) == sorted(repr((r.text, r.ids, r.back)) for r in found)


def test_near_duplicates(spark, docs, rows):
    rng = random.Random(5)
    base = sentence(rng, 300, 10_000).split()
    copies = [(200 + i, " ".join([*base[: 20 * i], "new", *base[20 * i + 1 :]])) for i in range(8)]
    other = [(300, " ".join(base[:150])), (301, sentence(rng, 300, 10_000))]
    both = docs.select("doc_id", "text").union(spark.createDataFrame([*copies, *other], "doc_id long, text string"))
    found = near.near_duplicates(both).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(rows) + 10
    assert {classes[i] for i, _ in copies} == {200}
    assert classes[300] == 300 and classes[301] == 301
    assert classes[45] == 0 and classes[47] == 47 and classes[48] == 48  # a copy, a null text and an empty one
    assert near.near_duplicates(both.limit(0)).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    rng = random.Random(8)
    template = sentence(rng, 700, 100_000)
    pages = []
    for i in range(0, 240, 2):
        own = sentence(rng, 49, 100_000).split()
        pages += [(i, f"{template} {' '.join(own)}"), (i + 1, f"{template} {' '.join(own[:9])} {sentence(rng, 40, 100_000)}")]
    table = spark.createDataFrame(pages, "doc_id long, text string")
    weights = near.shingle_weights(table.select("text"))
    texts = pa.array([t for _, t in pages])
    alike = lambda i, j: near.weighted_jaccard(texts.take(pa.array(i)), texts.take(pa.array(j)), weights)
    even = list(range(0, 240, 2))
    assert alike(even, [i + 1 for i in even]).min() >= 0.8 > alike(even, [(i + 3) % 240 for i in even]).max()
    found = {r.doc_id: r.class_id for r in near.near_duplicates(table).collect()}
    assert found == {i: i - i % 2 for i in range(240)}


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 49), (49, 48), (60, 60), (48, 50), (None, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {48: 48, 49: 48, 50: 48}


def test_quality_rules(spark, docs, rows):
    found = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert len(found) == len({r[0] for r in rows})
    for doc_id, text, *_ in rows:
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        seen, again = Counter(zip(words, words[1:], words[2:], strict=False)), set()
        for i, three in enumerate(zip(words, words[1:], words[2:], strict=False)):
            if seen[three] > 1:
                again.update((i, i + 1, i + 2))
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)
        )
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
    rng = random.Random(9)
    menu = " ".join(f"menu{i}" for i in range(60))
    pages = [(i, f"{menu}\n{sentence(rng, 10, 9999)}", "a") for i in range(30)] + [(99, f"{menu}\n{sentence(rng, 99, 9999)}", "b")]
    judged = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert not any(judged[i].kept or "menu1" in judged[i].text for i in range(30))
    assert judged[99].kept and judged[99].text == pages[-1][1]


def test_common_lines_are_the_same_for_a_host_ten_times_as_large(spark):
    """Of each 60 pages, 12 have a long notice, 3 a disclaimer and all one short line; only the long notice costs a page its place."""
    rng, letters = random.Random(12), str.maketrans("0123456789", "abcdefghij")  # digits don't tell lines apart
    notice, rare, short = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("notice", 80), ("rare", 80), ("short", 3)))
    body = lambda i: "\n".join([short, *[notice] * (i % 5 == 0), *[rare] * (i % 20 == 1), sentence(rng, 20 if i % 5 == 0 else 60, 9999).translate(letters)])
    verdicts = []
    for size in (60, 600):
        table = spark.createDataFrame([(i, body(i), "a") for i in range(size)], "doc_id long, text string, source string")
        found = {r.doc_id: r for r in apply_quality_rules(table).collect()}
        assert not any("short1" in r.text or "notice1" in r.text for r in found.values())
        assert all(("rare1" in r.text) == (i % 20 == 1) and not r.base_failed for i, r in found.items())
        verdicts.append([found[i].kept for i in range(60)])
    assert verdicts[0] == verdicts[1] == [i % 5 != 0 for i in range(60)]


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(1)
    texts = [(i, sentence(rng, 60, 9999) if i % 2 else " !! ".join(sentence(rng, 60, 9999).split()), i % 2) for i in range(300)]
    table = spark.createDataFrame([*texts, (900, None, 1), (901, "", None)], "doc_id long, text string, label int")
    weights = train_quality_model(table, table.where("doc_id < 200").select("doc_id", "label"))
    scores = {r.doc_id: r.s for r in table.select("doc_id", quality_score(table, weights).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in texts)
    assert 0 <= scores[900] == scores[901] <= 1
    untrained = train_quality_model(table, table.limit(0))
    assert {r[0] for r in table.select(quality_score(table, untrained)).collect()} == {0.5}


def test_languages(spark):
    rng = random.Random(2)
    words = {"aa": "kato miru sen tora hiko", "bb": "wroxt glimp strand florp quend", "cc": "élu çava où même forêt"}
    text = lambda lang: " ".join(rng.choice(words[lang].split()) for _ in range(30))
    table = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate([*words] * 40)], "doc_id long, text string, lang string")
    model = train_language_model(table.where("doc_id < 60"))
    found = table.select("lang", language(table, model).alias("f")).collect()
    assert all(r.f.lang == r.lang and not r.f.rejected for r in found)
    assert (train_language_model(table, rows=5).weights == train_language_model(table).weights).all()
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",), ("漢字漢字",)], "text string")
    assert [(r.f.lang == "und", r.f.rejected) for r in odd.select(language(odd, model).alias("f")).collect()] == [(True, True)] * 3 + [(False, True)]


def test_page_text():
    page = """<html><head><title>T</title><script>var a = "<p>x</p>";</script></head><body><nav><a href="/">Home</a> <a>News</a></nav>
    <div class="cookie-notice">We use cookies to make this site work well for every reader who comes here.</div>
    <article><h1>A  title</h1><p>One &amp; <b>t</b>wo&nbsp;words.</p><p>Short.</p><section class="comments"><p>I like it a lot.</p></section></article>
    <footer>&copy; somebody</footer></body></html>"""
    assert page_text(page) == "A title One & two words. Short."
    own = "One sentence of the article that is long enough to be told from a menu."
    assert page_text(f"<head><title>T</title><body><article><p>{own}</p></article>") == own
    assert page_text(f'<body><svg class="x" /><article><p>{own}</p></article>') == own
    wrapped = f'<div class="content-sidebar-wrap"><main><p>{own}</p></main><div class="sidebar"><p>{own}</p></div></div>'
    assert page_text(wrapped) == own
    assert page_text(None) == page_text("") == page_text("<nav><a>x</a></nav>") == ""


OWN = "One sentence of the article that is long enough to be told from a menu."
LONG = " ".join(f"word{i}" for i in range(40))


@pytest.mark.parametrize("page", [
    "<body><form id=x><nav><a>Home</a></nav><article><p>{own}</p><p>{long}</p></article></form></body>",
    "<body><form><nav><a>Home</a></nav><div><p>{own}</p><p>{long}</p></div></form></body>",
    '<html class="no-menu"><body><nav><a>Home</a></nav><p>{own}</p><p>{long}</p></body></html>',
    '<body><div class="has-sidebar"><p>{own}</p><p>{long}</p></div><div class="sidebar"><p>Read this too</p></div></body>',
    '<body><article><p>{own}</p><p class="share">{long}</p><p class="share">Share this</p></article>',
    "<body><form><p>Search the site for words</p></form><article><p>{own}</p><p>{long}</p></article>",
])
def test_page_text_keeps_articles_in_forms_and_marked_elements(page):
    assert page_text(page.format(own=OWN, long=LONG)) == f"{OWN} {LONG}"


@pytest.mark.parametrize("broken", ["<a ", '<a "', "<a '\">", "<!-", "<svg "])
def test_page_text_of_a_long_broken_page_takes_seconds(broken):
    start = time.monotonic()
    page_text(broken * (5_000_000 // len(broken)))
    page_text(broken * (5_000_000 // len(broken)) + ">")
    assert time.monotonic() - start < 30


def test_contamination_lowers_ascii_letters_only(spark):
    """The capital sigma has two small forms, which depend on the letters after it."""
    text = "Ο ΝΟΜΟΣ.ΑΥΤΟΣ ΙΣΧΥΕΙ For All"
    docs = spark.createDataFrame([(1, text, "x", "y"), (2, text.lower(), "x", "y")], "doc_id long, text string, candidates string, met string")
    found = mark_contamination(docs, spark.createDataFrame([(7, text)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_hit, r.item_ids, r.candidates, r.met) for r in found} == {1: (6, ["7"], "x", "y"), 2: (0, [], "x", "y")}


def test_url_lists(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("bad.org", "block", day(5)), ("bad.org", "remove", day(10)), ("ok.bad.org", "allow", day(6)), ("bad.org", "allow", day(5)), (None, "block", day(1))]
    urls = [("http://www.bad.org/x", 4), ("http://u@WWW.bad.org:80/", 5), ("http://bad.org", 9), ("http://bad.org", 10), ("https://a.ok.bad.org?q", 7), ("http://notbad.org", 7), (None, 7), ("junk", 7), ("http://u@x@bad.org/x@y", 6)]
    table = spark.createDataFrame([(i, u, day(n), "clash") for i, (u, n) in enumerate(urls)], "i int, url string, fetched_at timestamp, entry string")
    found = judge_captures(table.union(table.limit(1)), spark.createDataFrame(entries, "domain string, action string, listed_at timestamp"))
    assert sorted((r.i, r.blocked) for r in found.collect()) == sorted([(0, False), (0, False), (1, True), (2, True), (3, False), (4, False), (5, False), (6, False), (7, False), (8, True)])


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    assert 0 < out.count() <= 200 and out.where(~F.col("decodes")).count() == 0


def test_pipeline_keeps_documents_without_id_or_language(spark):
    import corpus_pipeline

    one, two = sentence(random.Random(1), 50), sentence(random.Random(2), 50)
    rows = [(1, one, None), (None, one, None), (None, two, None), (None, two, None), (2, "12 34", None), (None, None, None)]
    known = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, known, "").collect()
    assert {(r.doc_id, r.text) for r in found} == {(1, one), (None, two)} and len(found) == 2


def test_weighted_jaccard_of_equal_and_disjoint_texts():
    import numpy as np

    left, right = pa.array(["a b c d e f g", "a b c", "x"]), pa.array(["a b c d e f g", "a b c d e", None])
    assert near.weighted_jaccard(left, right, np.ones(near.CELLS, np.float32)).tolist() == [1.0, 0.0, 0.0]


def test_samples_agree_as_often_as_the_texts_are_alike():
    import numpy as np

    draw = np.random.default_rng(4)
    prints = np.unique(draw.integers(0, 1 << 63, 410_000).astype(np.uint64))
    sample = lambda part, weight: near.samples(np.zeros(len(part), dtype=np.int64), part, weight, 1)[0]
    ones = np.ones(200_000, np.float32)
    assert not (sample(prints[:200_000], ones) == sample(prints[200_000:400_000], ones)).any()
    agreed = []
    for i in range(0, 200_000, 1000):
        part = prints[i : i + 1000]
        left, right = draw.choice([0.5, 0.7, 1, 2], (2, 1000)).astype(np.float32)
        agreed.append((sample(part, left) == sample(part, right)).mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum())
    assert abs(np.mean(agreed)) < 0.015
