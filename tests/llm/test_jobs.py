"""The columns that the corpus jobs derive from their operators, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from epilake.llm import jobs

sha = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
held_out = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(21)
    words = {"en": "the house stands near old river and tall trees", "de": "das haus steht nahe dem alten fluss und hohen bäumen"}
    text = lambda lang, n: " ".join(rng.choice(words[lang].split()) for _ in range(n))
    passage = " ".join(f"p{i}" for i in range(40))
    out: dict[int, str | None] = {i: text("en" if i % 2 else "de", 60) for i in range(40)}
    return out | {50: f"Start  here {passage}\nend", 51: passage, 52: None, 53: "", 54: "Häuser " * 1500, 55: "x <|endoftext|> y"}


@pytest.fixture(scope="module")
def folder(spark, texts) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = [(i, t, "en" if i % 2 else "de", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    items = [("b2", " ".join(f"P{i}" for i in range(5, 17))), ("b10", " ".join(f"p{i}" for i in range(20, 30))), ("b3", "not there")]
    vectors = [(i, [1.0, i / 100], i % 2) for i in range(60)]
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("benchmark", items, "item_id string, text string"),
        ("labels", [(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int"),
        ("embeddings", vectors, "vec_id long, embedding array<float>, label int"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


JOBS = [
    jobs.benchmark_contamination, jobs.repeated_passages, jobs.token_counts, jobs.encoded_documents, jobs.quality_scores, jobs.page_texts,
    jobs.document_quality, jobs.near_duplicate_classes, jobs.document_languages, jobs.training_negatives, jobs.diverging_sources, jobs.byte_pair_digests,
]


@pytest.fixture(scope="module")
def empty_folder(spark, folder) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("documents", "benchmark", "labels", "embeddings"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_pipeline_on_an_empty_table(spark, empty_folder):
    import corpus_pipeline

    assert corpus_pipeline.run(spark, empty_folder).collect() == []


def by_id(df) -> dict:
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_contaminated_items_are_named_by_a_digest(spark, folder, texts):
    found = by_id(jobs.benchmark_contamination(spark, folder))
    assert set(found) == set(texts)
    assert [(found[i].n_hit, found[i].n_items, found[i].items_sha256) for i in (50, 51)] == [(22, 2, sha("b10,b2"))] * 2
    assert {(r.n_hit, r.n_items, r.items_sha256, r.contaminated) for i, r in found.items() if i not in (50, 51)} == {(0, 0, sha(""), False)}


def test_kept_words_are_named_by_a_digest(spark, folder, texts):
    found = by_id(jobs.repeated_passages(spark, folder))
    assert (found[50].n_words, found[50].n_removed, found[50].kept_sha256) == (43, 40, sha("Start here end"))
    assert (found[54].n_removed, found[54].kept_sha256) == (1500, sha(""))
    assert found[0].kept_sha256 == sha(" ".join(re.findall(r"[^\x20\x09-\x0D]+", texts[0])))


def test_token_digests_and_limit(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts, digests = by_id(jobs.token_counts(spark, folder)), by_id(jobs.byte_pair_digests(spark, folder))
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (counts[i].n_bytes, counts[i].n_tokens, counts[i].over_limit) == (len((text or "").encode("utf-8")), len(ids), len(ids) > 1024)
        assert (digests[i].n_tokens, digests[i].ids_sha256, digests[i].decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(decoded))


def test_held_out_documents_and_predictions(spark, folder, texts):
    scores, langs = by_id(jobs.quality_scores(spark, folder)), by_id(jobs.document_languages(spark, folder))
    for i in texts:
        assert scores[i].held_out == langs[i].held_out == held_out(i)
        assert scores[i].predicted == (scores[i].score >= 0.5) and 0 <= scores[i].score <= 1 and 0 <= langs[i].score <= 1
    assert all(langs[i].lang_pred == ("en" if i % 2 else "de") for i in range(40))
    assert langs[52].lang_pred == langs[53].lang_pred == "und"


def test_negatives_of_moved_labels(spark, folder):
    found = jobs.training_negatives(spark, folder).collect()
    vectors = {i: (256, math.floor(256 * float(np.float32(i / 100)))) for i in range(60)}
    label = {i: (i % 2 + 1) % 10 if i % 7 == 0 else i % 2 for i in range(60)}
    want = []
    for anchor in (0, 50):
        score = {i: sum(a * b for a, b in zip(vectors[i], vectors[anchor])) for i in range(60) if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[anchor]][:5]:
            near = [i for i in order if label[i] != label[anchor] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            want += [(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(near, 1)]
    assert sorted(map(tuple, found)) == sorted(want) and want
    assert found[0].asDict().keys() == {"anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"}
