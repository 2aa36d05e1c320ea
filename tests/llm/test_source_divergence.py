"""Term shares of sources against a plain count in Python's own whole numbers. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from epilake.llm import source_divergence as module
from epilake.llm.source_divergence import source_divergence

DOCS = "lang string, source string, text string, item string"


def expected(rows: list[tuple], ranks: int = 200) -> Counter:
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text, _ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = Counter()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p, others = shares(counts[lang, source]), [s for k, s in groups if k == lang and s != source]
        far = lambda q, terms, p=p: sum((p[t] - q[t]) ** 2 // q[t] for t in terms)
        whole = shares(sum((counts[lang, s] for s in [source, *others]), Counter()))
        pairs = [(-far(shares(counts[lang, s]), kept), s.encode()) for s in others]
        terms = [(-far(whole, [t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:ranks])):
            out.update((lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("wort", "Ärger", "straße", "x", "漢", "AB") for b in "abcdefghijklmnop"]
    text = lambda n, k: " ".join(words[min(rng.randrange(len(words)), rng.randrange(len(words)) + k)] for _ in range(n))
    out = [(rng.choice(["en", "de"]), f"s{k}", text(rng.randrange(60), k), "clash") for k in range(6) for _ in range(20)]
    out += [("en", "s0", "a1b2 " * 20000 + text(20, 0), None), ("en", "empty", "12 34", None), ("fr", "s1", "un", None), ("fr", "s2", None, None)]
    return [*out, (None, None, "seul seul", None), *[(None, "s1", "Seul mot", None)] * 3, out[0], out[0]]


@pytest.mark.parametrize("small", [False, True], ids=["usual sizes", "many shards and rounds"])
def test_equals_plain_count(spark, rows, monkeypatch, small):
    if small:
        for name, value in {"SHARD": 10, "ROUND": 1500, "SLOTS": 50, "CELLS": 64}.items():
            monkeypatch.setattr(module, name, value)
    found = source_divergence(spark.createDataFrame(rows, DOCS).repartition(4), ranks=12)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    want = expected(rows, 12)
    assert Counter(map(tuple, found.collect())) == want
    assert {part for _, _, part, *_ in want} == {"pair", "term"}


def test_empty_table(spark, rows):
    assert source_divergence(spark.createDataFrame(rows, DOCS).limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits(spark):
    row = spark.range(1).selectExpr("1 + cast(1000000000 as decimal(10,0)) * (123456789012345678 + 1) div nullif(987654321098765432 + 5, 0) as p").first()
    assert row["p"] == 1 + 10**9 * 123456789012345679 // 987654321098765437
