"""Hard negatives against a comparison of every anchor with every row. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from epilake.llm import hard_negatives as module
from epilake.llm.hard_negatives import hard_negatives, inner_products

ROWS = "id long, label int, vector array<float>, score string"


def expected(rows: list[tuple], is_anchor) -> list[tuple]:
    good = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, label, own in {r[0]: r for r in good if is_anchor(r[0])}.values():
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, k) for i, k, v in good if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(s, i) for s, i, k in scores if k != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    out = [(i - 20, rng.randrange(3), [rng.uniform(-0.5, 1) for _ in range(6)], "clash") for i in range(150)]
    out += [(200 + i, i % 2, out[30][2], None) for i in range(40)]  # copies: ties
    odd = [[], None, [None, 1.0], [float("nan")] * 6, [float("inf")] * 6, [0.3, 0.9], [0.0] * 6, [-1.0] * 6]
    out += [(300 + i, 1, v, None) for i, v in enumerate(odd)]
    return [*out, (None, 1, out[0][2], None), (400, None, out[0][2], None)]


def test_equals_full_comparison(spark, rows, monkeypatch):
    monkeypatch.setattr(module, "CHUNK", 8)
    table = spark.createDataFrame(rows, ROWS).repartition(5)
    found = hard_negatives(table, table.where("id % 10 = 0"))
    want = expected(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found.collect())) == want
    assert len(want) > 100
    assert found.schema.simpleString().startswith("struct<anchor_id:bigint,positive_id:bigint,rank:int,")


def test_comparisons_are_spread_over_all_partitions(spark, rows):
    table = module._usable(spark.createDataFrame(rows, ROWS).repartition(5))
    blocks = table.mapInArrow(lambda batches: (module._packed(b, 256) for b in batches if len(b)), "block binary")
    cells = module._cells(blocks, table.where("id % 10 = 0"), 256)
    assert cells.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_empty_tables(spark, rows):
    table = spark.createDataFrame(rows, ROWS)
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hard_negatives(table, table.limit(0)).count() == 0
    assert hard_negatives(table.where("id = 0"), table.where("id = 0")).count() == 0


def test_repeated_rows_count_each_time(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9])], "id long, label int, vector array<double>")
    found = hard_negatives(table, table.where("id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 58880)] * 2


@pytest.mark.parametrize("size", [10, 1 << 20, 1 << 40])
def test_scores_are_exact(size):
    rng = random.Random(size)
    a, b = ([[float(rng.randrange(-size, size)) for _ in range(5)] for _ in range(4)] for _ in range(2))
    want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    limit = 1 << 62
    assert inner_products(np.array(a), np.array(b)).tolist() == [[max(-limit, min(limit, s)) for s in row] for row in want]
