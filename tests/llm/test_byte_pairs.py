"""Ids and texts of the byte-level BPE against the library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from epilake.llm.byte_pairs import CHUNK, BytePairModel, BytePairs, chunk_ends
from epilake.llm.token_counts import TOKENIZER

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    odd = ["a", "don't", "'re", " ", "  ", "\n\n", "\t", "　", " ", "漢字", "ß", "é", "𝔘", "😀", "12", "—", "<|endoftext|>", "<|endof", "\x1c", "\x85"]
    mixed = ["".join(rng.choice(odd) + rng.choice(["", "", " ", "x"]) for _ in range(rng.randrange(900))) for _ in range(60)]
    mixed += [" ".join("".join(chr(rng.randrange(0x21, 0x260)) for _ in range(rng.randrange(1, 9))) for _ in range(2000)) for _ in range(3)]
    shared = " ".join(f"word{rng.randrange(50)}" for _ in range(3000))
    plain = [f"{rng.random()} {shared[rng.randrange(500):]}\n{rng.random()}" for _ in range(8)]
    runs = ["a" * 30_000, " " * 5_000 + "x", "ab" * 9_000, "漢" * 4_000, "x \n" * 4_000, "".join(chr(rng.randrange(0x21, 0x7F)) for _ in range(20_000))]
    return [*mixed, *plain, *runs, None, "", " ", "<|endof", "text|>", "<|endoftext|>", "<|endoftext|> <|endoftext|>", mixed[0]]


def test_equals_library(spark, texts):
    library = Tokenizer.from_file(PATH)
    pairs = BytePairs(spark)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    found = rows.select("id", pairs.encode("text").alias("ids")).select("*", pairs.decode("ids").alias("decoded"))
    rows = {r.id: r for r in found.collect()}
    for i, text in enumerate(texts):
        want = None if text is None else library.encode(text, add_special_tokens=False).ids
        assert rows[i].ids == want, text and text[:80]
        assert rows[i].decoded == (want and library.decode(want, skip_special_tokens=False)) or text == ""
        assert rows[i].decoded == text


def test_decodes_any_ids(spark):
    library, pairs = Tokenizer.from_file(PATH), BytePairs(spark)
    lists = [[random.Random(i).randrange(50_257) for _ in range(50)] for i in range(20)]
    found = spark.createDataFrame([(x,) for x in lists], "ids array<int>").select(pairs.decode("ids")).collect()
    assert [r[0] for r in found] == [library.decode(x, skip_special_tokens=False) for x in lists]
    odd = spark.createDataFrame([([-1, None, 64, 99_999],), (None,), ([],)], "ids array<int>").coalesce(1)
    assert [r[0] for r in odd.select(pairs.decode("ids")).collect()] == [library.decode([64]), None, ""]


def test_shared_chunks_are_encoded_once(texts):
    """A passage moved to another place has nearly all of its chunks in memory already."""
    with open(PATH, encoding="utf-8") as f:
        model = BytePairModel(f.read())
    passage = texts[63]
    model.encode(pa.array([passage]))
    before = len(model.chunks.recent)
    model.encode(pa.array(["A new start before it, " + passage]))
    assert before > len(passage) / CHUNK / 2
    assert len(model.chunks.recent) - before <= 4


def test_chunks_have_the_stated_mean_length():
    import numpy as np

    data = np.random.default_rng(1).integers(0x61, 0x7B, 1 << 20).astype(np.uint8)
    assert 0.8 < len(chunk_ends(data)) * CHUNK / len(data) < 1.25
