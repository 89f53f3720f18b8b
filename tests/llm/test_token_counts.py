"""Token counts against the tokenizer run on whole texts. All texts are made up."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from loanscope.llm import token_counts

SIGNS = ["a", "b", " ", "  ", "▁", "\n", "\r", "the", " the", "1", "é", "漢", "😀", "\t", "<s>", "</s>", "<unk>", "\x00", "<0x0A>", ".", "hello", "'", " ", "​"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts(model):
    rng = random.Random(1)
    some = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 14))) for _ in range(3000)] + ["", " ", "   ", "a ", " ▁", "▁ ", "x" * 50_000, "ab1\n" * 20_000]
    return dict(zip(some, map(len, SentencePieceProcessor(model_file=model).encode(some))))


@pytest.mark.parametrize("long_stretch", [5, 20_000])
def test_equals_encoding_whole_texts(model, texts, long_stretch, monkeypatch):
    monkeypatch.setattr(token_counts, "LONG_STRETCH", long_stretch)
    token_counts._counter.cache_clear()
    assert token_counts.text_tokens(pa.array(texts), model).tolist() == list(texts.values())


def test_counts_every_document(spark, model, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, None, "clash"), (3, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    result = token_counts.count_tokens(df.repartition(3), model, limit=10)
    assert result.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    want = [(i, len((t or "").encode()), n := texts[t or ""], n > 10) for i, t, _ in rows]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(want, key=repr)
    assert token_counts.count_tokens(df.limit(0), model).count() == 0
