"""Token counts agree with the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tripwire.llm import queries, tokencount


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokencount.default_model())


def invented_texts(library, seed=5):
    """Texts made up for the test: blanks in a row, scripts without blanks, signs, and pieces strung together."""
    draw = random.Random(seed)
    alphabets = ["ab", "the quick ", "日本語の中文的 ", "    x", "\n\t a", "éèü ß", "😀①a", "▁ <s>", "abcdefghijklmnopqrstuvwxyz", "= -_*"]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(library.id_to_piece(draw.randint(259, 31999)) for _ in range(draw.randint(1, 40))) for _ in range(500)]
    return texts + ["", None, " ", "a" * 5000, " " * 3000 + "x", "ab" * 9999, "<s></s><unk><0x0A>", "word " * 50_000]


def test_counts_match_library(spark, library):
    texts = invented_texts(library)
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, text string, n_bytes string")
    counted = tokencount.count_tokens(rows).collect()
    assert {r.id: r.n_tokens for r in counted} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert {r.n_bytes for r in counted} == {"kept"}


def test_counts_of_no_rows(spark):
    assert tokencount.count_tokens(spark.createDataFrame([], "text string")).collect() == []


def test_document_counts(spark, small_root, library):
    texts = {r.doc_id: r.text or "" for r in queries.read(spark, small_root, "documents").collect()}
    rows = queries.token_counts(spark, small_root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = len(library.encode(texts[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), expected, expected > 4096)


def test_unsupported_model_is_refused():
    with pytest.raises(Exception):
        tokencount.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
