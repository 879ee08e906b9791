"""The stages on the documents: what each drops, and what stays."""

import corpus_pipeline
from tests.conftest import data_dir
from tripwire.llm import queries


def test_stages(spark):
    root = data_dir("sf0.01")
    docs = queries.read(spark, root, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).checkpoint()
        assert kept.schema.names == docs.schema.names
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        sizes.append(kept.count())
        docs = kept
    assert sizes == sorted(sizes, reverse=True) and sizes[3] == sizes[4] > 0.7 * sizes[0]
    assert queries.pii.base_spans(" ".join(r.text for r in docs.select("text").collect())) == []
    tokens = corpus_pipeline.encode_tokens(spark, docs, root)
    assert tokens.count() == sizes[4] and tokens.filter("n_tokens = 0").isEmpty()


def test_null_rows(spark):
    rows = [(None, "a b", None, None, 3), (1, None, None, None, None), (2, "", "en", "x", 0), (3, "", "en", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    root = data_dir("sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).checkpoint()
    assert docs.count() == 3


def test_no_text_and_no_column_is_lost(spark):
    """Ids that stand for several texts or are missing, and columns named like those that operators add."""
    a, b, c = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abc")
    rows = [(1, a), (1, b), (3, b + " more"), (None, c), (None, c), (5, None), (5, None), (1, a)]
    docs = spark.createDataFrame([(i, t, 7.0, "kept", [i or 0], "s", "d") for i, t in rows],
                                 "doc_id long, text string, toxicity double, items string, hit_words array<long>, _source string, digest string")
    docs = docs.selectExpr("*", "'en' lang", "'web' source", "cast(length(text) as long) n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, data_dir("sf0.001")).checkpoint()
        assert docs.columns == columns
    kept = docs.collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(1, a), (1, b), (0, c), (5, ""), (5, "")])
    assert {(r.toxicity, r["items"], r._source, r.digest, r.lang) for r in kept} == {(7.0, "kept", "s", "d", "en")}
    assert all(r.hit_words == [r.doc_id or 0] for r in kept)
