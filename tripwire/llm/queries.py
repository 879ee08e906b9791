"""The text, page and vector jobs over whole tables: each takes (spark, data folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import bpe, collocations, decontaminate, language, licences, neardup, pages, pii, tokencount, toxicity
from tripwire.llm import vectors as vectors_
from tripwire.llm.batches import shared_sample
from tripwire.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes that they decode to."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    tokens = bpe.encode(docs, bpe.default_ranks()).drop("text", "token_starts")
    joined = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    tokens = tokens.withColumns({"n_tokens": F.size("token_ids").cast("long"), "ids_sha256": F.sha2(joined, 256)})
    return bpe.decode(tokens, bpe.default_ranks()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.Model:
    """Fit on labelled documents outside the held-out fifth; the character model counts all of ``docs``."""
    labels = read(spark, root, "labels").select("doc_id", "toxic").filter(held_out("doc_id", 5, 0) == F.lit(False))
    labels = shared_sample(labels.filter(F.col("toxic").isNotNull()), "doc_id", 8000)  # bounded, so the join can broadcast
    texts = docs.select("doc_id", "text")
    return toxicity.fit(texts, texts.join(F.broadcast(labels), "doc_id"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, marked where the document was kept from training."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, root))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the rows, by checksum of its key, that models don't learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(True))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of every document, named by its smallest doc_id."""
    return neardup.near_duplicates(read(spark, root, "documents"))


def contaminated() -> Column:
    """Whether a document shares at least a twentieth of its words with the benchmark."""
    return (F.size("hit_words") > 0) & (20 * F.size("hit_words") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items that these are from."""
    found = decontaminate.find_passages(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "removal_spans")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit(docs))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("personal_data", lambda s: s.base)
    counts = {f"n_{k}": F.size(F.filter(base, lambda s: s.kind == k)).cast("long") for k in pii.KINDS}
    return found.select("doc_id", *[c.alias(n) for n, c in counts.items()], F.sha2(named(base), 256).alias("base_sha256"),
                        named("personal_data").alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, marked where the document was kept from training."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out("doc_id", 4, 2))
    model = language.fit(docs.filter(~F.col("held_out")))
    return language.predict(docs.drop("lang"), model).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "ambiguous")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read(spark, root, "embeddings").select("vec_id", "embedding")
    return vectors_.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how much of the notice is there."""
    return licences.find_notices(read(spark, root, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.extract(read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 4096 tokens."""
    counted = tokencount.count_tokens(read(spark, root, "documents").select("doc_id", "text"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 4096).alias("over_limit"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language, with the counts behind their scores."""
    found = collocations.collocations(read(spark, root, "documents"))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), F.col("first_count").alias("l"),
                        F.col("second_count").alias("r"), F.col("lang_words").alias("n"), "score")
