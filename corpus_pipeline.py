"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, documents, folder of the tables) and returns the documents
that it keeps, with the same columns; the last returns token ids.  ``run`` writes every
stage as Parquet into the shared folder and reads it again, so that a lost executor costs
at most one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import bpe, decontaminate, neardup, pii, queries, toxicity
from tripwire.session import storage_root


def packed(docs: DataFrame) -> DataFrame:
    """The text, with all other columns in one, so that no operator can replace them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), "text")


def unpacked(judged: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again."""
    return judged.select([F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject.  Null and empty texts are judged as texts without words."""
    scored = toxicity.score(packed(docs), queries.toxicity_model(spark, docs, root))
    return unpacked(scored.filter(F.col("toxicity") < 0.5), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class, that of the smallest doc_id.

    Documents are told apart by id and text, so different texts under one id, or under none, are all kept.
    Documents with a null text stay; of those with an empty one, one stays.
    """
    return neardup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share less than a twentieth of their words with the benchmark, also those without words."""
    found = decontaminate.find_passages(packed(docs), queries.read(spark, root, "benchmark"))
    return unpacked(found.filter(~queries.contaminated()), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the kind of personal data in place of the data; null texts stay null.

    ``n_chars`` is counted anew.
    """
    found = pii.find_personal_data(packed(docs), pii.fit(docs)).withColumn("text", F.col("redacted"))
    return unpacked(found, docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    tokens = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.default_ranks())
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = queries.read(spark, root, "documents")
    folder = os.path.join(storage_root(spark), "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
