"""Payments seen through what they share: bursts of use and rings of linked cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions import columns as C
from tripwire.operators.components import components
from tripwire.sources.payments import fraud_base, payment_base

DAY = 86_400_000_000  # microseconds


def uses_before(df: DataFrame, key: str, time: str, counts: dict[str, Column], span: int = DAY) -> DataFrame:
    """Per key and time (an integer), sums of ``counts`` over the key's rows up to ``span`` before, equal times excluded.

    Rows are summed per instant first.  Every instant then enters the window of its own span of
    time and of the next, so that a key's rows spread over as many tasks as it has days.
    """
    instants = df.filter(F.col(key).isNotNull()).groupBy(key, time).agg(*[F.sum(c).alias(n) for n, c in counts.items()])
    slot = F.floor(F.col(time) / span)
    placed = instants.withColumn("_own", slot).withColumn("_slot", F.explode(F.array(slot, slot + 1)))
    before = Window.partitionBy(key, "_slot").orderBy(time).rangeBetween(-span, -1)
    summed = placed.select(key, time, "_own", "_slot", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in counts])
    return summed.filter("_own = _slot").drop("_own", "_slot")


def payment_velocity(spark: SparkSession, root: str) -> DataFrame:
    """How often each payment's card, mail and address were used in the 24 hours before it."""
    base = payment_base(spark, root).select(
        "txid", "card_id", "ip_id", F.when(C.usable_text("mail_id"), F.col("mail_id")).alias("mail_id"),
        F.unix_micros("creationdate").alias("at"), (F.col("simple_journal") == "Refused").cast("long").alias("refused"))
    one = F.lit(1).cast("long")
    out = base
    for key, counts in (("card_id", {"card_n": one, "card_refused": F.coalesce("refused", F.lit(0))}),
                        ("mail_id", {"mail_n": one}), ("ip_id", {"ip_n": one})):
        out = out.join(uses_before(base, key, "at", counts), [key, "at"], "left")
    return out.select("txid", "card_n", "card_refused", "mail_n", "ip_n")


PAYMENT_VELOCITY_SQL = """WITH base AS (
  SELECT DISTINCT txid, card_id, ip_id, creationdate, simple_journal = 'Refused' AS refused,
    CASE WHEN upper(trim(mail_id)) <> 'NA' THEN mail_id END AS mail_id
  FROM payments WHERE bin IS NOT NULL
)
SELECT txid, count(*) OVER (PARTITION BY card_id ORDER BY creationdate RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS card_n,
  count(*) FILTER (refused) OVER (PARTITION BY card_id ORDER BY creationdate RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS card_refused,
  CASE WHEN mail_id IS NOT NULL THEN count(*) OVER (PARTITION BY mail_id ORDER BY creationdate RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS mail_n,
  count(*) OVER (PARTITION BY ip_id ORDER BY creationdate RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS ip_n
FROM base"""


def linked_card_rings(spark: SparkSession, root: str) -> DataFrame:
    """Rings of cards tied together by shared mails or addresses, with the payments and frauds of the whole ring."""
    base = fraud_base(spark, root).select(
        "card_id", "label", "ip_id", F.when(C.usable_text("mail_id"), F.col("mail_id")).alias("mail_id"))
    cards = base.groupBy("card_id").agg(F.count("*").alias("n"), F.sum("label").alias("frauds"))
    shared = base.select("card_id", F.explode(F.array(
        F.struct(F.lit("ip").alias("kind"), F.col("ip_id").alias("id")),
        F.struct(F.lit("mail").alias("kind"), F.col("mail_id").alias("id")))).alias("what")).filter("what.id is not null").distinct()
    first = shared.groupBy("what").agg(F.min("card_id").alias("first"))  # one edge per use, not one per pair of cards
    edges = shared.join(first, "what").select(F.col("card_id").alias("u"), F.col("first").alias("v"))
    found = components(edges).withColumnsRenamed({"node": "card_id", "component": "ring"})
    ringed = cards.join(found, "card_id", "left").withColumn("ring", F.coalesce("ring", "card_id"))
    totals = ringed.groupBy("ring").agg(F.count("*").alias("n_cards"), F.sum("n").alias("n_payments"),
                                        F.sum("frauds").alias("n_fraud"))
    return ringed.select("card_id", "ring").join(totals, "ring").select("card_id", "ring", "n_cards", "n_payments", "n_fraud")
