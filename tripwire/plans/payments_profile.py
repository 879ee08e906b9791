"""Payment profiling jobs: where fraud concentrates and what the base looks like.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
``payments`` table; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions import columns as C
from tripwire.operators import profile
from tripwire.operators.ordering import positions
from tripwire.sources.payments import PAYMENT_COLUMNS, fraud_base, ingest_payments, payment_base, usable_base

# Shared SQL fragments: the de-duplicated base with an issuer id, and UTC calendar fields.
_BASE_SQL = """base AS (
  SELECT DISTINCT * FROM payments WHERE bin IS NOT NULL
), cal AS (
  SELECT *,
    CAST(floor(epoch(creationdate)) AS BIGINT) AS epoch_s,
    CAST((CAST(floor(epoch(creationdate)) AS BIGINT) % 86400) // 3600 AS INTEGER) AS creation_hour,
    CAST(isodow(CAST(creationdate AT TIME ZONE 'UTC' AS DATE)) - 1 AS INTEGER) AS creation_weekday,
    CAST(day(CAST(creationdate AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS creation_day,
    CAST(month(CAST(creationdate AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS creation_month,
    CAST(year(CAST(creationdate AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS creation_year,
    CAST(creationdate AT TIME ZONE 'UTC' AS DATE) AS creation_date,
    CAST(CASE WHEN cvcresponsecode > 3 THEN 3 ELSE cvcresponsecode END AS INTEGER) AS cvc_code,
    CASE WHEN simple_journal = 'Chargeback' THEN 1 ELSE 0 END AS fraud
  FROM base
)"""


def _prefixed_sql(col: str, prefix: str) -> str:
    n = len(prefix) + 1
    return (f"CASE WHEN {col} IS NOT NULL AND upper(trim({col})) <> 'NA' AND starts_with({col}, '{prefix}') "
            f"AND regexp_matches(trim(substr({col}, {n})), '^[+-]?[0-9]{{1,18}}$') "
            f"THEN CAST(trim(substr({col}, {n})) AS BIGINT) END")


def payments_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payments: one row per txid with an issuer id, label, calendar and numeric ids.

    The table is stored in the shared folder on first use and reused by the
    other payment jobs.
    """
    return ingest_payments(spark, root).select(*PAYMENT_COLUMNS)


PAYMENTS_INGEST_SQL = f"""WITH {_BASE_SQL}
SELECT txid, bookingdate, issuercountrycode, txvariantcode, bin AS card_issuer_identifier,
  CAST(amount AS BIGINT) AS amount, currencycode, shoppercountrycode, shopperinteraction, simple_journal,
  cardverificationcodesupplied, cvc_code, creationdate, accountcode, mail_id, ip_id, card_id,
  CAST(CASE simple_journal WHEN 'Chargeback' THEN 1 WHEN 'Settled' THEN 0 WHEN 'Refused' THEN 2 END AS INTEGER) AS label,
  creation_hour, creation_weekday, creation_day, creation_month, creation_year, creation_date,
  epoch_s AS creation_epoch,
  {_prefixed_sql('mail_id', 'email')} AS mail_num,
  {_prefixed_sql('ip_id', 'ip')} AS ip_num,
  {_prefixed_sql('card_id', 'card')} AS card_num
FROM cal"""


def fraud_hour_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Which UTC hours of the day have the highest fraud rate (Refused payments excluded).

    The ranking window runs over at most 24 aggregated rows.
    """
    base = fraud_base(spark, root)
    hours = base.groupBy(F.col("creation_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("label").cast("bigint").alias("n_fraud"))
    hours = hours.withColumn("fraud_rate", C.safe_ratio("n_fraud", "n_rows"))
    w = Window.orderBy(F.desc("fraud_rate"), F.asc("hour"))
    return hours.withColumn("rank", F.row_number().over(w).cast("int"))


FRAUD_HOUR_RANKING_SQL = f"""WITH {_BASE_SQL},
h AS (SELECT creation_hour AS hour, count(*) AS n_rows, sum(fraud)::BIGINT AS n_fraud
      FROM cal WHERE simple_journal <> 'Refused' GROUP BY 1)
SELECT hour, n_rows, n_fraud, n_fraud / n_rows AS fraud_rate,
  CAST(row_number() OVER (ORDER BY n_fraud / n_rows DESC, hour) AS INTEGER) AS rank FROM h"""


def fraud_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payments per value of each descriptive dimension (all outcomes)."""
    base = payment_base(spark, root)
    dims = {d: d for d in ("issuercountrycode", "txvariantcode", "creation_weekday", "creation_day",
                           "creation_hour", "card_id")}
    return profile.value_counts(base, dims)


FRAUD_VALUE_COUNTS_SQL = f"""WITH {_BASE_SQL},
u AS (
  SELECT 'issuercountrycode' AS dimension, issuercountrycode AS value FROM cal
  UNION ALL SELECT 'txvariantcode', txvariantcode FROM cal
  UNION ALL SELECT 'creation_weekday', CAST(creation_weekday AS VARCHAR) FROM cal
  UNION ALL SELECT 'creation_day', CAST(creation_day AS VARCHAR) FROM cal
  UNION ALL SELECT 'creation_hour', CAST(creation_hour AS VARCHAR) FROM cal
  UNION ALL SELECT 'card_id', card_id FROM cal)
SELECT dimension, value, count(*) AS n FROM u WHERE value IS NOT NULL GROUP BY 1, 2"""


def fraud_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Payments per outcome and their share of the base: how rare fraud is."""
    return profile.class_balance(payment_base(spark, root), "simple_journal")


FRAUD_CLASS_BALANCE_SQL = f"""WITH {_BASE_SQL}
SELECT simple_journal, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM base GROUP BY 1"""

FRAUD_DIMENSIONS = ("issuercountrycode", "shoppercountrycode", "txvariantcode", "currencycode",
                    "shopperinteraction", "accountcode", "cvc_code", "creation_hour", "creation_weekday",
                    "creation_day", "creation_month")


def fraud_rate_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate per value of each dimension, ranked within the dimension; fraud-free values omitted."""
    base = fraud_base(spark, root)
    out = profile.rate_by(base, {d: d for d in FRAUD_DIMENSIONS}, "label")
    return out.select("dimension", "value", "n_rows", "n_fraud", "fraud_rate", "rank")


FRAUD_RATE_BY_DIMENSION_SQL = f"""WITH {_BASE_SQL},
f AS (SELECT * FROM cal WHERE simple_journal <> 'Refused'),
u AS ({' UNION ALL '.join(f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, fraud FROM f"
                          for d in FRAUD_DIMENSIONS)}),
a AS (SELECT dimension, value, count(*) AS n_rows, sum(fraud)::BIGINT AS n_fraud FROM u
      WHERE value IS NOT NULL GROUP BY 1, 2 HAVING sum(fraud) > 0)
SELECT dimension, value, n_rows, n_fraud, n_fraud / n_rows AS fraud_rate,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY n_fraud / n_rows DESC, n_fraud DESC,
       value COLLATE "C") AS INTEGER) AS rank
FROM a"""


def amount_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of payment amounts (minor units) per outcome."""
    base = payment_base(spark, root).withColumn("amount", F.col("amount").cast("double"))
    out = profile.box_stats(base, "simple_journal", "amount")
    return out.select("simple_journal", "n", "min_amount", "q1", "median", "q3", "max_amount",
                      "lower_whisker", "upper_whisker", "n_outliers")


AMOUNT_BOX_STATS_SQL = f"""WITH {_BASE_SQL},
q AS (SELECT simple_journal, count(*) AS n, min(amount) AS min_amount, max(amount) AS max_amount,
        quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
        quantile_cont(amount, 0.75) AS q3 FROM base GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.simple_journal, n, min_amount, q1, median, q3, max_amount,
  min(b.amount) FILTER (WHERE b.amount >= lo) AS lower_whisker,
  max(b.amount) FILTER (WHERE b.amount <= hi) AS upper_whisker,
  count(*) FILTER (WHERE b.amount < lo OR b.amount > hi) AS n_outliers
FROM f JOIN base b ON b.simple_journal = f.simple_journal
GROUP BY ALL"""


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Usable payments and frauds per UTC creation date."""
    base = usable_base(spark, root).withColumn("fraud", C.is_fraud("simple_journal"))
    return profile.daily_counts(base, "creation_date", "fraud")


_USABLE_SQL = "simple_journal <> 'Refused' AND mail_id IS NOT NULL AND upper(trim(mail_id)) <> 'NA'"

DAILY_VOLUME_SQL = f"""WITH {_BASE_SQL}
SELECT creation_date, count(*) AS n, sum(fraud)::BIGINT AS n_fraud FROM cal WHERE {_USABLE_SQL} GROUP BY 1"""


def card_history(spark: SparkSession, root: str) -> DataFrame:
    """Each card's payments in time order (ties by txid), with counts and first and last use.

    One output row holds a card's whole history, as the report asks; the
    per-card lists are built with partial (map-side) aggregation.
    """
    base = usable_base(spark, root)
    agg = base.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sort_array(F.collect_list(F.struct("creationdate", "txid", F.col("amount").cast("double").alias("amount"))))
        .alias("_h"),
        F.min("creationdate").alias("first_seen"), F.max("creationdate").alias("last_seen"),
        F.sum(C.is_fraud("simple_journal")).cast("bigint").alias("n_fraud"))
    return agg.select("card_id", "n_tx", F.col("_h.txid").alias("txids"), F.col("_h.amount").alias("amounts"),
                      "first_seen", "last_seen", "n_fraud")


CARD_HISTORY_SQL = f"""WITH {_BASE_SQL}
SELECT card_id, count(*) AS n_tx, list(txid ORDER BY creationdate, txid) AS txids,
  list(CAST(amount AS DOUBLE) ORDER BY creationdate, txid) AS amounts,
  min(creationdate) AS first_seen, max(creationdate) AS last_seen, sum(fraud)::BIGINT AS n_fraud
FROM cal WHERE {_USABLE_SQL} GROUP BY 1"""


def card_feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each numeric payment feature per card: a per-card profile."""
    base = usable_base(spark, root)
    return base.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.avg("card_issuer_identifier").alias("mean_issuer_id"),
        F.avg(F.col("cvc_code").cast("double")).alias("mean_cvc_code"),
        F.avg(F.col("creation_hour").cast("double")).alias("mean_hour"),
        F.avg(C.is_fraud("simple_journal").cast("double")).alias("mean_label"))


CARD_FEATURE_MEANS_SQL = f"""WITH {_BASE_SQL}
SELECT card_id, count(*) AS n_tx, avg(CAST(amount AS BIGINT)::DOUBLE) AS mean_amount, avg(bin) AS mean_issuer_id,
  avg(cvc_code::DOUBLE) AS mean_cvc_code, avg(creation_hour::DOUBLE) AS mean_hour, avg(fraud::DOUBLE) AS mean_label
FROM cal WHERE {_USABLE_SQL} GROUP BY 1"""

ENTITY_COLUMNS = ("card_id", "mail_id", "ip_id", "bin", "issuercountrycode", "shoppercountrycode",
                  "txvariantcode", "currencycode", "accountcode")


def distinct_entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values and null rows of each entity column over every delivered row."""
    from tripwire.sources.tables import read_table
    return profile.distinct_counts(read_table(spark, root, "payments"), ENTITY_COLUMNS)


DISTINCT_ENTITY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, count(*) - count({c}) AS n_null FROM payments"
    for c in ENTITY_COLUMNS)


def fraud_loss_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Turnover and money lost to chargebacks per shop and currency, in major units (amount / 100)."""
    base = fraud_base(spark, root)
    sums = base.groupBy("accountcode", "currencycode").agg(
        F.count("*").alias("n"), (F.sum("amount") / 100.0).alias("turnover"), F.sum("label").cast("long").alias("n_fraud"),
        (F.sum(F.col("amount") * F.col("label")) / 100.0).alias("loss"))
    return sums.withColumn("loss_rate", C.safe_ratio("loss", "turnover"))


FRAUD_LOSS_BY_CURRENCY_SQL = f"""WITH {_BASE_SQL}
SELECT accountcode, currencycode, count(*) AS n, sum(amount) / 100 AS turnover, CAST(sum(fraud) AS BIGINT) AS n_fraud,
  sum(amount * fraud) / 100 AS loss, CASE WHEN sum(amount) = 0 THEN 0.0 ELSE sum(amount * fraud) / sum(amount) END AS loss_rate
FROM cal WHERE simple_journal <> 'Refused' GROUP BY ALL"""


def fraud_rate_by_card_age(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate by how many earlier payments the card has made, where there is any fraud."""
    base = usable_base(spark, root).select("card_id", "creationdate", "txid", C.is_fraud("simple_journal").alias("fraud"),
                                           F.floor(F.col("creation_epoch") / 86400).alias("day"))
    aged = positions(base, ["card_id"], ["creationdate", "txid"], F.col("day"), "n_earlier")
    rates = aged.groupBy("n_earlier").agg(F.count("*").alias("n_rows"), F.sum("fraud").cast("long").alias("n_fraud"))
    return rates.filter("n_fraud > 0").withColumn("fraud_rate", C.safe_ratio("n_fraud", "n_rows"))


FRAUD_RATE_BY_CARD_AGE_SQL = f"""WITH {_BASE_SQL}, aged AS (
  SELECT fraud, row_number() OVER (PARTITION BY card_id ORDER BY creationdate, txid) - 1 AS n_earlier FROM cal
  WHERE simple_journal <> 'Refused' AND mail_id IS NOT NULL AND upper(trim(mail_id)) <> 'NA'
)
SELECT n_earlier, count(*) AS n_rows, CAST(sum(fraud) AS BIGINT) AS n_fraud, sum(fraud) / count(*) AS fraud_rate
FROM aged GROUP BY n_earlier HAVING sum(fraud) > 0"""
