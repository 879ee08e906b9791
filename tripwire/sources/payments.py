"""Card payments: raw read, cleaning and the bases the fraud jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions import columns as C
from tripwire.sources.store import materialize
from tripwire.sources.tables import read_table, table_path

PAYMENT_COLUMNS = [
    "txid", "bookingdate", "issuercountrycode", "txvariantcode", "card_issuer_identifier",
    "amount", "currencycode", "shoppercountrycode", "shopperinteraction", "simple_journal",
    "cardverificationcodesupplied", "cvc_code", "creationdate", "accountcode", "mail_id",
    "ip_id", "card_id", "label", "creation_hour", "creation_weekday", "creation_day",
    "creation_month", "creation_year", "creation_date", "creation_epoch", "mail_num",
    "ip_num", "card_num",
]


def clean_payments(raw: DataFrame) -> DataFrame:
    """Rename and require the issuer id, keep one row per txid, derive label and fields.

    Repeated deliveries of a payment are identical rows with the same txid, so one
    hash aggregation on txid (no skew: txids are unique up to the copies) removes them.
    """
    df = (raw.filter(F.col("bin").isNotNull())
          .dropDuplicates(["txid"])
          .withColumnRenamed("bin", "card_issuer_identifier"))
    derived = {
        "amount": F.col("amount").cast("bigint"),
        "label": C.fraud_label("simple_journal"),
        "cvc_code": C.clamp_code("cvcresponsecode"),
        **C.calendar_columns("creationdate", "creation"),
        "mail_num": C.prefixed_id("mail_id", "email"),
        "ip_num": C.prefixed_id("ip_id", "ip"),
        "card_num": C.prefixed_id("card_id", "card"),
    }
    return df.withColumns(derived).select(*PAYMENT_COLUMNS)


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payments, stored once per input and reused by later jobs."""
    return materialize(spark, "payments_clean", [table_path(root, "payments")],
                       lambda: clean_payments(read_table(spark, root, "payments")))


def payment_base(spark: SparkSession, root: str, refused: bool = True) -> DataFrame:
    """Distinct payments with an issuer id; ``refused=False`` removes Refused rows."""
    df = ingest_payments(spark, root)
    if not refused:
        df = df.filter(F.col("simple_journal").isNull() | (F.col("simple_journal") != "Refused"))
    return df


def usable_base(spark: SparkSession, root: str) -> DataFrame:
    """Base of the starter jobs: not Refused, issuer id present, usable mail id."""
    return payment_base(spark, root, refused=False).filter(C.usable_text("mail_id"))


def fraud_base(spark: SparkSession, root: str) -> DataFrame:
    """Base of the classifiers: not Refused, with a 0/1 ``label`` (1 = Chargeback)."""
    return payment_base(spark, root, refused=False).withColumn("label", C.is_fraud("simple_journal"))
