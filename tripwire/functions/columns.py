"""Scalar column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Calendar fields are derived from epoch seconds, which makes them UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, 0 when the denominator is 0 (or null)."""
    n, d = col_(num).cast("double"), col_(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(n / d)


def clamp_code(c: Column | str, cap: int = 3) -> Column:
    """Merge codes above ``cap`` into ``cap`` (CVC responses 3-6 are all 'not checked'); null stays null."""
    c = col_(c)
    return F.when(c > cap, F.lit(cap)).otherwise(c).cast("int")


def fraud_label(journal: Column | str) -> Column:
    """Payment outcome to label: Chargeback 1, Settled 0, Refused 2, anything else null."""
    j = col_(journal)
    return (F.when(j == "Chargeback", 1).when(j == "Settled", 0)
            .when(j == "Refused", 2).cast("int"))


def is_fraud(journal: Column | str) -> Column:
    """1 for a chargeback, else 0."""
    return F.when(col_(journal) == "Chargeback", 1).otherwise(0).cast("int")


def flow_label(label: Column | str) -> Column:
    """NetFlow label: 1 From-Botnet, 0 From-Normal, 2 everything else (background, To-*)."""
    lab = col_(label)
    return (F.when(lab.startswith("flow=From-Botnet"), 1)
            .when(lab.startswith("flow=From-Normal"), 0)
            .otherwise(2).cast("int"))


def attack_label(status: Column | str) -> Column:
    """Sensor-log status to 0/1; the log spells the attack class two ways."""
    s = F.trim(col_(status))
    return F.when(s.isin("Attack", "A ttack"), 1).otherwise(0).cast("int")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.trim(col_(c), F.lit(" \t\r\n"))


def usable_text(c: Column | str) -> Column:
    """True when the value is non-null and not the text NA (trimmed, any case)."""
    c = col_(c)
    return c.isNotNull() & (F.upper(F.trim(c)) != "NA")


def prefixed_id(c: Column | str, prefix: str) -> Column:
    """`email12` -> 12: the integer after ``prefix``; null for NA, null or non-integers."""
    c = col_(c)
    rest = F.trim(F.substring(c, len(prefix) + 1, 1 << 20))
    ok = usable_text(c) & c.startswith(prefix) & rest.rlike(r"^[+-]?[0-9]{1,19}$")
    return F.when(ok, rest.try_cast("bigint"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970 (UTC) of a timestamp."""
    return F.unix_seconds(col_(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return (F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(utc_date(ts)).cast("int")


def calendar_columns(ts: str, prefix: str) -> dict[str, Column]:
    """Hour, weekday (Monday 0), day, month, year, date and epoch of a UTC timestamp."""
    d = utc_date(ts)
    return {
        f"{prefix}_hour": utc_hour(ts),
        f"{prefix}_weekday": F.weekday(d).cast("int"),
        f"{prefix}_day": F.dayofmonth(d).cast("int"),
        f"{prefix}_month": F.month(d).cast("int"),
        f"{prefix}_year": F.year(d).cast("int"),
        f"{prefix}_date": d,
        f"{prefix}_epoch": epoch_seconds(ts).cast("bigint"),
    }


def as_text(c: Column | str) -> Column:
    """Value as text: integers in plain decimal, booleans true/false."""
    return col_(c).cast("string")
