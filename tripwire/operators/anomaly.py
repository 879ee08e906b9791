"""Sensor anomaly detection: moment sums, PCA subspaces and residuals, ARMA forecasts, votes.

Second moments are summed per partition with NumPy (one d x d product per
batch, nulls masked pairwise) and merged across partitions by a Spark
aggregation; only the merged d x d matrices -- fitted parameters -- reach the
Spark driver for the eigen-decomposition.  ARMA models are fitted per
(plant, signal) series in grouped pandas tasks: parallelism is across series,
each of which is a short series of block means.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.session import ship_with_tasks

ship_with_tasks(__name__)


# ------------------------------------------------------------------ pairwise moments

def _moment_schema(by_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(by_fields + [
        T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
        T.StructField("n", T.LongType()), T.StructField("s", T.DoubleType()), T.StructField("q", T.DoubleType()),
        T.StructField("p", T.DoubleType()), T.StructField("mn", T.DoubleType()), T.StructField("mx", T.DoubleType())])


def pairwise_moments(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                     shift: DataFrame | None = None, extremes: bool = True) -> DataFrame:
    """Per group and ordered column pair (a, b), over rows where both are non-null:
    n, s = sum x_a, q = sum x_a^2, p = sum x_a x_b, mn/mx = min/max of x_a.

    ``shift`` (by..., and one column per input column) is subtracted first, which
    keeps the sums well conditioned; Pearson correlation and covariance do not
    depend on it.  Work per batch is one d x d matrix product; ``extremes=False``
    skips the min/max (only needed to detect constant columns).
    """
    by, cols = list(by), list(cols)
    d = len(cols)
    data = df.select(*by, *[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)])
    if shift is not None:
        sh = shift.select(*by, *[F.col(c).cast("double").alias(f"_m{i}") for i, c in enumerate(cols)])
        data = data.join(sh, by, "left").select(
            *by, *[(F.col(f"_c{i}") - F.coalesce(F.col(f"_m{i}"), F.lit(0.0))).alias(f"_c{i}") for i in range(d)])
    by_fields = [df.schema[c] for c in by]
    schema = _moment_schema(by_fields)

    def sums(batches):
        acc: dict = {}
        for pdf in batches:
            keys = pdf[by].itertuples(index=False, name=None) if by else [()] * len(pdf)
            pdf = pdf.assign(_key=list(keys))
            for key, g in pdf.groupby("_key", sort=False):
                x = g[[f"_c{i}" for i in range(d)]].to_numpy(dtype=float)
                m = ~np.isnan(x)
                x0 = np.where(m, x, 0.0)
                mf = m.astype(float)
                if extremes:
                    big = np.where(m, x, -np.inf)
                    small = np.where(m, x, np.inf)
                    mx = np.stack([np.max(np.where(m[:, [j]], big, -np.inf), axis=0) for j in range(d)], axis=1)
                    mn = np.stack([np.min(np.where(m[:, [j]], small, np.inf), axis=0) for j in range(d)], axis=1)
                else:
                    mx = np.full((d, d), -np.inf)
                    mn = np.full((d, d), np.inf)
                part = [mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0, mn, mx]
                if key in acc:
                    old = acc[key]
                    acc[key] = [old[0] + part[0], old[1] + part[1], old[2] + part[2], old[3] + part[3],
                                np.minimum(old[4], part[4]), np.maximum(old[5], part[5])]
                else:
                    acc[key] = part
        for key, (n, s, q, p, mn, mx) in acc.items():
            a_idx, b_idx = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
            out = pd.DataFrame({"a": a_idx.ravel().astype("int32"), "b": b_idx.ravel().astype("int32"),
                                "n": n.ravel().astype("int64"), "s": s.ravel(), "q": q.ravel(), "p": p.ravel(),
                                "mn": np.where(np.isfinite(mn), mn, np.nan).ravel(),
                                "mx": np.where(np.isfinite(mx), mx, np.nan).ravel()})
            for i, c in enumerate(by):
                out.insert(i, c, key[i])
            yield out

    partial = data.mapInPandas(sums, schema)
    return partial.groupBy(*by, "a", "b").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"), F.sum("p").alias("p"),
        F.min("mn").alias("mn"), F.max("mx").alias("mx"))


def pearson_from_moments(m: DataFrame, by: Sequence[str]) -> DataFrame:
    """r(a, b) over pairwise-complete rows; null when n < 2 or either side is constant there."""
    by = list(by)
    ba = m.select(*by, F.col("a").alias("b"), F.col("b").alias("a"), F.col("s").alias("s_b"),
                  F.col("q").alias("q_b"), F.col("mn").alias("mn_b"), F.col("mx").alias("mx_b"))
    j = m.join(ba, [*by, "a", "b"])
    n = F.col("n").cast("double")
    var_a = n * F.col("q") - F.col("s") * F.col("s")
    var_b = n * F.col("q_b") - F.col("s_b") * F.col("s_b")
    cov = n * F.col("p") - F.col("s") * F.col("s_b")
    constant = (F.col("mn") == F.col("mx")) | (F.col("mn_b") == F.col("mx_b"))
    r = F.when((F.col("n") < 2) | constant | (var_a <= 0) | (var_b <= 0), F.lit(None)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(var_a * var_b))))
    return j.select(*by, "a", "b", "n", r.alias("r"))


def pca_components(cov: np.ndarray, target: float = 0.99) -> tuple[np.ndarray, np.ndarray, int]:
    """Eigenvalues (descending), eigenvectors (columns, sign-fixed) and the kept count r:
    the fewest leading components whose cumulative variance ratio is strictly above ``target``."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    signs = np.sign(vecs[np.argmax(np.abs(vecs), axis=0), np.arange(vecs.shape[1])])
    vecs = vecs * np.where(signs == 0, 1.0, signs)
    total = vals.sum()
    ratio = vals / total if total > 0 else np.zeros_like(vals)
    cum = np.cumsum(ratio)
    above = np.nonzero(cum > target)[0]
    r = int(above[0]) + 1 if len(above) else len(vals)
    return vals, vecs, r


SUBSPACE_SCHEMA = "plant_id long, ratios array<double>, kept int, comps array<array<double>>"


def pca_subspaces(moments: DataFrame, target: float) -> DataFrame:
    """Variance ratios and the ``kept`` leading components (``comps``) of each plant, from its pairwise moments.

    A plant's moments are one row for each pair of its signals, so each decomposition fits in one task.
    """

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf["n"] > 1]
        if pdf.empty:
            return pd.DataFrame(columns=["plant_id", "ratios", "kept", "comps"])
        d = int(pdf["a"].max()) + 1
        own = pdf[pdf["a"] == pdf["b"]].sort_values("a")
        n, total, products = own["n"].iloc[0], own["s"].to_numpy(), np.zeros((d, d))
        products[pdf["a"], pdf["b"]] = pdf["p"]
        vals, vecs, r = pca_components((products - np.outer(total, total) / n) / (n - 1), target)
        ratios = vals / vals.sum() if vals.sum() > 0 else np.zeros(d)
        return pd.DataFrame([{"plant_id": pdf["plant_id"].iloc[0], "ratios": ratios, "kept": r, "comps": list(vecs[:, :r].T)}])

    return moments.groupBy("plant_id").applyInPandas(decompose, SUBSPACE_SCHEMA)


# ------------------------------------------------------------------ ARMA

def _ols(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    return coef


def _stationary(phi: np.ndarray) -> bool:
    if len(phi) == 0:
        return True
    roots = np.roots(np.r_[1.0, -phi][::-1]) if len(phi) else []
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def fit_arma(y: np.ndarray, max_p: int = 5, max_q: int = 5, criterion: str = "aicc") -> dict:
    """ARMA(p, q) with mean, d = 0, by Hannan-Rissanen; order by AICc (or AIC).

    A long AR fit gives innovation estimates, then each candidate regresses the
    centred series on its own lags and lagged innovations.  Non-stationary fits are
    rejected; constant or short series fall back to the mean (order 0, 0).  All
    candidates are scored on the same points, so the series' unit doesn't matter.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    mu = float(np.mean(y)) if n else 0.0
    best = {"p": 0, "q": 0, "mu": mu, "phi": [], "theta": [], "sigma2": float(np.var(y)) if n else 0.0,
            "ic": float("inf"), "recent": [], "shocks": []}
    if n < 8 or np.allclose(y, y[0]):
        return best
    z = y - mu
    long_p = min(max(max_p, max_q) + 5, n // 3)
    if long_p >= 1:
        lags = np.column_stack([z[long_p - i - 1:n - i - 1] for i in range(long_p)])
        a = _ols(z[long_p:], lags)
        e = np.zeros(n)
        e[long_p:] = z[long_p:] - lags @ a
    else:
        e = np.zeros(n)
    start = min(long_p + max_q, n // 2)
    m = n - start
    for p in range(min(max_p, start) + 1):
        for q in range(min(max_q, start) + 1):
            k = p + q + 1
            if m <= k + 2:
                continue
            cols = [z[start - i - 1:n - i - 1] for i in range(p)] + [e[start - j - 1:n - j - 1] for j in range(q)]
            if cols:
                x = np.column_stack(cols)
                coef = _ols(z[start:], x)
                resid = z[start:] - x @ coef
            else:
                coef = np.zeros(0)
                resid = z[start:]
            phi, theta = coef[:p], coef[p:]
            if not _stationary(phi):
                continue
            s2 = float(np.mean(resid ** 2))
            if s2 <= 0:
                s2 = 1e-300
            ll = -0.5 * m * (np.log(2 * np.pi * s2) + 1)
            aic = -2 * ll + 2 * (k + 1)
            ic = aic + (2 * (k + 1) * (k + 2)) / (m - k - 2) if criterion == "aicc" else aic
            if ic < best["ic"]:
                best = {"p": p, "q": q, "mu": mu, "phi": phi.tolist(), "theta": theta.tolist(), "sigma2": s2,
                        "ic": float(ic), "recent": y[n - p:].tolist(), "shocks": e[n - q:].tolist()}
    return best


def forecast_arma(model: dict, horizon: int) -> np.ndarray:
    """Multi-step mean forecast: future innovations are 0 and forecasts feed later steps.

    ``model`` holds mu, phi and theta, the last values of the series (``recent``) and its last innovations (``shocks``).
    """
    phi, theta = np.array(model["phi"])[::-1], np.array(model["theta"])[::-1]
    p, q = len(phi), len(theta)
    z = np.concatenate([np.array(model["recent"], float) - model["mu"], np.zeros(horizon)])
    e = np.concatenate([np.array(model["shocks"], float), np.zeros(horizon)])
    for step in range(horizon):
        z[p + step] = phi @ z[step:p + step] + theta @ e[step:q + step]
    return z[p:] + model["mu"]


ARMA_MODEL_SCHEMA = ("plant_id long, signal string, p int, q int, mean double, phi array<double>, theta array<double>, "
                     "sigma2 double, ic double, n_train int, recent array<double>, shocks array<double>")


def arma_fit_groups(train: DataFrame, criterion: str = "aicc") -> DataFrame:
    """One model per (plant_id, signal) from ``train`` rows (plant_id, signal, block, mean), with all that forecasts need."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block")
        y = pdf["mean"].dropna().to_numpy()
        m = fit_arma(y, criterion=criterion)
        return pd.DataFrame([{"plant_id": pdf["plant_id"].iloc[0], "signal": pdf["signal"].iloc[0], "p": m["p"],
                              "q": m["q"], "mean": m["mu"] if len(y) else None, "phi": m["phi"], "theta": m["theta"],
                              "sigma2": m["sigma2"], "ic": m["ic"] if np.isfinite(m["ic"]) else None,
                              "n_train": len(y), "recent": m["recent"], "shocks": m["shocks"]}])

    return train.groupBy("plant_id", "signal").applyInPandas(fit, ARMA_MODEL_SCHEMA)


def arma_forecast_groups(models: DataFrame, test: DataFrame) -> DataFrame:
    """Forecast of every ``test`` block (plant_id, signal, block) in one multi-step run per series from its fitted model."""
    series = ["plant_id", "signal"]
    span = test.groupBy(*series).agg(F.min("block").alias("first"), (F.max("block") - F.min("block") + 1).alias("steps"))

    @F.pandas_udf("array<double>")
    def path(mu: pd.Series, phi: pd.Series, theta: pd.Series, recent: pd.Series, shocks: pd.Series, steps: pd.Series) -> pd.Series:
        names = ("mu", "phi", "theta", "recent", "shocks")
        return pd.Series([forecast_arma(dict(zip(names, values)), int(n)) for *values, n in zip(mu, phi, theta, recent, shocks, steps)],
                         dtype=object)

    ahead = models.join(span, series).select(*series, "p", "q", "first", path("mean", "phi", "theta", "recent", "shocks", "steps").alias("path"))
    return test.select(*series, "block").join(ahead, series).select(
        *series, "block", F.get("path", (F.col("block") - F.col("first")).cast("int")).alias("forecast"), "p", "q")
