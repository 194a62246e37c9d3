"""Donation propensity (logistic regression) and gift size (log-log OLS).

The logit is an MLlib generalised linear model fitted by iteratively
reweighted least squares: every step is one distributed aggregate over the
cached design matrix, and Newton convergence makes the probabilities
accurate to many digits in a few passes.  The gift-size model has two
regressors, so it is solved exactly from one pass of means, variances and
covariances; only the three coefficients reach the driver.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from operator import add, or_

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.columns import log_positive


log = logging.getLogger(__name__)


@dataclass
class Propensity:
    """A fitted donation model and the model columns it uses, in order.

    ``limits`` holds the probability of rows in a category level whose fitting rows
    all agree: 0 without donors, 1 with donors only.
    """

    model: GeneralizedLinearRegressionModel
    columns: list[str]
    limits: dict[str, float] = field(default_factory=dict)


def _assembled(df: DataFrame, columns: list[str]) -> DataFrame:
    # Incomplete rows are scored as null afterwards; filling their gaps with 0
    # here only keeps the assembler from rejecting them.
    tmp = [f"_x_{i}" for i in range(len(columns))]
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(t)
                              for c, t in zip(columns, tmp)])
    out = VectorAssembler(inputCols=tmp, outputCol="features").transform(filled)
    return out.drop(*tmp)


def settled_levels(train: DataFrame, label: str, groups: dict[str, list[str]] | None) -> dict[str, float]:
    """Category levels whose rows have no donors or only donors, with their probability.

    The likelihood rises for ever as such a level's coefficient grows, so its rows tend to
    0 or 1 and stop mattering to the rest of the fit.  Without them, other levels may turn
    out the same way, so the search repeats until none is left.
    """
    limits: dict[str, float] = {}
    rows = train
    while left := [c for members in (groups or {}).values() for c in members if c not in limits]:
        sums = rows.agg(F.count(label).alias("n"), F.sum(label).alias("donors"),
                        *[F.sum(c).alias(f"n{i}") for i, c in enumerate(left)],
                        *[F.sum(F.col(c) * F.col(label)).alias(f"d{i}") for i, c in enumerate(left)]).first()
        if not sums["n"] or sums["donors"] in (0, sums["n"]):
            break  # rows that all agree say nothing about single levels
        found = {c: float(sums[f"d{i}"] > 0) for i, c in enumerate(left)
                 if sums[f"n{i}"] and sums[f"d{i}"] in (0, sums[f"n{i}"])}
        if not found:
            break
        limits |= found
        rows = rows.where(~reduce(or_, [F.col(c) == 1 for c in found]))
    return limits


def identified_columns(train: DataFrame, columns: list[str], groups=None) -> list[str]:
    """Model columns that carry information on ``train``.

    Columns constant over the fitting rows are left out.  Indicators of every level of
    a category sum to the intercept, so the first level in each of ``groups`` that has
    rows is left out too.  The fitted probabilities are the same as with every column,
    since the design spans the same space; only the solver gets a full-rank problem.
    """
    if not columns:
        return []
    stats = train.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                      *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    keep = [c for i, c in enumerate(columns)
            if stats[f"lo{i}"] is not None and stats[f"lo{i}"] != stats[f"hi{i}"]]
    for members in (groups or {}).values():
        present = [c for c in members if c in keep]
        if present:
            keep.remove(present[0])
    return keep


def fit_propensity(train: DataFrame, columns: list[str], label: str = "donation",
                   groups=None, reg_param: float = 0.0, max_iter: int = 60,
                   tol: float = 1e-10) -> Propensity:
    """Unpenalised binary logit with intercept, by maximum likelihood (IRLS).

    ``train`` holds complete rows only; rows without a label are left out.
    Each IRLS step is one distributed weighted least-squares pass over the
    cached rows.  Category levels without donors, or with donors only, get their
    limit of 0 or 1 and leave the fit, which then settles in a few steps.  Where
    numeric features separate the donors, the probabilities follow the likelihood
    ascent up to ``max_iter`` steps, and a warning says that the coefficients had
    not settled by then.
    """
    data = train.where(F.col(label).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        limits = settled_levels(data, label, groups)
        open_rows = data.where(~reduce(or_, [F.col(c) == 1 for c in limits])) if limits else data
        cols = identified_columns(open_rows, [c for c in columns if c not in limits], groups)
        rows = _assembled(open_rows, cols).select("features", F.col(label).cast("double").alias("label"))
        glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features",
                                          labelCol="label", regParam=reg_param, maxIter=max_iter,
                                          tol=tol, fitIntercept=True)
        model = glr.fit(rows)
        if model.summary.numIterations >= max_iter:
            log.warning("donation model: coefficients still moved after %d steps", max_iter)
    finally:
        data.unpersist()
    return Propensity(model, cols, limits)


def score_propensity(prop: Propensity, df: DataFrame, complete: str = "complete",
                     out: str = "prob") -> DataFrame:
    """Add ``out`` = P(label = 1); null on rows whose ``complete`` flag is false."""
    scored = prop.model.transform(_assembled(df, prop.columns))
    prob = F.col("prediction")
    for level, limit in reversed(prop.limits.items()):  # where two levels disagree, the one found first holds
        prob = F.when(F.col(level) == 1, F.lit(limit)).otherwise(prob)
    return scored.select(*df.columns, F.when(F.col(complete), prob).alias(out))


def short_logit(train: DataFrame, columns: list[str], label: str, max_iter: int = 60, tol: float = 1e-10) -> Column:
    """P(label = 1) by unpenalised maximum likelihood, as an expression over a few numeric ``columns``.

    Every Newton step is one plain aggregate over ``train``: the likelihood, its slopes and its
    curvature.  With k columns these are k squared sums, so this suits few columns and very many
    rows.  A step that lowers the likelihood is halved.  Where all rows agree it is their share.
    """
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]
    y = F.col(label).cast("double")
    rows = train.where(y.isNotNull())
    stats = rows.agg(F.count("*").alias("n"), F.avg(y).alias("share"), *[F.avg(v).alias(f"m{i}") for i, v in enumerate(values)],
                     *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(values)]).first()
    if stats.share is None or stats.share in (0, 1):
        return F.lit(stats.share).cast("double")
    x = [F.lit(1.0)] + [(v - stats[f"m{i}"]) / stats[f"s{i}"] for i, v in enumerate(values) if stats[f"s{i}"] > 0]
    named = rows.select(y.alias("y"), *[v.alias(f"x{i}") for i, v in enumerate(x)])
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]

    def score(b, terms):
        return reduce(add, [F.lit(float(w)) * t for w, t in zip(b, terms)])

    def state(b):
        z, p = F.col("z"), F.col("p")
        terms = [F.col(f"x{i}") for i in range(len(x))]
        scored = named.withColumn("z", score(b, terms)).withColumn("p", 1 / (1 + F.exp(-z)))
        found = scored.agg(F.sum(F.col("y") * z - F.greatest(z, F.lit(0.0)) - F.log1p(F.exp(-F.abs(z)))),
                           *[F.sum((F.col("y") - p) * t) for t in terms],
                           *[F.sum(p * (1 - p) * terms[i] * terms[j]) for i, j in pairs]).first()
        curvature = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, found[len(x) + 1:]):
            curvature[i, j] = curvature[j, i] = value / stats.n
        return found[0] / stats.n, np.linalg.lstsq(curvature, np.array(found[1:len(x) + 1]) / stats.n, rcond=1e-13)[0]

    b = np.zeros(len(x))
    b[0] = math.log(stats.share / (1 - stats.share))
    likelihood, step = state(b)
    for _ in range(max_iter):
        if np.max(np.abs(step)) < tol:
            break
        new, following = state(b + step)
        if new < likelihood - 1e-12 * abs(likelihood):
            step = step / 2
            continue
        b, likelihood, step = b + step, new, following
    else:
        log.warning("logit of %s: coefficients still moved after %d steps", label, max_iter)
    return 1 / (1 + F.exp(-score(b, x)))


def out_of_fold_scores(train: DataFrame, columns: list[str], k: int = 5,
                       label: str = "donation", groups=None, **fit_args) -> DataFrame:
    """Each training row scored by the fit that left its fold out.

    ``train`` carries ``fold`` and ``complete``; fits use complete rows
    outside the fold.  The rows are cached once and the k fits are submitted
    as concurrent Spark jobs.
    """
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)

    def fit_fold(f):
        fit_rows = cached.where((F.col("fold") != f) & F.col("complete"))
        return fit_propensity(fit_rows, columns, label, groups, **fit_args)

    with ThreadPoolExecutor(max_workers=k) as pool:
        props = list(pool.map(fit_fold, range(1, k + 1)))
    parts = [score_propensity(p, cached.where(F.col("fold") == f)) for f, p in zip(range(1, k + 1), props)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class AmountModel:
    intercept: float | None
    coef_log_avgamount: float | None
    coef_log_maxamount: float | None
    rows_used: int


def fit_amount(rows: DataFrame, target: str = "targetamount", a: str = "avgamount",
               b: str = "maxamount", collinear_tol: float = 1e-10) -> AmountModel:
    """OLS with intercept of ln target on ln a and ln b, over rows where all are positive.

    Solved from one aggregate of population moments.  Coefficients are None
    when the fit is not identified: fewer than three rows, or logs that are
    constant or collinear.
    """
    ok = rows.where((F.col(target) > 0) & (F.col(a) > 0) & (F.col(b) > 0))
    y, x1, x2 = F.log(target), F.log(a), F.log(b)
    m = ok.agg(F.count(F.lit(1)).alias("n"),
               F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
               F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"),
               F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x1, y).alias("s1y"),
               F.covar_pop(x2, y).alias("s2y")).first()
    n = int(m["n"])
    if n < 3:
        return AmountModel(None, None, None, n)
    s11, s22, s12 = m["s11"], m["s22"], m["s12"]
    det = s11 * s22 - s12 * s12
    if s11 <= 0 or s22 <= 0 or det <= collinear_tol * s11 * s22:
        return AmountModel(None, None, None, n)
    b1 = (m["s1y"] * s22 - m["s2y"] * s12) / det
    b2 = (m["s2y"] * s11 - m["s1y"] * s12) / det
    b0 = m["my"] - b1 * m["m1"] - b2 * m["m2"]
    if not all(math.isfinite(v) for v in (b0, b1, b2)):
        return AmountModel(None, None, None, n)
    return AmountModel(b0, b1, b2, n)


def align_scores(probs: DataFrame, amounts: DataFrame, key: str = "contact_id") -> DataFrame:
    """Pair each row's probability with its predicted gift by key (never by position)."""
    return probs.join(amounts, key, "left")


def amount_model_frame(spark, model: AmountModel) -> DataFrame:
    return spark.createDataFrame(
        [(model.intercept, model.coef_log_avgamount, model.coef_log_maxamount, model.rows_used)],
        "intercept double, coef_log_avgamount double, coef_log_maxamount double, rows_used bigint")


def score_amount(model: AmountModel, df: DataFrame, a: str = "avgamount", b: str = "maxamount",
                 out: str = "amount") -> DataFrame:
    """exp of the linear prediction; null unless both inputs are positive."""
    if model.intercept is None:
        pred = F.lit(None).cast("double")
    else:
        pred = F.exp(F.lit(model.intercept) + F.lit(model.coef_log_avgamount) * log_positive(a)
                     + F.lit(model.coef_log_maxamount) * log_positive(b))
    return df.select("*", pred.alias(out))
