"""Long-term strategy jobs: lifetime value and next year's solicitation rule."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.columns import MISSING, title_gender, zip_prefix, zip_region
from donorlens.operators import gifts as G
from donorlens.operators import lifetime as L
from donorlens.sources.tables import load_tables

log = logging.getLogger(__name__)

AS_OF = G.AS_OF


def _summary(spark, source, as_of=AS_OF) -> DataFrame:
    return L.repeat_summary(load_tables(spark, source, ["acts"]).acts, as_of)


def repeat_summary(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Repeat-gift count and timing of first and last gift of every giver."""
    return _summary(spark, source, as_of)


def probability_alive(spark: SparkSession, source: str, params=L.DEFAULT_PARAMS) -> DataFrame:
    """Probability that each giver is still active, under fixed parameters."""
    s = _summary(spark, source).select("contact_id", "x", "t_x", "T")
    return L.with_p_alive(s, params)


def expected_transactions(spark: SparkSession, source: str, params=L.DEFAULT_PARAMS,
                          years: int = 10) -> DataFrame:
    """Cumulative expected gifts of every giver over the next 0 to 10 years."""
    ex = L.with_expectations(_summary(spark, source), params, years)
    return ex.select("contact_id", F.posexplode("expected").alias("year", "expected_gifts")) \
        .select("contact_id", F.col("year").cast("int"), "expected_gifts")


def yearly_frequency(spark: SparkSession, source: str, params=L.DEFAULT_PARAMS,
                     years: int = 10) -> DataFrame:
    """Expected gifts of every giver in each single future year, 1 to 10."""
    ex = L.with_expectations(_summary(spark, source), params, years)
    freq = L.yearly_frequencies(F.col("expected"), years)
    return ex.select("contact_id", F.posexplode(freq).alias("i", "freq")) \
        .select("contact_id", (F.col("i") + 1).cast("int").alias("year"), "freq")


def lifetime_value(spark: SparkSession, source: str, params=L.DEFAULT_PARAMS,
                   rate: float = 0.1, years: int = 10) -> DataFrame:
    """Ten-year discounted value: mean gift times expected yearly gifts at 10%."""
    lt = L.lifetime_table(_summary(spark, source), params, rate=rate, years=years)
    return lt.select("contact_id", "avgamount", "clv")


def long_term_decision(spark: SparkSession, source: str, params=L.DEFAULT_PARAMS,
                       threshold: float = 2.0) -> DataFrame:
    """Score = lifetime value x P(alive); solicit next year above the threshold."""
    lt = L.lifetime_table(_summary(spark, source), params, threshold=threshold)
    return lt.select("contact_id", "clv", "p_alive", "score", "solicit")


def fit_repeat_model(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Population gift-rate and dropout parameters fitted to all givers' histories."""
    fit = L.fit_repeat_model(_summary(spark, source, as_of))
    p = fit.params
    return spark.createDataFrame(
        [(p.r, p.alpha, p.s, p.beta, fit.log_likelihood, fit.donors, fit.converged)],
        "r double, alpha double, s double, beta double, log_likelihood double, donors bigint,"
        " converged boolean")


# ------------------------------------------------------------ gift size

AMOUNT_CATEGORIES = ["region", "gender", "pay_met"]
AMOUNT_NUMERIC = ["recency", "frequency", "is_pa"]


def giver_traits(acts: DataFrame, contacts: DataFrame, as_of=AS_OF) -> DataFrame:
    """Location, title, payment habit and giving frequency of every giver.

    Only gifts before ``as_of`` count.  The label is the giver's mean gift;
    no amount-derived trait is a feature, so the label does not leak.
    """
    gifts = G.distinct_gifts(acts, until=as_of)
    summary = G.contact_gift_summary(acts, as_of, gifts=gifts).select(
        "contact_id", "avgamount", "last_act_date", "frequency", "nb_pa")
    latest = G.latest_payment(acts, gifts=gifts)
    c = contacts.select(F.col("id").alias("contact_id"), "zip_code", "prefix_id", F.lit(True).alias("known"))
    j = summary.join(latest, "contact_id", "left").join(c, "contact_id", "left")
    return j.select(
        "contact_id", "avgamount",
        F.when(F.col("known"), zip_region(zip_prefix(F.col("zip_code")))).otherwise(F.lit("Others")).alias("region"),
        F.coalesce(title_gender(F.col("prefix_id")), F.lit("unknown")).alias("gender"),
        F.coalesce("payment_method_id", F.lit(MISSING)).alias("pay_met"),
        G.years_since("last_act_date", as_of).alias("recency"),
        F.col("frequency").cast("double").alias("frequency"),
        (F.col("nb_pa") > 0).cast("double").alias("is_pa"))


def boosted_amount_model(traits: DataFrame, seed: int = 7, max_iter: int = 30, max_depth: int = 3,
                         min_leaf: int = 100, step: float = 0.1, subsample: float = 0.8):
    """Gradient-boosted trees of mean gift on the giver traits (fixed seed).

    Mean gifts have a long tail, so the trees are shallow, every leaf holds
    at least ``min_leaf`` givers and each round sees a subsample: with few givers,
    deeper trees predict worse than the overall mean.  Categories may have any
    number of levels.
    """
    train = traits.where(F.col("avgamount").isNotNull())
    indexed = [f"{c}_idx" for c in AMOUNT_CATEGORIES]
    indexer = StringIndexer(inputCols=AMOUNT_CATEGORIES, outputCols=indexed, handleInvalid="keep").fit(train)
    levels = max(len(labels) for labels in indexer.labelsArray) + 1  # one more for levels not seen here
    assembler = VectorAssembler(inputCols=indexed + AMOUNT_NUMERIC, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="avgamount", predictionCol="predicted_amount",
                       maxIter=max_iter, maxDepth=max_depth, maxBins=max(64, levels), seed=seed,
                       minInstancesPerNode=min_leaf, stepSize=step, subsamplingRate=subsample)
    return PipelineModel([indexer, assembler, gbt.fit(assembler.transform(indexer.transform(train)))])


def boosted_amount(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Mean gift of every giver predicted by boosted trees from its traits."""
    t = load_tables(spark, source, ["acts", "contacts"])
    traits = giver_traits(t.acts, t.contacts, as_of).persist()
    model = boosted_amount_model(traits)
    return model.transform(traits).select("contact_id", "region", "gender", "pay_met", "recency", "frequency",
                                          "is_pa", "avgamount", "predicted_amount")


def long_term_solicitation(spark: SparkSession, source: str, as_of=AS_OF, rate: float = 0.1,
                           years: int = 10, threshold: float = 2.0) -> DataFrame:
    """The long-term rule end to end: fit, value, score and decide for every giver.

    Fits the Pareto/NBD parameters to all givers, predicts each giver's mean
    gift with boosted trees, values ten years of expected gifts at ``rate``,
    multiplies by P(alive) and solicits above ``threshold``.
    """
    t = load_tables(spark, source, ["acts", "contacts"])
    summary = L.repeat_summary(t.acts, as_of).persist()
    fit = L.fit_repeat_model(summary)
    log.info("repeat model %s, converged=%s, log-likelihood %.6f", fit.params, fit.converged, fit.log_likelihood)
    traits = giver_traits(t.acts, t.contacts, as_of).persist()
    predicted = boosted_amount_model(traits).transform(traits).select("contact_id", "predicted_amount")
    scored = summary.join(predicted, "contact_id", "left")
    lt = L.lifetime_table(scored, fit.params, amount="predicted_amount", rate=rate, years=years,
                          threshold=threshold)
    return lt.select("contact_id", "x", "t_x", "T", F.col("predicted_amount").alias("amount"),
                     "p_alive", "clv", "score", "solicit")
