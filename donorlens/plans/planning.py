"""Planning of mailings: forecast per campaign, effect of one more mailing, and next year's plan."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.functions.columns import as_date
from donorlens.operators import gifts as G
from donorlens.operators import lifetime as L
from donorlens.operators import models as M
from donorlens.plans import response as R
from donorlens.sources.publish import job_root
from donorlens.sources.tables import load_tables

# Probabilities are ranked within this many equal stretches of 0 to 1, so that no task ranks a whole campaign.
STRETCHES = 1 << 16
# Expected incomes within one percent of each other count as equal when mailings are cut to the number allowed.
INCOME_STEP = math.log(1.01)


def with_probability(rows: DataFrame, train: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Add ``prob`` = P(label = 1) by logistic regression; the plain share where all training rows agree."""
    return rows.withColumn("prob", M.short_logit(train, columns, label))


def auc_by_campaign(scored: DataFrame) -> DataFrame:
    """Per campaign, the chance that a responder's ``prob`` exceeds a non-responder's, ties counting half."""
    points = (scored.groupBy("campaign_id", "prob").agg(F.sum("donation").alias("gave"), F.sum(1 - F.col("donation")).alias("not"))
              .withColumn("stretch", F.floor(F.col("prob") * STRETCHES)))
    below = Window.partitionBy("campaign_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    lower = (points.groupBy("campaign_id", "stretch").agg(F.sum("not").alias("n"))
             .select("campaign_id", "stretch", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("lower")))
    near = Window.partitionBy("campaign_id", "stretch").orderBy("prob").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.col("lower") + F.col("near") + F.col("not") / 2
    return (points.withColumn("near", F.coalesce(F.sum("not").over(near), F.lit(0))).join(lower, ["campaign_id", "stretch"])
            .groupBy("campaign_id").agg(F.try_divide(
                F.sum(F.col("gave") * beaten), F.sum("gave").cast("double") * F.sum("not")).alias("auc")))


def campaign_forecast_backtest(spark: SparkSession, source: str, as_of=G.AS_OF, output: str | None = None) -> DataFrame:
    """Response and revenue of each campaign of the last year, forecast from earlier ones, beside what came.

    Models are fitted on mailings sent at least ``ANSWER_DAYS`` before that year, with only the
    gifts that had come by its start.
    """
    end, start = as_date(as_of), F.add_months(as_date(as_of), -12)
    history = R.solicitation_history(spark, source, output or job_root(spark, "campaign_forecast"))
    acts = load_tables(spark, source, ["acts"]).acts.where(F.col("act_date") < start)
    earlier = history.where(F.col("sent") < F.date_sub(start, R.ANSWER_DAYS)).drop("donation", "amount")
    train = R.with_answers(earlier, G.distinct_gifts(acts, ["contact_id", "amount", "act_date", "campaign_id"])).persist()
    test = history.where((F.col("sent") >= start) & (F.col("sent") < end))
    features = ["recency", "frequency", "avgamount", "maxamount", "solicitations_12m"]
    scored = M.score_amount(M.fit_amount(train, target="amount"), with_probability(test, train, features, "donation"), out="gift")
    train.unpersist()
    valued = F.col("gift").isNotNull()
    totals = scored.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("solicited"), F.sum("donation").alias("responders"), F.sum("prob").alias("expected_responders"),
        F.coalesce(F.sum(F.when(valued, F.col("amount"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.col("prob") * F.col("gift")), F.lit(0.0)).alias("expected_revenue"))
    return totals.join(auc_by_campaign(scored), "campaign_id", "left")


def chances_of(people: pa.ListArray, since: np.ndarray, launches: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
    """One row per person and launch after the day ``since``, with what was known by then.

    Each person is a list of gift days (``n`` gifts of ``total``) and mailings (without ``n``, but with the
    ``code`` of their campaign, if it is one of ``codes``).  What has no date came before everything else.
    """
    span, zero = 1 << 23, 1 << 20  # more days than any calendar has, so that one number orders people and days
    events = people.flatten()
    owner = np.repeat(np.arange(len(people)), np.diff(people.offsets.to_numpy()))
    day, n, total, code = (events.field(c).to_numpy(zero_copy_only=False).astype(float) for c in ("day", "n", "total", "code"))
    key, mailing = owner * span + np.nan_to_num(day + zero).astype(np.int64), np.isnan(n)
    order = np.argsort(key[~mailing], kind="stable")
    gifts, mailings = key[~mailing][order], np.sort(key[mailing])
    count, amount = (np.concatenate([[0.0], np.cumsum(np.nan_to_num(v[~mailing][order]))]) for v in (n, total))
    mailed = np.zeros((len(people), len(launches)), np.int32)
    known = mailing & ~np.isnan(code)
    mailed[owner[known], code[known].astype(int)] = 1
    start = np.arange(len(people)) * span
    who, which = np.nonzero(launches[None, :] > since[:, None])
    at = start[who] + zero + launches[which]
    before, first = np.searchsorted(gifts, at), np.searchsorted(gifts, start)[who]
    frequency = count[before] - count[first]
    return pa.RecordBatch.from_pydict({
        "recency": (at - gifts[before - 1]) / 365, "frequency": frequency.astype(np.int64),
        "avgamount": np.where(frequency > 0, amount[before] - amount[first], 0.0) / np.maximum(frequency, 1),
        "solicitations_12m": np.searchsorted(mailings, at) - np.searchsorted(mailings, at - 365),
        "mailed": mailed[who, codes[which]], "income": amount[np.searchsorted(gifts, at + R.ANSWER_DAYS, "right")] - amount[before]})


def mailing_chances(spark: SparkSession, source: str, as_of=G.AS_OF, years: int = 5) -> DataFrame:
    """Every campaign of the last ``years`` with everyone who could have been mailed for it.

    These are the people who had given and been mailed before its launch.  Each row has what
    was known at launch, whether the person was ``mailed`` and the ``income`` of the
    ``ANSWER_DAYS`` from then on.  The calendar has about twelve campaigns a year, so a person
    has a bounded number of rows.  They are made where the person's gift days and mailings are,
    and are never shuffled.
    """
    t = load_tables(spark, source, ["acts", "actions", "campaigns"])
    gifts = G.distinct_gifts(t.acts, ["contact_id", "amount", "act_date"])
    calendar = t.campaigns.where((F.col("launch_date") >= F.add_months(as_date(as_of), -12 * years))
                                 & (F.col("launch_date") < F.date_sub(as_date(as_of), R.ANSWER_DAYS))).select(
        "campaign_id", F.unix_date("launch_date").alias("day")).collect()
    launches = np.array([c.day for c in calendar], np.int64)
    names = list(dict.fromkeys(c.campaign_id for c in calendar))
    codes = np.array([names.index(c.campaign_id) for c in calendar], np.int64)
    code = F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("campaign_id")) - 1
    event = F.struct(F.unix_date("day").alias("day"), F.when(F.col("mailed").isNull(), F.col("n")).alias("n"), "total",
                     F.when(code >= 0, code).alias("code"))
    people = (R.timeline(gifts, R.first_solicitations(t.actions)).groupBy("contact_id")
              .agg(F.collect_list(event).alias("events"), F.min("gift_day").alias("gave"),
                   F.min(F.when(F.col("mailed") == 1, F.col("day"))).alias("asked"))
              .where("gave is not null and asked is not null").select("events", F.unix_date(F.greatest("gave", "asked")).alias("since")))

    def chances(batches):
        for batch in batches:
            if batch.num_rows:
                yield chances_of(batch.column(0), batch.column(1).to_numpy(), launches, codes)

    return people.mapInArrow(chances, "recency double, frequency long, avgamount double, solicitations_12m long, mailed int, income double")


def solicitation_effect(spark: SparkSession, source: str, as_of=G.AS_OF) -> DataFrame:
    """What one more mailing brings in, by mailings already received within a year.

    People mailed for a campaign are compared with people who were not, each weighted by the
    inverse of how likely that was for someone with the same history.
    """
    chances = mailing_chances(spark, source, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    scored = with_probability(chances, chances, ["recency", "frequency", "avgamount", "solicitations_12m"], "mailed")
    mailed = F.col("mailed") == 1
    weight = F.when(mailed, 1 / F.col("prob")).otherwise(F.try_divide(F.lit(1.0), 1 - F.col("prob")))

    def mean(kept):
        return F.try_divide(F.sum(F.when(kept, weight * F.col("income"))), F.sum(F.when(kept, weight)))

    return (scored.groupBy("solicitations_12m").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("mailed").cast("long").alias("mailed_pairs"),
        mean(mailed).alias("revenue_mailed"), mean(~mailed).alias("revenue_unmailed"))
        .withColumn("effect", F.col("revenue_mailed") - F.col("revenue_unmailed")))


def response_rates(history: DataFrame) -> list[float]:
    """Observed response to the first, second, ... mailing within a year, never rising.

    Each rate is pooled with its neighbours where it would rise.  There are at most as many as
    one person got mailings in a year.
    """
    levels = history.groupBy(F.col("solicitations_12m").cast("double").alias("level")).agg(
        F.avg("donation").alias("rate"), F.count(F.lit(1)).cast("double").alias("weight"))
    if levels.isEmpty():
        return []
    model = IsotonicRegression(featuresCol="level", labelCol="rate", weightCol="weight", isotonic=False).fit(levels)
    return [r.prediction for r in model.transform(levels).orderBy("level").collect()]


def plan_mailings(people: DataFrame, rates: list[float], cost: float, pieces: int) -> DataFrame:
    """Add ``solicitations`` and ``expected_income`` to people with a ``likeness`` to give and a mean gift ``avgamount``.

    The k-th mailing to a person brings its response rate times ``likeness`` times the mean gift.
    Mailings that bring more than ``cost`` are worth sending; of these the best are kept, ``pieces``
    at most.  The cut-off comes from counts per income step, so no list is sorted, and mailings
    of the step that no longer fits whole are left out.
    """
    def step(income):
        return F.floor(F.ln(income) / INCOME_STEP)

    chances = F.array(*map(F.lit, rates)).cast("array<double>")
    worth = people.withColumn("incomes", F.filter(F.transform(
        chances, lambda r: F.least(r * F.col("likeness"), F.lit(1.0)) * F.col("avgamount")), lambda x: (x > cost) & (x > 0)))
    steps = worth.select(F.explode("incomes").alias("x")).groupBy(step(F.col("x")).alias("step")).count()
    sent = steps.withColumn("sent", F.sum("count").over(Window.orderBy(F.desc("step"))))  # a few thousand rows at most
    lowest = sent.where(F.col("sent") <= pieces).agg(F.min("step")).first()[0]
    kept = F.filter("incomes", lambda x: step(x) >= lowest) if lowest is not None else F.array().cast("array<double>")
    return worth.withColumn("incomes", F.coalesce(kept, F.array().cast("array<double>"))).select(
        *people.columns, F.size("incomes").alias("solicitations"),
        F.aggregate("incomes", F.lit(0.0), lambda a, x: a + x).alias("expected_income"))


def annual_solicitation_plan(spark: SparkSession, source: str, as_of=G.AS_OF, pieces: int | None = None,
                             threshold: float = 2.0, not_people: tuple[int, ...] = (100,), output: str | None = None) -> DataFrame:
    """Whom to write to next year and how many times.

    Candidates are active contacts whose lifetime value times the chance of being active exceeds
    ``threshold``.  Response to repeated mail is the observed one of the last five years, scaled by a
    person's expected gifts of next year against the average.  At most ``pieces`` mailings are
    planned, by default as many as were sent in the last year.  ``not_people`` are catch-all records.
    """
    t = load_tables(spark, source, ["acts", "contacts", "campaigns"])
    end = as_date(as_of)
    history = R.solicitation_history(spark, source, output or job_root(spark, "annual_plan"))
    if pieces is None:
        pieces = history.where((F.col("sent") >= F.add_months(end, -12)) & (F.col("sent") < end)).count()
    rates = response_rates(history.where((F.col("sent") >= F.add_months(end, -60)) & (F.col("sent") < F.date_sub(end, R.ANSWER_DAYS))))
    cost = t.campaigns.where((F.col("launch_date") >= F.add_months(end, -12)) & (F.col("launch_date") < end)).agg(
        F.coalesce(F.avg("cost_per_piece"), F.lit(0.0))).first()[0]
    reachable = t.contacts.where((F.col("active") == 1) & ~F.col("id").isin(*not_people)).select(F.col("id").alias("contact_id"))
    summary = L.repeat_summary(t.acts, as_of).persist()
    valued = L.lifetime_table(summary, L.fit_repeat_model(summary).params, threshold=threshold)
    people = valued.join(reachable, "contact_id", "left_semi").select(
        "contact_id", "avgamount", "p_alive", "score", "solicit", (F.col("p_alive") * F.col("freq")[0]).alias("gifts")).checkpoint()
    summary.unpersist()
    usual = people.agg(F.avg("gifts")).first()[0]
    chosen = people.where("solicit = 1").withColumn("likeness", F.try_divide("gifts", F.lit(usual))).drop("gifts", "solicit")
    return plan_mailings(chosen, rates, cost, pieces).drop("likeness").where("solicitations > 0")
