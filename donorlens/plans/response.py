"""How people respond to mailings: attribution, response history, waiting times and checks of the solicit rule.

One person can hold a large share of all gifts.  Gifts are therefore reduced to one row
per person and day before anything needs a person's rows together, which bounds them by
the calendar; single gifts only meet one-row-per-key results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from donorlens.functions.columns import as_date, expected_value, solicit_flag
from donorlens.operators import gifts as G
from donorlens.operators import lifetime as L
from donorlens.operators import models as M
from donorlens.plans import campaign as C
from donorlens.sources.publish import job_root, publish
from donorlens.sources.tables import load_tables

ANSWER_DAYS = 150


def gift_attribution(spark: SparkSession, source: str, days: int = ANSWER_DAYS) -> DataFrame:
    """Credit each gift to the campaign that prompted it.

    A recorded campaign code stays.  A gift without one goes to the latest solicitation
    its giver received up to ``days`` days before, ties to the greater code; monthly
    debits answer no mailing.  ``days_since_solicitation`` counts from the latest
    solicitation for the credited campaign in that time.

    Time is cut into stretches of ``days`` + 1 days, and a solicitation visits its own and
    the next one, so a gift day only meets solicitations of about its own time.
    """
    t = load_tables(spark, source, ["acts", "actions"])
    gifts = G.distinct_gifts(t.acts, ["contact_id", "act_date", "amount", "act_type_id", "campaign_id"])

    def stretch(date: str) -> Column:
        return F.floor(F.unix_date(date) / (days + 1))

    sent = (t.actions.where(F.col("campaign_id").isNotNull())
            .select(F.col("contact_id").alias("c"), F.col("campaign_id").alias("prompt"), F.col("action_date").alias("sent")))
    by_code = sent.distinct().withColumn("code", F.col("prompt"))
    by_day = sent.groupBy("c", "sent").agg(F.max("prompt").alias("prompt")).withColumn("code", F.lit(None).cast("string"))
    prompts = by_code.unionByName(by_day).withColumn(
        "s", F.explode(F.array(stretch("sent"), stretch("sent") + 1)))
    asked = (gifts.where(F.col("campaign_id").isNotNull() | (F.upper("act_type_id") != "PA"))
             .select("contact_id", "act_date", "campaign_id").distinct().withColumn("s_gift", stretch("act_date")))
    since = F.datediff("act_date", "sent")
    found = (asked.join(prompts, (F.col("contact_id") == F.col("c")) & (F.col("s_gift") == F.col("s"))
                        & F.col("campaign_id").eqNullSafe(F.col("code")) & since.between(0, days))
             .groupBy("contact_id", "act_date", "campaign_id").agg(F.max(F.struct("sent", "prompt")).alias("best"))
             .select(F.col("contact_id").alias("c"), F.col("act_date").alias("d"), F.col("campaign_id").alias("code"), "best"))
    joined = gifts.join(found, (F.col("contact_id") == F.col("c")) & (F.col("act_date") == F.col("d"))
                        & F.col("campaign_id").eqNullSafe(F.col("code")), "left")
    recorded = F.col("campaign_id").isNotNull()
    best = F.when(recorded | (F.upper("act_type_id") != "PA"), F.col("best"))
    return joined.select(
        "id", "contact_id", "act_date", "amount",
        F.coalesce("campaign_id", best["prompt"]).alias("attributed_campaign"),
        F.when(recorded, "recorded").when(best.isNotNull(), "inferred").otherwise("none").alias("source"),
        F.datediff("act_date", best["sent"]).alias("days_since_solicitation"))


GIFT_ATTRIBUTION_SQL = """
with g as (select distinct id, contact_id, act_date, amount, act_type_id, campaign_id from acts),
m as (select g.id, arg_max(a.campaign_id, (a.action_date, a.campaign_id)) as prompt, max(a.action_date) as sent
      from g join actions a on a.contact_id = g.contact_id and a.campaign_id is not null
           and datediff('day', a.action_date, g.act_date) between 0 and 150
           and (g.campaign_id = a.campaign_id or g.campaign_id is null and upper(g.act_type_id) <> 'PA')
      group by g.id)
select id, contact_id, act_date, amount, coalesce(g.campaign_id, m.prompt) as attributed_campaign,
       case when g.campaign_id is not null then 'recorded' when m.prompt is not null then 'inferred' else 'none' end as source,
       datediff('day', m.sent, act_date) as days_since_solicitation
from g left join m using (id)
"""


def first_solicitations(actions: DataFrame) -> DataFrame:
    """One row per person and campaign, with the ``day`` of the first solicitation."""
    return (actions.where(F.col("campaign_id").isNotNull()).groupBy("contact_id", "campaign_id")
            .agg(F.min("action_date").alias("day")))


def timeline(gifts: DataFrame, asked: DataFrame) -> DataFrame:
    """Gift days and solicitations (``mailed`` = 1) of every person as rows with a ``day``.

    Gifts that carry a campaign have one row per day and campaign.
    """
    keys = [c for c in ("contact_id", "campaign_id") if c in gifts.columns]
    days = gifts.groupBy(*keys, F.col("act_date").alias("day")).agg(
        F.count("amount").alias("n"), F.sum("amount").alias("total"), F.max("amount").alias("most"))
    return days.withColumn("gift_day", F.col("day")).unionByName(asked.withColumn("mailed", F.lit(1)), allowMissingColumns=True)


def by_day() -> WindowSpec:
    """A person's timeline in order of day, for frames in days."""
    return Window.partitionBy("contact_id").orderBy(F.unix_date("day"))


def known_before() -> list[Column]:
    """What was known of a person up to the day before each row of the timeline."""
    before, year = by_day().rangeBetween(Window.unboundedPreceding, -1), by_day().rangeBetween(-365, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    return [F.coalesce(F.datediff("day", F.max("gift_day").over(before)) / 365, F.lit(0.0)).alias("recency"),
            n.alias("frequency"), F.coalesce(F.try_divide(F.sum("total").over(before), n), F.lit(0.0)).alias("avgamount"),
            F.coalesce(F.max("most").over(before), F.lit(0.0)).alias("maxamount"),
            F.count("mailed").over(year).alias("solicitations_12m")]


def with_answers(mailings: DataFrame, gifts: DataFrame) -> DataFrame:
    """Add to mailings with a ``sent`` date whether they brought a gift (``donation``) and its ``amount``."""
    answers = (gifts.where(F.col("campaign_id").isNotNull())
               .groupBy(F.col("contact_id").alias("c"), F.col("campaign_id").alias("code"), F.col("act_date").alias("given"))
               .agg(F.sum("amount").alias("amount")))
    outcome = (mailings.select("contact_id", "campaign_id", "sent")
               .join(answers, (F.col("contact_id") == F.col("c")) & (F.col("campaign_id") == F.col("code"))
                     & (F.col("given") >= F.col("sent")))
               .groupBy("contact_id", "campaign_id").agg(F.lit(1).alias("gave"), F.sum("amount").alias("amount")))
    return mailings.join(outcome, ["contact_id", "campaign_id"], "left").select(
        *(mailings[c] for c in mailings.columns), F.coalesce("gave", F.lit(0)).alias("donation"), "amount")


def solicitation_history(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Every past solicitation with what was known when it was sent, and the gift it brought.

    One row per person and campaign, sent on the first date.  Gift days and solicitations of
    a person are put in one order, and running totals up to the day before give the features.
    The table is stored under ``output`` (by default the job folder below the session's
    checkpoint directory); a rerun replaces it.
    """
    t = load_tables(spark, source, ["acts", "actions"])
    gifts = G.distinct_gifts(t.acts, ["contact_id", "amount", "act_date", "campaign_id"])
    known = timeline(gifts, first_solicitations(t.actions)).select(
        "contact_id", "campaign_id", "day", "gift_day", "total", "mailed", *known_before())
    # A person's rows are together by now, so gifts meet the mailing they answer without another shuffle.
    since = (Window.partitionBy("contact_id", "campaign_id").orderBy(F.desc_nulls_first(F.unix_date("day")))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    given = F.when(F.col("gift_day").isNotNull(), F.col("total"))
    answered = known.select("*", (F.count("gift_day").over(since) > 0).cast("int").alias("donation"), F.sum(given).over(since).alias("amount"))
    history = answered.where("mailed = 1").select(
        "contact_id", "campaign_id", F.col("day").alias("sent"), "recency", "frequency", "avgamount", "maxamount",
        "solicitations_12m", "donation", "amount")
    return spark.read.parquet(publish(history, output or job_root(spark, "solicitation_history")))


SOLICITATION_HISTORY_SQL = """
with g as (select distinct id, contact_id, act_date, amount, campaign_id from acts),
s as (select contact_id, campaign_id, min(action_date) as sent from actions where campaign_id is not null group by all),
f as (select s.contact_id, s.campaign_id, max(g.act_date) as d, count(g.amount) as n, avg(g.amount) as av, max(g.amount) as mx
      from s join g on g.contact_id = s.contact_id and g.act_date < s.sent group by all),
p as (select s.contact_id, s.campaign_id, count(*) as n from s join s o on o.contact_id = s.contact_id
           and datediff('day', o.sent, s.sent) between 1 and 365 group by all),
r as (select s.contact_id, s.campaign_id, sum(g.amount) as amount from s join g
           on g.contact_id = s.contact_id and g.campaign_id = s.campaign_id and g.act_date >= s.sent group by all)
select contact_id, campaign_id, sent, coalesce(datediff('day', f.d, sent) / 365.0, 0) as recency,
       coalesce(f.n, 0) as frequency, coalesce(f.av, 0) as avgamount, coalesce(f.mx, 0) as maxamount,
       coalesce(p.n, 0) as solicitations_12m, (r.contact_id is not null)::int as donation, r.amount
from s left join f using (contact_id, campaign_id) left join p using (contact_id, campaign_id)
     left join r using (contact_id, campaign_id)
"""


def next_gift_survival(spark: SparkSession, source: str, as_of=G.AS_OF) -> DataFrame:
    """How long givers wait for their next gift, those still waiting included (Kaplan-Meier).

    Monthly debits are left out and several gifts on a day are one.  ``still_waiting`` is the
    estimated share whose wait is longer than ``days``, after a first gift and after later ones.
    """
    acts = load_tables(spark, source, ["acts"]).acts
    days = (acts.where((F.col("act_date") < as_date(as_of)) & (F.upper("act_type_id") != "PA"))
            .select("contact_id", "act_date").distinct())
    order = Window.partitionBy("contact_id").orderBy("act_date")
    following = F.lead("act_date").over(order)
    waits = days.select(F.lag("act_date").over(order).isNull().alias("after_first"), following.isNotNull().alias("ended"),
                        F.datediff(F.coalesce(following, as_date(as_of)), "act_date").alias("days"))
    counts = waits.groupBy("after_first", "days").agg(
        F.count_if("ended").alias("given"), F.count_if(~F.col("ended")).alias("cut_off"))
    # From here on there is one row per length of wait, which the calendar bounds.
    lengths = Window.partitionBy("after_first").orderBy("days")
    longer = lengths.rowsBetween(0, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("given") + F.col("cut_off")).over(longer))
    kept = F.product(1 - F.col("given") / F.col("at_risk")).over(lengths)
    return at_risk.select("after_first", "days", "at_risk", "given", "cut_off", kept.alias("still_waiting"))


NEXT_GIFT_SURVIVAL_SQL = """
with d as (select distinct contact_id, act_date from acts where act_date < date '2018-06-26' and upper(act_type_id) <> 'PA'),
w as (select lag(act_date) over o is null as after_first, lead(act_date) over o as n, act_date from d
      window o as (partition by contact_id order by act_date)),
c as (select after_first, datediff('day', act_date, coalesce(n, date '2018-06-26'))::int as days,
             count(n) as given, count(*) - count(n) as cut_off from w group by all),
r as (select after_first, days, (sum(given + cut_off) over (partition by after_first order by days desc))::bigint as at_risk,
             given, cut_off from c)
select after_first, days, at_risk, given, cut_off,
       case when bool_or(given = at_risk) over o then 0.0
            else exp(sum(case when given < at_risk then ln(1 - given / at_risk) end) over o) end as still_waiting
from r window o as (partition by after_first order by days)
"""


def solicitation_rule_validation(spark: SparkSession, source: str, threshold: float = C.THRESHOLD, k: int = 5) -> DataFrame:
    """What the solicit rule selects and rejects among contacts with a known outcome.

    Every training contact is judged by models fitted without its fold: expected gift beside
    the gift that came, summed over contacts selected (1), rejected (0) and not scored (null).
    """
    t = load_tables(spark, source, ["targets", "acts"])
    probs = C.out_of_fold_propensity(spark, source, k=k).select("contact_id", "fold", "prob")
    feats = G.amount_features(t.targets, t.acts).where(F.col("calibration") == 1)
    rows = feats.join(probs, "contact_id").select(
        "contact_id", "fold", "prob", "donation", "targetamount", "avgamount", "maxamount").persist()
    donors = rows.where(F.col("donation") == 1)
    judged = reduce(DataFrame.unionByName, [
        M.score_amount(M.fit_amount(donors.where(F.col("fold") != fold)), rows.where(F.col("fold") == fold), out="gift")
        for fold in range(1, k + 1)])
    expected = expected_value(F.col("prob"), F.col("gift"))
    result = (judged.withColumn("expected", expected).withColumn("solicit", solicit_flag(expected, threshold))
              .groupBy("solicit").agg(
                  F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("donation") == 1).alias("responders"),
                  F.sum("expected").alias("expected_revenue"), F.coalesce(F.sum("targetamount"), F.lit(0.0)).alias("revenue"))
              .withColumn("revenue_per_contact", F.col("revenue") / F.col("contacts")))
    found = result.collect()  # three rows at most
    rows.unpersist()
    return spark.createDataFrame(found, result.schema)


def calibrate(scored: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """Add ``calibrated_prob``: the least-squares non-decreasing function of ``prob`` fitted to ``donation``."""
    fit_rows = fit_rows.where(F.col("prob").isNotNull() & F.col("donation").isNotNull())
    if fit_rows.isEmpty():
        return scored.withColumn("calibrated_prob", F.lit(None).cast("double"))
    # Equal probabilities count once, with their mean outcome and number as weight.
    points = fit_rows.groupBy("prob").agg(F.avg("donation").alias("label"), F.count("*").cast("double").alias("weight"))
    model = IsotonicRegression(featuresCol="prob", labelCol="label", weightCol="weight").fit(points)
    given = scored.withColumn("x", F.coalesce("prob", F.lit(0.0)))
    return (model.setFeaturesCol("x").transform(given)
            .withColumn("calibrated_prob", F.when(F.col("prob").isNotNull(), F.col("prediction"))).drop("x", "prediction"))


def calibrated_propensity(spark: SparkSession, source: str) -> DataFrame:
    """Donation probabilities corrected to the response rates seen at their level.

    Training contacts carry their out-of-fold probability and calibrate all others too.
    """
    held_out = C.out_of_fold_propensity(spark, source).select("contact_id", "donation", "prob")
    others = C.propensity_scores(spark, source).where(F.coalesce("calibration", F.lit(0)) != 1)
    training = held_out.select("contact_id", F.lit(1).alias("calibration"), "donation", "prob").checkpoint()
    scored = training.unionByName(others.select("contact_id", "calibration", "donation", "prob"))
    return calibrate(scored, training).select("contact_id", "calibration", "prob", "calibrated_prob")


def long_term_backtest(spark: SparkSession, source: str, as_of="2008-06-26", years: int = 10) -> DataFrame:
    """Gifts and amounts that the repeat-gift model forecasts at a past date, beside those that came.

    One row per whole years since a giver's last gift and forecast year.
    """
    acts = load_tables(spark, source, ["acts"]).acts
    summary = L.repeat_summary(acts, as_of).persist()
    params = L.fit_repeat_model(summary).params
    idle = F.floor(F.round((F.col("T") - F.col("t_x")) * L.DAYS_PER_YEAR) / 365).cast("int").alias("idle_years")
    # Forecasts are summed per year without a row per giver and year; what came meets one row per giver.
    freq = L.yearly_frequencies(F.col("expected"), years).alias("freq")
    forecast = L.with_expectations(summary, params, years).select(idle, "avgamount", freq).groupBy("idle_years").agg(
        F.count("*").alias("givers"), F.array(*(F.struct(
            F.lit(i + 1).alias("year"), F.sum(F.col("freq")[i]).alias("expected_gifts"),
            F.coalesce(F.sum(F.col("avgamount") * F.col("freq")[i]), F.lit(0.0)).alias("expected_amount")) for i in range(years))).alias("f"))
    later = F.datediff("act_date", as_date(as_of))
    days = (G.distinct_gifts(acts.where(later.between(0, 365 * years - 1)), ["contact_id", "act_date", "amount"])
            .groupBy("contact_id", "act_date").agg(F.sum("amount").alias("amount")))
    givers = summary.select("contact_id", idle, F.col("avgamount").isNotNull().alias("valued"))
    came = (days.join(givers, "contact_id").groupBy("idle_years", F.floor(later / 365 + 1).cast("int").alias("year"))
            .agg(F.count("*").alias("days"), F.sum(F.when(F.col("valued"), F.col("amount"))).alias("amount")))
    return (forecast.select("idle_years", "givers", F.inline("f")).join(came, ["idle_years", "year"], "left").select(
        "idle_years", "year", "givers", "expected_gifts", F.coalesce("days", F.lit(0)).alias("actual_gifts"),
        "expected_amount", F.coalesce("amount", F.lit(0.0)).alias("actual_amount")))
