"""Next-campaign jobs: features, evaluation, propensity, gift size and decisions.

Each public function takes ``(spark, source)`` -- ``source`` is the folder
that holds the donor tables as Parquet -- and returns a DataFrame.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.columns import as_date, expected_value, solicit_flag
from donorlens.operators import features as FT
from donorlens.operators import gifts as G
from donorlens.operators import models as M
from donorlens.operators import ranking as R
from donorlens.sources.publish import job_root, publish
from donorlens.sources.tables import load_tables

log = logging.getLogger(__name__)

AS_OF = G.AS_OF
THRESHOLD = 2.0


def _t(spark, source, *names):
    return load_tables(spark, source, names)


# ---------------------------------------------------------------- features

def rfm_features(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Recency, frequency and mean / largest gift of each target, whole history."""
    t = _t(spark, source, "targets", "acts")
    return G.rfm(t.targets, t.acts, as_of)


def rfm_backtest(spark: SparkSession, source: str, as_of=AS_OF, until=AS_OF) -> DataFrame:
    """The same features from gifts dated before ``until`` only, so none leaks in."""
    t = _t(spark, source, "targets", "acts")
    return G.rfm(t.targets, t.acts, as_of, until=until).drop("calibration", "donation")


def latest_payment_method(spark: SparkSession, source: str) -> DataFrame:
    """Payment method of each target's latest gift, or 'missing'."""
    t = _t(spark, source, "targets", "acts")
    return G.payment_method(t.targets, t.acts)


def recurring_donor_flag(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Direct debits of each target in the year before the scoring date."""
    t = _t(spark, source, "targets", "acts")
    return G.recurring_flag(t.targets, t.acts, as_of)


def solicitation_count(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Campaign solicitations per person after the start of the five-year window."""
    t = _t(spark, source, "actions")
    return G.solicitation_count(t.actions, as_of)


def campaign_response(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Campaigns answered in five years and the mean of the per-campaign mean gifts."""
    t = _t(spark, source, "acts")
    return G.campaign_response(t.acts, as_of)


def contact_region(spark: SparkSession, source: str) -> DataFrame:
    """Postcode prefix and region of each target."""
    t = _t(spark, source, "targets", "contacts")
    return FT.contact_region(t.targets, t.contacts)


def contact_gender(spark: SparkSession, source: str) -> DataFrame:
    """Gender category of each target from its contact's title."""
    t = _t(spark, source, "targets", "contacts")
    return FT.contact_gender(t.targets, t.contacts)


def amount_features(spark: SparkSession, source: str) -> DataFrame:
    """Observed campaign gift beside past mean and largest gift, with their logs."""
    t = _t(spark, source, "targets", "acts")
    return G.amount_features(t.targets, t.acts)


def build_features(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    t = _t(spark, source, "targets", "contacts", "acts", "actions")
    return FT.feature_table(t.targets, t.contacts, t.acts, t.actions, as_of)


def campaign_feature_table(spark: SparkSession, source: str, as_of=AS_OF,
                           output: str | None = None) -> DataFrame:
    """Build the feature table, store it keyed by contact_id, and return it.

    The table is stored at ``output`` (by default the
    job folder below the session's checkpoint directory) and read back, so
    later steps start from stored features instead of re-running the joins.
    The null profile of the merged table is logged.
    """
    features = build_features(spark, source, as_of)
    path = publish(features.repartition("contact_id"), output or job_root(spark, "feature_table"))
    stored = spark.read.parquet(path)
    nulls = FT.null_profile(stored).where(F.col("null_count") > 0).collect()
    log.info("feature table %s: columns with nulls %s", path,
             {r["column_name"]: r["null_count"] for r in nulls})
    return stored


def null_profile(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Missing values per column of the merged feature table."""
    return FT.null_profile(build_features(spark, source, as_of))


def category_levels(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Levels of pay_met, prefix_cat and zip_dep and the indicator each becomes."""
    return FT.category_levels(build_features(spark, source, as_of))


def design_matrix(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Numeric features plus one 0/1 column per category level, with the split flag."""
    return FT.design_matrix(build_features(spark, source, as_of)).df


def calibration_summary(spark: SparkSession, source: str) -> DataFrame:
    """Training rows, responders and rows to score on the campaign list."""
    t = _t(spark, source, "targets")
    tr = F.col("calibration") == 1
    agg = t.targets.agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(tr).alias("training_rows"),
        F.count_if(tr & (F.col("donation") == 1)).alias("responders"),
        F.count_if(F.col("calibration") == 0).alias("scoring_rows"))
    return agg.select("targets", "training_rows", "responders", "scoring_rows",
                      F.try_divide(F.col("responders").cast("double"), F.col("training_rows"))
                      .alias("response_rate"))


def response_by_solicitations(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Response rate of training targets by solicitations received in five years."""
    t = _t(spark, source, "targets", "actions")
    train = t.targets.where(F.col("calibration") == 1).select("contact_id", "donation")
    joined = train.join(G.solicitation_count(t.actions, as_of), "contact_id", "left")
    return (joined.groupBy("campaign_solicitations")
            .agg(F.count(F.lit(1)).alias("targets"),
                 F.count_if(F.col("donation") == 1).alias("responders"))
            .select(F.col("campaign_solicitations").cast("bigint"), "targets", "responders",
                    (F.col("responders") / F.col("targets")).alias("response_rate")))


def solicitation_fatigue(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Response rate of training targets by solicitations in the last twelve months and five years.

    One row per pair of counts, and per value of either count over all values of the
    other (null), to see whether more mail lowers response.
    """
    t = _t(spark, source, "targets", "actions")
    sent = F.col("action_date")
    counts = (t.actions.where(F.col("campaign_id").isNotNull() & (sent <= as_date(as_of))).groupBy("contact_id")
              .agg(*(F.count_if(sent > F.add_months(as_date(as_of), -months)).alias(name)
                     for name, months in (("solicitations_12m", 12), ("solicitations_5y", 60)))))
    train = t.targets.where(F.col("calibration") == 1).join(counts, "contact_id", "left").fillna(
        0, ["solicitations_12m", "solicitations_5y"])
    sets = [[F.col("solicitations_12m"), F.col("solicitations_5y")], [F.col("solicitations_12m")], [F.col("solicitations_5y")]]
    return (train.groupingSets(sets, "solicitations_12m", "solicitations_5y")
            .agg(F.count(F.lit(1)).alias("targets"), F.count_if(F.col("donation") == 1).alias("responders"))
            .withColumn("response_rate", F.col("responders") / F.col("targets")))


SOLICITATION_FATIGUE_SQL = """
with s as (select t.contact_id, any_value(t.donation) as donation,
                  count(*) filter (where a.action_date > date '2017-06-26') as solicitations_12m,
                  count(*) filter (where a.action_date > date '2013-06-26') as solicitations_5y
           from targets t left join actions a on a.contact_id = t.contact_id and a.campaign_id is not null
                and a.action_date <= date '2018-06-26'
           where t.calibration = 1 group by t.contact_id)
select solicitations_12m, solicitations_5y, count(*) as targets, count(*) filter (where donation = 1) as responders,
       (count(*) filter (where donation = 1)) / count(*) as response_rate
from s group by grouping sets ((solicitations_12m, solicitations_5y), (solicitations_12m), (solicitations_5y))
"""


# -------------------------------------------------------- ranking reports

def _stand_in_scores(spark, source, as_of=AS_OF) -> DataFrame:
    """Training rows scored by frequency / (1 + recency), null without gifts."""
    t = _t(spark, source, "targets", "acts")
    train = G.rfm(t.targets, t.acts, as_of).where(F.col("calibration") == 1)
    score = F.when(F.col("frequency") != 0, F.col("frequency") / (1 + F.col("recency")))
    return train.select("contact_id", score.alias("score"), "donation")


def fold_assignment(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Five round-robin folds over the training rows in contact order."""
    t = _t(spark, source, "targets")
    train = t.targets.where(F.col("calibration") == 1).select("contact_id")
    return R.assign_folds(train, k).select("contact_id", "fold")


def score_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Training rows ranked by score, best first."""
    ranked = R.rank_by_score(_stand_in_scores(spark, source))
    return ranked.df.select("contact_id", "score", "donation", "rank")


def precision_at_k(spark: SparkSession, source: str, k: int = 2000) -> DataFrame:
    """Share of donors among the k best-scored training rows."""
    return R.precision_at_k(R.rank_by_score(_stand_in_scores(spark, source)), k)


def gain_chart(spark: SparkSession, source: str) -> DataFrame:
    """Cumulative share of donors by list depth beside the random and perfect lines."""
    return R.gain_chart(_stand_in_scores(spark, source))


def lift_table(spark: SparkSession, source: str) -> DataFrame:
    """Hit rate, perfect rate, lift and improvement at 1, 5, 10 and 25 percent."""
    return R.lift_table(R.rank_by_score(_stand_in_scores(spark, source)))


def expected_value_decisions(spark: SparkSession, source: str, threshold=THRESHOLD) -> DataFrame:
    """Expected value and solicit flag from stand-in probability and gift."""
    t = _t(spark, source, "targets", "acts")
    rows = G.rfm(t.targets, t.acts).where(F.col("calibration") == 0)
    prob = F.least(F.lit(1.0), F.col("frequency") / 20.0)
    amount = F.when(F.col("avgamount") > 0, F.col("avgamount"))
    return decide(rows.select("contact_id", prob.alias("prob"), amount.alias("amount")), threshold)


def decide(scored: DataFrame, threshold=THRESHOLD) -> DataFrame:
    """predict = prob x amount and the solicit flag (null stays null)."""
    ev = expected_value(F.col("prob"), F.col("amount"))
    return scored.select("contact_id", "prob", "amount", ev.alias("predict"),
                         solicit_flag(ev, threshold).alias("solicit"))


# ------------------------------------------------------------- propensity

def _design(spark, source, as_of=AS_OF) -> FT.Design:
    features = build_features(spark, source, as_of).persist()
    return FT.design_matrix(features)


def _propensity_fit(design: FT.Design) -> M.Propensity:
    train = design.df.where((F.col("calibration") == 1) & F.col("complete"))
    return M.fit_propensity(train, design.columns, groups=design.groups)


def propensity_scores(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """P(donation) for every target from the logit fitted on complete training rows."""
    design = _design(spark, source, as_of)
    prop = _propensity_fit(design)
    return M.score_propensity(prop, design.df).select("contact_id", "calibration", "donation", "prob")


def _oof(design: FT.Design, k=5) -> DataFrame:
    train = design.df.where(F.col("calibration") == 1)
    folded = train.join(R.assign_folds(train.select("contact_id"), k), "contact_id")  # only keys are ranked
    return (M.out_of_fold_scores(folded, design.columns, k, groups=design.groups)
            .select("contact_id", "fold", "donation", "prob"))


def out_of_fold_propensity(spark: SparkSession, source: str, as_of=AS_OF, k: int = 5) -> DataFrame:
    """Five-fold cross-validated probabilities of the training rows."""
    return _oof(_design(spark, source, as_of), k)


def _in_sample(design: FT.Design) -> DataFrame:
    prop = _propensity_fit(design)
    return (M.score_propensity(prop, design.df.where(F.col("calibration") == 1))
            .select("contact_id", "donation", F.col("prob").alias("score")))


def _overfit(design: FT.Design, k_top=2000, folds=5, ins: R.Ranked | None = None) -> DataFrame:
    oof = _oof(design, folds).select("contact_id", "donation", F.col("prob").alias("score"))
    ins = ins if ins is not None else R.rank_by_score(_in_sample(design))
    a = R.precision_at_k(R.rank_by_score(oof), k_top).select(F.lit("out_of_fold").alias("method"), "*")
    b = R.precision_at_k(ins, k_top).select(F.lit("in_sample").alias("method"), "*")
    return a.unionByName(b)


def overfit_report(spark: SparkSession, source: str, as_of=AS_OF, k: int = 2000) -> DataFrame:
    """Top-k precision under cross-validated beside in-sample probabilities."""
    return _overfit(_design(spark, source, as_of), k)


def propensity_model_validation(spark: SparkSession, source: str, as_of=AS_OF, k: int = 2000,
                                output: str | None = None) -> DataFrame:
    """Validate the donation model: out-of-fold and in-sample precision, gain chart, lift.

    Stores the tables ``precision``, ``gain_chart`` and ``lift`` under ``output`` (by
    default the job folder below the session's checkpoint directory); a rerun replaces
    them.  Returns the lift table of the in-sample probabilities.
    """
    root = output or job_root(spark, "propensity_validation")
    design = _design(spark, source, as_of)
    ranked = R.rank_by_score(_in_sample(design), running=True)  # shared by all three reports
    publish(_overfit(design, k, ins=ranked), f"{root}/precision")
    publish(R.gain_chart_from(ranked), f"{root}/gain_chart")
    return spark.read.parquet(publish(R.lift_table(ranked), f"{root}/lift"))


def rf_propensity(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    """Alternative logit on recency, frequency, their product and logarithms."""
    t = _t(spark, source, "targets", "acts")
    train = G.rfm(t.targets, t.acts, as_of).where(F.col("calibration") == 1)
    ok = (F.col("recency") > 0) & (F.col("frequency") > 0)
    terms = train.select(
        "contact_id", "donation", ok.alias("complete"),
        F.col("recency").alias("recency"), F.col("frequency").cast("double").alias("frequency"),
        (F.col("recency") * F.col("frequency")).alias("recency_x_frequency"),
        F.when(ok, F.log("recency")).alias("log_recency"),
        F.when(ok, F.log("frequency")).alias("log_frequency"))
    cols = ["recency", "frequency", "recency_x_frequency", "log_recency", "log_frequency"]
    prop = M.fit_propensity(terms.where(F.col("complete")), cols)
    return M.score_propensity(prop, terms).select("contact_id", "donation", "prob")


# ------------------------------------------------------------- gift size

def _amount_model(spark, source) -> tuple[M.AmountModel, DataFrame]:
    t = _t(spark, source, "targets", "acts")
    feats = G.amount_features(t.targets, t.acts)
    donors = feats.where((F.col("calibration") == 1) & (F.col("donation") == 1))
    return M.fit_amount(donors), feats


def amount_model(spark: SparkSession, source: str) -> DataFrame:
    """Coefficients of ln gift on ln past mean and ln past largest gift."""
    model, _ = _amount_model(spark, source)
    return M.amount_model_frame(spark, model)


def predicted_gift_amount(spark: SparkSession, source: str) -> DataFrame:
    """Predicted gift size of every contact to score."""
    model, feats = _amount_model(spark, source)
    rows = feats.where(F.col("calibration") == 0).select("contact_id", "avgamount", "maxamount")
    return M.score_amount(model, rows)


def amount_model_validation(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Error of the gift-size model on the gifts it was fitted on and on gifts held out of the fit."""
    model, feats = _amount_model(spark, source)
    positive = (F.col("targetamount") > 0) & (F.col("avgamount") > 0) & (F.col("maxamount") > 0)
    donors = feats.where((F.col("calibration") == 1) & (F.col("donation") == 1) & positive)
    rows = donors.join(fold_assignment(spark, source, k), "contact_id").select(
        "fold", "targetamount", "avgamount", "maxamount").persist()
    parts = [M.score_amount(model, rows, out="predicted").withColumn("method", F.lit("in_sample"))]
    for fold in range(1, k + 1):
        fitted = M.fit_amount(rows.where(F.col("fold") != fold))
        parts.append(M.score_amount(fitted, rows.where(F.col("fold") == fold), out="predicted")
                     .withColumn("method", F.lit("out_of_fold")))
    error = F.col("predicted") - F.col("targetamount")
    found = reduce(DataFrame.union, parts).where(F.col("predicted").isNotNull()).groupBy("method").agg(
        F.count(F.lit(1)).alias("donors"),
        F.sqrt(F.avg(F.pow(F.log("predicted") - F.log("targetamount"), 2))).alias("rmse_log"),
        F.avg(F.abs(error)).alias("mean_absolute_error"), F.avg("targetamount").alias("mean_gift"),
        F.avg("predicted").alias("mean_predicted")).collect()
    rows.unpersist()
    by_method = {r.method: tuple(r) for r in found}
    return spark.createDataFrame(
        [by_method.get(m, (m, 0, None, None, None, None)) for m in ("in_sample", "out_of_fold")],
        "method string, donors bigint, rmse_log double, mean_absolute_error double, mean_gift double, mean_predicted double")


# ------------------------------------------------------------- flagship

def score_campaign(spark: SparkSession, source: str, as_of=AS_OF, threshold=THRESHOLD,
                   output: str | None = None) -> DataFrame:
    """Score every contact to solicit by expected gift and decide whom to solicit.

    Steps: build and store the feature table; fit the logit on complete
    training rows and the gift-size model on training donors; predict =
    P(donation) x predicted gift; solicit above ``threshold``; write the
    decisions as tab-separated text (header ``contact_id``, ``solicit``,
    ``NA`` for missing), replacing those of an earlier run; log the
    number of contacts to solicit.
    """
    root = output or job_root(spark, "campaign_scoring")
    features = campaign_feature_table(spark, source, as_of, output=f"{root}/features")
    design = FT.design_matrix(features)
    prop = _propensity_fit(design)
    scoring = M.score_propensity(prop, design.df.where(F.col("calibration") == 0))
    train, to_score = FT.calibration_split(features)
    observed = _t(spark, source, "targets").targets.select("contact_id", F.col("amount").alias("targetamount"))
    amodel = M.fit_amount(FT.responders(train).join(observed, "contact_id"))
    amounts = (M.score_amount(amodel, to_score.select("contact_id", "avgamount", "maxamount"))
               .select("contact_id", "amount"))
    decisions = decide(M.align_scores(scoring.select("contact_id", "prob"), amounts), threshold)
    path = publish(decisions, f"{root}/scores")
    stored = spark.read.parquet(path)
    export_path = export_decisions(stored, f"{root}/decisions")
    selected = FT.select_profitable(stored, threshold).count()
    log.info("contacts to solicit: %d (decisions in %s)", selected, export_path)
    return stored


def export_decisions(decisions: DataFrame, folder: str) -> str:
    """Write ``contact_id``, ``solicit`` as tab-separated text with a header, NA for null."""
    return publish(decisions.select("contact_id", "solicit"), folder, "csv", sep="\t", header=True, nullValue="NA")


def campaign_totals(scored: DataFrame) -> DataFrame:
    """Rows scored, rows with a decision and contacts selected in a scored list."""
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.count("solicit").alias("decided"),
                      F.count_if(F.col("solicit") == 1).alias("selected"),
                      F.sum(F.when(F.col("solicit") == 1, F.col("predict"))).alias("expected_revenue"))


def campaign_selection_totals(spark: SparkSession, source: str, as_of=AS_OF,
                              threshold=THRESHOLD) -> DataFrame:
    """How many contacts the scoring job selects, and the expected gifts from them."""
    return campaign_totals(score_campaign(spark, source, as_of, threshold))


def accuracy_report(scored: DataFrame, score: str = "prob", label: str = "donation") -> DataFrame:
    """Exact area under the ROC curve and mean log loss of probabilities.

    Rows without a score or a label are left out.  The AUC is MLlib's exact
    computation (no binning); the log loss clips probabilities to
    [1e-15, 1 - 1e-15].
    """
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).alias("p"), F.col(label).cast("double").alias("y")).persist()
    try:
        ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y",
                                           metricName="areaUnderROC", numBins=0)
        stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos")).first()
        n, pos = int(stats["n"]), int(stats["pos"] or 0)
        auc = ev.evaluate(rows) if 0 < pos < n else None
        pc = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
        loss = F.avg(-(F.col("y") * F.log(pc) + (1 - F.col("y")) * F.log(1 - pc)))
        return rows.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                        F.lit(auc).cast("double").alias("auc"), loss.alias("log_loss"))
    finally:
        rows.unpersist()


def propensity_holdout_accuracy(spark: SparkSession, source: str, as_of=AS_OF, k: int = 5) -> DataFrame:
    """Held-out quality of the donation model: AUC and log loss, out-of-fold beside in-sample."""
    design = _design(spark, source, as_of)
    oof = accuracy_report(_oof(design, k)).select(F.lit("out_of_fold").alias("method"), "*")
    ins = accuracy_report(_in_sample(design), score="score").select(F.lit("in_sample").alias("method"), "*")
    return oof.unionByName(ins)

