"""Jobs without a stated result: held-out accuracy and consistency of the long-term plan."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlens.plans import campaign as C
from donorlens.plans import long_term as LT
from donorlens.sources.tables import load_tables


def test_boosted_amount_beats_mean_on_held_out_givers(spark, sf01):
    t = load_tables(spark, sf01, ["acts", "contacts"])
    traits = LT.giver_traits(t.acts, t.contacts).where(F.col("avgamount").isNotNull()).persist()
    held = traits.where(F.xxhash64("contact_id") % 5 == 0)
    train = traits.join(held.select("contact_id"), "contact_id", "left_anti")
    model = LT.boosted_amount_model(train)
    mean = train.agg(F.avg("avgamount")).first()[0]
    r = model.transform(held).agg(
        F.sqrt(F.avg((F.col("predicted_amount") - F.col("avgamount")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("avgamount")) ** 2)).alias("mean")).first()
    assert r["model"] < r["mean"]


def test_boosting_takes_any_number_of_payment_codes(spark):
    traits = spark.range(600).selectExpr(
        "id as contact_id", "cast(id % 90 as double) as avgamount", "'North' as region", "'male' as gender",
        "concat('P', id % 90) as pay_met", "1.0 as recency", "1.0 as frequency", "0.0 as is_pa")
    model = LT.boosted_amount_model(traits, max_iter=5, min_leaf=1)
    unseen = traits.withColumn("pay_met", F.lit("new"))
    assert model.transform(traits.unionByName(unseen)).where("predicted_amount is not null").count() == 1200


def test_long_term_plan_is_consistent(spark, sf001):
    out = LT.long_term_solicitation(spark, sf001).collect()
    summary = LT.repeat_summary(spark, sf001).count()
    assert len(out) == summary == len({r["contact_id"] for r in out})
    for r in out:
        assert 0 <= r["p_alive"] <= 1 and 0 <= r["t_x"] <= r["T"]
        if r["clv"] is None:
            assert r["score"] is None and r["solicit"] is None
        else:
            assert r["score"] == pytest.approx(r["clv"] * r["p_alive"])
            assert r["solicit"] == int(r["score"] > 2)


def test_rf_propensity_matches_newton(spark, sf01):
    got = {r["contact_id"]: r["prob"] for r in C.rf_propensity(spark, sf01).collect()}
    rfm = C.rfm_features(spark, sf01).where("calibration = 1").toPandas()
    ok = (rfm.recency > 0) & (rfm.frequency > 0) & rfm.donation.notna()
    d = rfm[ok]
    X = np.column_stack([np.ones(len(d)), d.recency, d.frequency, d.recency * d.frequency,
                         np.log(d.recency), np.log(d.frequency.astype(float))])
    y = d.donation.to_numpy(float)
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        step = np.linalg.solve((X * (p * (1 - p))[:, None]).T @ X, X.T @ (y - p))
        b += step
        if np.abs(step).max() < 1e-12:
            break
    expect = 1 / (1 + np.exp(-X @ b))
    assert np.abs(np.array([got[c] for c in d.contact_id]) - expect).max() < 1e-6
    bad = rfm[~((rfm.recency > 0) & (rfm.frequency > 0))].contact_id
    assert all(got[c] is None for c in bad)


def test_validation_tables(spark, sf001, tmp_path):
    folder = str(tmp_path / "validation")
    lift = {r["q"]: r for r in C.propensity_model_validation(spark, sf001, k=50, output=folder).collect()}
    precision = spark.read.parquet(f"{folder}/precision").collect()
    assert {r["method"] for r in precision} == {"out_of_fold", "in_sample"}
    assert all(0 <= r["precision"] <= 1 for r in precision)
    assert spark.read.parquet(f"{folder}/gain_chart").count() > 0
    assert sorted(lift) == [0.01, 0.05, 0.10, 0.25]
    tr = load_tables(spark, sf001, ["targets"]).targets.where("calibration = 1")
    n, p = tr.count(), tr.where("donation = 1").count()
    for q, r in lift.items():
        assert r["perfect_rate"] == pytest.approx(min(1.0, q * n / p))
        assert 0 <= r["hit_rate"] <= r["perfect_rate"] + 1e-12
        assert r["lift"] == pytest.approx(r["hit_rate"] / q)
