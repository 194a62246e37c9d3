"""Donation and gift-size models against closed forms and NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlens.operators import features as FT
from donorlens.operators import models as M
from donorlens.plans import campaign as C


def test_logit_known_answer(spark):
    # Rows made up for the test, with a known maximum-likelihood answer.
    rows = [(i, 0, int(i == 0)) for i in range(4)] + [(i, 1, int(i != 4)) for i in range(4, 8)]
    df = spark.createDataFrame(rows, "contact_id long, is_pa int, donation int").withColumn("complete", F.lit(True))
    prop = M.fit_propensity(df, ["is_pa"])
    probs = {r["is_pa"]: r["prob"] for r in M.score_propensity(prop, df).collect()}
    assert probs[0] == pytest.approx(0.25, abs=1e-9) and probs[1] == pytest.approx(0.75, abs=1e-9)
    coef = prop.model.coefficients[0]
    assert prop.model.intercept == pytest.approx(-math.log(3), abs=1e-7)
    assert coef == pytest.approx(2 * math.log(3), abs=1e-7)


def test_amount_known_answer(spark):
    rows = [(1.0, 1.0, 2.0), (4.0, 16.0, 8.0), (9.0, 16.0, 12.0), (16.0, 81.0, 24.0), (0.0, 0.0, 20.0)]
    df = spark.createDataFrame(rows, "avgamount double, maxamount double, targetamount double")
    m = M.fit_amount(df)
    assert m.rows_used == 4
    assert m.intercept == pytest.approx(math.log(2), abs=1e-9)
    assert m.coef_log_avgamount == pytest.approx(0.5, abs=1e-9)
    assert m.coef_log_maxamount == pytest.approx(0.25, abs=1e-9)
    scored = M.score_amount(m, df).collect()
    assert scored[-1]["amount"] is None
    assert scored[1]["amount"] == pytest.approx(8.0)


def test_amount_not_identified(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 2.0, 3.0), (3.0, 3.0, 4.0)],
                               "avgamount double, maxamount double, targetamount double")
    m = M.fit_amount(df)
    assert m.intercept is None and m.rows_used == 3
    assert M.fit_amount(df.limit(2)).coef_log_avgamount is None


def _newton(X, y, iters=100):
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        step = np.linalg.lstsq((X * (p * (1 - p))[:, None]).T @ X, X.T @ (y - p), rcond=None)[0]
        b += step
        if np.abs(step).max() < 1e-13:
            break
    return 1 / (1 + np.exp(-X @ b))


def test_propensity_matches_newton(spark, sf01):
    feats = C.build_features(spark, sf01).persist()
    design = FT.design_matrix(feats)
    train = design.df.where((F.col("calibration") == 1) & F.col("complete") & F.col("donation").isNotNull())
    prop = M.fit_propensity(train, design.columns, groups=design.groups)
    got = M.score_propensity(prop, train).select("contact_id", "prob").toPandas().sort_values("contact_id")
    pdf = train.toPandas().sort_values("contact_id")
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in design.columns])
    expect = _newton(X, pdf["donation"].to_numpy(float))
    assert np.abs(got["prob"].to_numpy() - expect).max() < 1e-6


def test_out_of_fold_scores_each_row_once(spark, sf001):
    oof = C.out_of_fold_propensity(spark, sf001).collect()
    ids = [r["contact_id"] for r in oof]
    assert len(ids) == len(set(ids))
    assert {r["fold"] for r in oof} == {1, 2, 3, 4, 5}
    assert all(r["prob"] is None or 0 <= r["prob"] <= 1 for r in oof)


def test_accuracy_report_against_pair_count(spark):
    import random
    rng = random.Random(5)
    data = [(i, rng.choice([0.1, 0.2, 0.5, rng.random()]), rng.randint(0, 1)) for i in range(300)]
    data += [(300, None, 1), (301, 0.3, None)]  # unscored and unlabeled rows are left out
    df = spark.createDataFrame(data, "contact_id long, prob double, donation int")
    r = C.accuracy_report(df).first()
    pos = [p for _, p, y in data[:300] if y == 1]
    neg = [p for _, p, y in data[:300] if y == 0]
    pairs = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert r["rows"] == 300
    assert r["auc"] == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    loss = -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for _, p, y in data[:300]) / 300
    assert r["log_loss"] == pytest.approx(loss, rel=1e-12)


def test_held_out_gift_error_matches_numpy(spark, sf01):
    import numpy as np
    from donorlens.plans import campaign

    rows = campaign.amount_features(spark, sf01).join(campaign.fold_assignment(spark, sf01), "contact_id").toPandas()
    rows = rows[(rows.targetamount > 0) & (rows.avgamount > 0) & (rows.maxamount > 0)]
    x = np.column_stack([np.ones(len(rows)), np.log(rows.avgamount), np.log(rows.maxamount)])
    y, held = np.log(rows.targetamount.to_numpy()), np.zeros(len(rows))
    for fold in range(1, 6):
        out = rows.fold.to_numpy() == fold
        held[out] = x[out] @ np.linalg.lstsq(x[~out], y[~out], rcond=None)[0]
    inside = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.method: r for r in campaign.amount_model_validation(spark, sf01).collect()}
    for method, predicted in (("in_sample", inside), ("out_of_fold", held)):
        assert got[method].donors == len(rows)
        assert abs(got[method].rmse_log - np.sqrt(np.mean((predicted - y) ** 2))) < 1e-6
        assert abs(got[method].mean_predicted - np.exp(predicted).mean()) < 1e-6
