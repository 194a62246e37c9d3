"""Pareto/NBD values against worked rows, and recovery of planted parameters."""

import numpy as np
import pandas as pd
import pytest

from donorlens.operators import lifetime as L

# Histories made up for the test, with values worked out independently.
ROWS = [  # x, t_x, T, p_alive, freq_1, E[Y(10)], clv, score, solicit
    (0, 0.0, 5.0, 0.281543, 0.036043, 0.279899, 3.582347, 1.008585, 0),
    (1, 1.0, 5.0, 0.315859, 0.090980, 0.706533, 9.042715, 2.856226, 1),
    (4, 4.5, 5.0, 0.946524, 0.727031, 5.645975, 72.261264, 68.397022, 1),
    (4, 1.0, 5.0, 0.036763, 0.028238, 0.219291, 2.806639, 0.103181, 0),
    (10, 5.0, 5.0, 1.000000, 1.728240, 13.421154, 171.773608, 171.773608, 1),
]


def test_worked_rows(spark):
    df = spark.createDataFrame([(i, r[0], r[1], r[2], 20.0) for i, r in enumerate(ROWS)],
                               "contact_id long, x long, t_x double, T double, avgamount double")
    out = {r["contact_id"]: r for r in L.lifetime_table(df).collect()}
    for i, e in enumerate(ROWS):
        r = out[i]
        got = (r["p_alive"], r["freq"][0], r["expected"][10], r["clv"], r["score"])
        assert got == pytest.approx(e[3:8], abs=1e-6)
        assert r["solicit"] == e[8]
        assert sum(r["freq"]) == pytest.approx(r["expected"][10])
        assert all(f >= 0 for f in r["freq"])


def test_frequent_givers_do_not_overflow(spark):
    df = spark.createDataFrame([(1, 5000, 1.0, 15.0), (2, 5000, 14.999, 15.0), (3, 0, 0.0, 0.0)],
                               "contact_id long, x long, t_x double, T double")
    out = {r["contact_id"]: r["p_alive"] for r in L.with_p_alive(df).collect()}
    assert 0 <= out[1] < 1e-100 and 0.9 < out[2] <= 1 and out[3] == 1.0


def test_quadrature_against_fine_rule():
    p = L.DEFAULT_PARAMS
    x, tx, T = np.array([0, 3, 40, 200]), np.array([0.0, 2.0, 3.0, 9.0]), np.array([5.0, 10.0, 12.0, 15.0])
    got = L.log_j_np(x, tx, T, p)
    for i in range(len(x)):
        tau = np.linspace(tx[i], T[i], 400001)
        f = ((p.alpha + T[i]) / (p.alpha + tau)) ** (p.r + x[i]) * (p.beta + T[i]) ** p.s / (p.beta + tau) ** (p.s + 1)
        ref = np.log(np.trapezoid(f, tau))
        assert got[i] == pytest.approx(ref, abs=1e-6)


def _simulate(n, params, horizon, seed=3):
    rng = np.random.default_rng(seed)
    lam = rng.gamma(params.r, 1 / params.alpha, n)
    mu = rng.gamma(params.s, 1 / params.beta, n)
    rows = []
    for i in range(n):
        life = rng.exponential(1 / mu[i])
        end = min(life, horizon)
        k = rng.poisson(lam[i] * end)
        times = np.sort(rng.uniform(0, end, k))
        rows.append((i, k, float(times[-1]) if k else 0.0, horizon))
    return rows


def test_fit_recovers_planted_parameters(spark):
    planted = L.ParetoNBD(0.8, 1.0, 0.6, 2.0)
    data = _simulate(4000, planted, 6.0)
    df = spark.createDataFrame(data, "contact_id long, x long, t_x double, T double").repartition(4)
    fit = L.fit_repeat_model(df)
    assert fit.converged and fit.donors == 4000
    assert fit.params.r == pytest.approx(0.8, rel=0.2)
    assert fit.params.alpha == pytest.approx(1.0, rel=0.3)
    assert fit.params.s == pytest.approx(0.6, rel=0.5)
    total = L.log_likelihood_np([d[1] for d in data], [d[2] for d in data], [d[3] for d in data], fit.params).sum()
    assert fit.log_likelihood == pytest.approx(total, rel=1e-9)
    at_planted = L.log_likelihood_np([d[1] for d in data], [d[2] for d in data], [d[3] for d in data], planted).sum()
    assert fit.log_likelihood >= at_planted


def test_repeat_summary_counts_days_once(spark):
    import datetime as dt
    from donorlens.sources.tables import SCHEMAS
    D = dt.date
    acts = spark.createDataFrame([
        (1, 7, 10.0, D(2018, 1, 1), "DO", None, None, None), (2, 7, None, D(2018, 1, 1), "DO", None, None, None),
        (3, 7, 30.0, D(2018, 3, 2), "DO", None, None, None), (3, 7, 30.0, D(2018, 3, 2), "DO", None, None, None),
        (4, 7, 99.0, D(2018, 7, 1), "DO", None, None, None),  # after the scoring date
    ], SCHEMAS["acts"])
    r = L.repeat_summary(acts).first()
    assert (r["x"], r["avgamount"]) == (1, 20.0)
    assert r["t_x"] == pytest.approx(60 / 365) and r["T"] == pytest.approx(176 / 365)


def test_histories_share_integrals(monkeypatch):
    """Givers with like histories need far fewer integrals than there are histories, for the same sum."""
    t_x, T = (a.ravel() / 365 for a in np.meshgrid(np.arange(1, 100), np.arange(100, 200)))
    rows = pd.DataFrame({"x": 3, "t_x": t_x, "T": T, "w": np.arange(len(T)) % 5 + 1})
    rows = pd.concat([rows, pd.DataFrame({"x": [0, 7, 5000, 5000], "t_x": [0.0, 0.5, 0.1, 0.5], "T": 0.5, "w": 1})])
    block = L.Histories(rows)
    integrals, direct = [], L.log_j_np
    monkeypatch.setattr(L, "log_j_np", lambda x, *rest: integrals.append(len(x)) or direct(x, *rest))
    block.log_likelihood(L.DEFAULT_PARAMS)
    assert sum(integrals) < len(rows) / 40
    for p in (L.DEFAULT_PARAMS, L.ParetoNBD(0.01, 1e-4, 5.0, 300.0), L.ParetoNBD(6.0, 4.0, 0.01, 0.5)):
        one_by_one = np.dot(rows.w, L.log_likelihood_np(rows.x, rows.t_x, rows["T"], p))
        assert block.log_likelihood(p) == pytest.approx(one_by_one, rel=1e-11)


def test_rare_counts_share_integrals_too(monkeypatch):
    """Many different numbers of gifts with a few givers each need a few integrals per number, not per giver."""
    x, last = (a.ravel() for a in np.meshgrid(np.arange(1, 61), np.arange(50, 150)))
    rows = pd.DataFrame({"x": x, "t_x": last / 365, "T": (last + x) / 365, "w": 1})
    block = L.Histories(rows)
    integrals, direct = [], L.log_j_np
    monkeypatch.setattr(L, "log_j_np", lambda x, *rest: integrals.append(len(x)) or direct(x, *rest))
    got = block.log_likelihood(L.DEFAULT_PARAMS)
    assert sum(integrals) < len(rows) / 20
    assert got == pytest.approx(L.log_likelihood_np(rows.x, rows.t_x, rows["T"], L.DEFAULT_PARAMS).sum(), rel=1e-11)


def test_fit_visits_few_partitions(spark):
    """Each step of the fit visits every partition, so their number follows the cores, not the shuffle setting."""
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(10 * cores))
    try:
        rows = spark.range(5000).selectExpr("id % 50 as x", "id / 1000 as t_x", "id / 1000 + 1 as T")
        assert L._compressed(rows).rdd.getNumPartitions() <= 2 * cores
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_many_histories_need_few_passes(spark, monkeypatch):
    """With many histories most steps run on grouped ones, for the same parameters."""
    df = spark.createDataFrame(_simulate(4000, L.DEFAULT_PARAMS, 6.0), "contact_id long, x long, t_x double, T double").repartition(4)
    plain = L.fit_repeat_model(df)
    sizes, total = [], L.total_log_likelihood
    monkeypatch.setattr(L, "total_log_likelihood", lambda hist, points: sizes.append(hist.count()) or total(hist, points))
    monkeypatch.setattr(L, "MANY_HISTORIES", 100)
    fit = L.fit_repeat_model(df)
    assert fit.converged and fit.log_likelihood == pytest.approx(plain.log_likelihood, rel=1e-12)
    assert fit.params.r == pytest.approx(plain.params.r, rel=1e-4)
    assert sizes.count(max(sizes)) < len(sizes) / 2 and min(sizes) < max(sizes) / 4
