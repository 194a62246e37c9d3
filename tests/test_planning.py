"""Planning jobs against SQL and NumPy."""

import numpy as np
import pytest

from donorlens.plans import planning as P
from donorlens.plans import response as R

from conftest import duck

CHANCES_SQL = f"""
with h as ({R.SOLICITATION_HISTORY_SQL}),
g as (select distinct id, contact_id, act_date, amount from acts),
c as (select campaign_id, launch_date as d from campaigns where launch_date >= '2013-06-26' and launch_date < '2018-01-27'),
f as (select contact_id, min(act_date) as gave from g group by 1), m as (select contact_id, min(sent) as asked from h group by 1),
p as (select contact_id, campaign_id, d from c, f join m using (contact_id) where gave < d and asked < d),
k as (select p.contact_id, p.campaign_id, datediff('day', max(act_date) filter (where act_date < d), d) / 365.0 as recency,
        count(amount) filter (where act_date < d) as frequency, coalesce(avg(amount) filter (where act_date < d), 0) as avgamount,
        coalesce(sum(amount) filter (where datediff('day', d, act_date) between 0 and 150), 0) as y
      from p join g using (contact_id) group by contact_id, campaign_id, d),
s as (select p.contact_id, p.campaign_id, count(*) filter (where datediff('day', sent, d) between 1 and 365) as n,
        max((h.campaign_id = p.campaign_id)::int) as mailed from p join h using (contact_id) group by all)
select recency, frequency, avgamount, n, mailed, y from k join s using (contact_id, campaign_id)
"""


def logit(x, y, at):
    """Newton steps on standardised columns."""
    mean, spread = x.mean(0), x.std(0)
    def design(v):
        return np.column_stack([np.ones(len(v)), (v - mean) / spread])
    a, b = design(x), np.zeros(x.shape[1] + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-a @ b))
        b += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a, a.T @ (y - p))
    return 1 / (1 + np.exp(-design(at) @ b))


def test_effect_of_one_more_mailing(spark, sf001):
    rows = np.array(duck(sf001).execute(CHANCES_SQL).fetchall(), float)
    level, mailed, y = rows[:, 3], rows[:, 4], rows[:, 5]
    p = logit(rows[:, :4], mailed, rows[:, :4])
    got = {r.solicitations_12m: r for r in P.solicitation_effect(spark, sf001).collect()}
    assert set(got) == set(level)
    for k, r in got.items():
        on, off = (level == k) & (mailed == 1), (level == k) & (mailed == 0)
        assert (r.pairs, r.mailed_pairs) == ((level == k).sum(), on.sum())
        for value, rows_in, weight in ((r.revenue_mailed, on, 1 / p), (r.revenue_unmailed, off, 1 / (1 - p))):
            assert value == (pytest.approx(np.average(y[rows_in], weights=weight[rows_in]), rel=1e-6) if rows_in.any() else None)


def test_forecast_of_last_years_campaigns(spark, sf01, tmp_path):
    con = duck(sf01)
    names = "recency, frequency, avgamount, maxamount, solicitations_12m"
    con.execute(f"create table h as {R.SOLICITATION_HISTORY_SQL}")
    con.execute("create table early as select * from acts where act_date < '2017-06-26'")
    past = R.SOLICITATION_HISTORY_SQL.replace("from acts", "from early")
    train = np.array(con.execute(f"select {names}, donation, coalesce(amount, 0) from ({past}) where sent < '2017-01-27'").fetchall(), float)
    test = con.execute(f"select {names}, donation, coalesce(amount, 0), campaign_id from h where sent >= '2017-06-26' and sent < '2018-06-26'").fetchall()
    codes, test = np.array([r[-1] for r in test]), np.array([r[:-1] for r in test], float)
    prob = logit(train[:, :5], train[:, 5], test[:, :5])
    fit = train[(train[:, [2, 3, 6]] > 0).all(1)]
    b = np.linalg.lstsq(np.column_stack([np.ones(len(fit)), np.log(fit[:, 2:4])]), np.log(fit[:, 6]), rcond=None)[0]
    valued = (test[:, 2:4] > 0).all(1)
    gift = np.exp(b[0] + np.log(np.where(valued[:, None], test[:, 2:4], 1)) @ b[1:]) * valued
    got = {r.campaign_id: r for r in P.campaign_forecast_backtest(spark, sf01, output=str(tmp_path / "h")).collect()}
    assert set(got) == set(codes)
    for code, r in got.items():
        own = codes == code
        gave = test[own, 5] == 1
        a, z = prob[own][gave][:, None], prob[own][~gave][None]
        wins = ((a > z + 1e-12) + 0.5 * (abs(a - z) <= 1e-12)).mean() if gave.any() and not gave.all() else None
        assert (r.solicited, r.responders) == (own.sum(), gave.sum())
        assert r.expected_responders == pytest.approx(prob[own].sum(), rel=1e-6)
        assert r.revenue == pytest.approx((test[:, 6] * valued)[own].sum())
        assert r.expected_revenue == pytest.approx((prob * gift)[own].sum(), rel=1e-6)
        assert r.auc == (None if wins is None else pytest.approx(wins, abs=1e-4))


def test_plan_keeps_the_best_mailings(spark):
    rng = np.random.default_rng(2)
    people = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(rng.gamma(2, 0.5, 500), rng.gamma(2, 20, 500)))] + [(500, 1.0, None), (501, 0.0, 9.0)]
    df = spark.createDataFrame(people, "contact_id long, likeness double, avgamount double")
    rates, cost = [0.2, 0.1, 0.05], 0.8
    incomes = {i: [v for r in rates if (v := min(1, r * a) * (b or 0)) > cost] for i, a, b in people}
    every = sorted((v for vs in incomes.values() for v in vs), reverse=True)
    for pieces in (0, 300, 10_000):
        got = {r.contact_id: r for r in P.plan_mailings(df, rates, cost, pieces).collect()}
        sent = sum(r.solicitations for r in got.values())
        assert len(got) == len(people) and min(pieces, len(every)) * 0.95 <= sent <= pieces
        kept = [v for i, vs in incomes.items() for v in vs[:got[i].solicitations]]
        assert sorted(kept, reverse=True) == every[:sent]
        assert sum(r.expected_income for r in got.values()) == pytest.approx(sum(kept))


def test_annual_plan_stays_within_last_years_mail(spark, sf01, tmp_path):
    got = P.annual_solicitation_plan(spark, sf01, output=str(tmp_path / "h")).collect()
    last_year = duck(sf01).execute("""select count(*) from (select contact_id, campaign_id, min(action_date) as d from actions
        where campaign_id is not null group by all) where d >= '2017-06-26' and d < '2018-06-26'""").fetchone()[0]
    assert 0 < sum(r.solicitations for r in got) <= last_year
    assert all(r.score > 2 and r.contact_id != 100 for r in got)


def test_chances_are_made_without_shuffling_them(spark, sf001):
    """Mailings that might have been sent far outnumber gifts, so they stay where their person's history is."""
    plan = P.mailing_chances(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    made = next(i for i, line in enumerate(plan.splitlines()) if "MapInArrow" in line)
    assert not any(word in line for line in plan.splitlines()[:made] for word in ("Join", "Window", "Aggregate"))
