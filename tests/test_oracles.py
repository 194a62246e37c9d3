"""Every job with a stated result, compared with its DuckDB statement over the same tables."""

import pytest

from donorlens.plans import audit, campaign, exploration, long_term
from donorlens.plans import reference_sql as ref
from donorlens.streaming import feeds

from conftest import duck, rows

CASES = [
    ("fold_assignment", campaign.fold_assignment, ref.FOLD_ASSIGNMENT_SQL),
    ("score_ranking", campaign.score_ranking, ref.SCORE_RANKING_SQL),
    ("precision_at_k", campaign.precision_at_k, ref.PRECISION_AT_K_SQL),
    ("gain_chart", campaign.gain_chart, ref.GAIN_CHART_SQL),
    ("lift_table", campaign.lift_table, ref.LIFT_TABLE_SQL),
    ("expected_value_decisions", campaign.expected_value_decisions, ref.EXPECTED_VALUE_DECISIONS_SQL),
    ("response_by_solicitations", campaign.response_by_solicitations, ref.RESPONSE_BY_SOLICITATIONS_SQL),
    ("solicitation_fatigue", campaign.solicitation_fatigue, campaign.SOLICITATION_FATIGUE_SQL),
    ("rfm_features", campaign.rfm_features, ref.RFM_FEATURES_SQL),
    ("rfm_backtest", campaign.rfm_backtest, ref.RFM_BACKTEST_SQL),
    ("latest_payment_method", campaign.latest_payment_method, ref.LATEST_PAYMENT_METHOD_SQL),
    ("recurring_donor_flag", campaign.recurring_donor_flag, ref.RECURRING_DONOR_FLAG_SQL),
    ("solicitation_count", campaign.solicitation_count, ref.SOLICITATION_COUNT_SQL),
    ("campaign_response", campaign.campaign_response, ref.CAMPAIGN_RESPONSE_SQL),
    ("contact_region", campaign.contact_region, ref.CONTACT_REGION_SQL),
    ("contact_gender", campaign.contact_gender, ref.CONTACT_GENDER_SQL),
    ("amount_features", campaign.amount_features, ref.AMOUNT_FEATURES_SQL),
    ("campaign_feature_table", campaign.campaign_feature_table, ref.CAMPAIGN_FEATURE_TABLE_SQL),
    ("calibration_summary", campaign.calibration_summary, ref.CALIBRATION_SUMMARY_SQL),
    ("category_levels", campaign.category_levels, ref.CATEGORY_LEVELS_SQL),
    ("null_profile", campaign.null_profile, ref.NULL_PROFILE_SQL),
    ("repeat_summary", long_term.repeat_summary, ref.REPEAT_SUMMARY_SQL),
    ("table_load_audit", audit.table_load_audit, ref.TABLE_LOAD_AUDIT_SQL),
    ("acts_ingest", audit.acts_ingest, ref.ACTS_INGEST_SQL),
    ("gifts_by_year", exploration.gifts_by_year, exploration.GIFTS_BY_YEAR_SQL),
    ("gifts_by_region", exploration.gifts_by_region, exploration.GIFTS_BY_REGION_SQL),
    ("campaign_performance", exploration.campaign_performance, exploration.CAMPAIGN_PERFORMANCE_SQL),
    ("donor_retention_by_year", exploration.donor_retention_by_year, exploration.DONOR_RETENTION_BY_YEAR_SQL),
    ("payment_method_mix", exploration.payment_method_mix, exploration.PAYMENT_METHOD_MIX_SQL),
    ("top_donors", exploration.top_donors, exploration.TOP_DONORS_SQL),
    ("lapsed_donors", exploration.lapsed_donors, exploration.LAPSED_DONORS_SQL),
    ("gift_amount_bands", exploration.gift_amount_bands, exploration.GIFT_AMOUNT_BANDS_SQL),
    ("target_profile_rollup", exploration.target_profile_rollup, exploration.TARGET_PROFILE_ROLLUP_SQL),
    ("new_donors_by_year", exploration.new_donors_by_year, exploration.NEW_DONORS_BY_YEAR_SQL),
    ("recurring_giving_by_year", exploration.recurring_giving_by_year, exploration.RECURRING_GIVING_BY_YEAR_SQL),
    ("orphan_gifts", exploration.orphan_gifts, exploration.ORPHAN_GIFTS_SQL),
    ("channel_return_by_year", exploration.channel_return_by_year, exploration.CHANNEL_RETURN_BY_YEAR_SQL),
    ("cohort_retention", exploration.cohort_retention, exploration.COHORT_RETENTION_SQL),
    ("streaming_gift_ingest", feeds.streaming_gift_ingest, ref.STREAMING_GIFT_INGEST_SQL),
    ("streaming_contact_totals", feeds.streaming_contact_totals, ref.STREAMING_CONTACT_TOTALS_SQL),
    ("streaming_daily_gifts", feeds.streaming_daily_gifts, ref.STREAMING_DAILY_GIFTS_SQL),
    ("streaming_solicitation_counts", feeds.streaming_solicitation_counts, ref.STREAMING_SOLICITATION_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, tmp_path):
    source = f"{data_root}/{scale}"
    kwargs = {"output": str(tmp_path / name)} if name.startswith("streaming") or name == "acts_ingest" else {}
    df = job(spark, source, **kwargs)
    con = duck(source)
    expected = con.execute(sql).fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in con.description]
    assert rows(df.collect()) == rows(expected)


APPROX = [
    ("approx_distinct_donors_by_campaign", """
        select campaign_id, count(distinct contact_id) from acts where campaign_id is not null group by 1"""),
    ("approx_solicited_contacts_by_year", """
        select cast(year(action_date) as int), count(distinct contact_id) from actions group by 1"""),
]


@pytest.mark.parametrize("name,sql", APPROX)
def test_distinct_estimates_within_bounds(spark, sf01, name, sql):
    got = {r[0]: r[-1] for r in getattr(exploration, name)(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(sql).fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n
        if n <= 100:
            assert got[k] == n


def test_gift_quantiles_within_rank_error(spark, sf01):
    got = {r["year"]: r for r in exploration.approx_gift_quantiles_by_year(spark, sf01).collect()}
    con = duck(sf01)
    amounts = con.execute("""select cast(year(act_date) as int), list(amount) from
        (select distinct id, amount, act_date from acts where amount is not null) group by 1""").fetchall()
    for year, values in amounts:
        r = got[year]
        assert r["n"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            below = sum(1 for a in values if a < v)
            at_or_below = sum(1 for a in values if a <= v)
            assert below <= (q + 0.01) * len(values) and at_or_below >= (q - 0.01) * len(values)


def test_backtest_with_earlier_cutoff(spark, sf01):
    got = campaign.rfm_backtest(spark, sf01, until="2016-01-01").collect()
    expected = duck(sf01).execute("""
        with g as (select distinct id, contact_id, amount, act_date from acts where act_date < date '2016-01-01'),
        s as (select contact_id, max(act_date) as d, count(amount) as n, avg(amount) as av, max(amount) as mx
              from g group by 1)
        select t.contact_id, coalesce(datediff('day', s.d, date '2018-06-26') / 365.0, 0), coalesce(s.n, 0),
               coalesce(s.av, 0), coalesce(s.mx, 0)
        from targets t left join s using (contact_id)""").fetchall()
    assert rows(got) == rows(expected)
    assert all(r["recency"] == 0 or r["recency"] > 2.4 for r in got)
