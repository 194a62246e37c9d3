"""DuckDB statements that state what the campaign and lifetime jobs return.

They run over views named after the tables (contacts, acts, actions,
targets, campaigns) and serve as independent checks of the Spark plans.
Dates are the default scoring date 2018-06-26 and its one- and five-year
look-backs.
"""

from donorlens.plans.exploration import REGIONS_SQL

_GIFTS = "(select distinct id, contact_id, amount, act_date, act_type_id, payment_method_id, campaign_id from acts)"

RFM_FEATURES_SQL = f"""
with s as (select contact_id, max(act_date) as last_date, count(amount) as n, avg(amount) as av,
                  max(amount) as mx from {_GIFTS} g group by 1)
select t.contact_id, t.calibration, t.donation,
       coalesce(datediff('day', s.last_date, date '2018-06-26') / 365.0, 0) as recency,
       coalesce(s.n, 0) as frequency, coalesce(s.av, 0) as avgamount, coalesce(s.mx, 0) as maxamount
from targets t left join s using (contact_id)
"""

RFM_BACKTEST_SQL = f"""
with s as (select contact_id, max(act_date) as last_date, count(amount) as n, avg(amount) as av,
                  max(amount) as mx from {_GIFTS} g where act_date < date '2018-06-26' group by 1)
select t.contact_id,
       coalesce(datediff('day', s.last_date, date '2018-06-26') / 365.0, 0) as recency,
       coalesce(s.n, 0) as frequency, coalesce(s.av, 0) as avgamount, coalesce(s.mx, 0) as maxamount
from targets t left join s using (contact_id)
"""

LATEST_PAYMENT_METHOD_SQL = f"""
with s as (select contact_id, arg_max_null(payment_method_id, (act_date, id)) as pm from {_GIFTS} g group by 1)
select t.contact_id, coalesce(s.pm, 'missing') as pay_met from targets t left join s using (contact_id)
"""

RECURRING_DONOR_FLAG_SQL = f"""
with s as (select contact_id, count(*) as nb from {_GIFTS} g
           where upper(act_type_id) = 'PA' and act_date >= date '2017-06-26' and act_date < date '2018-06-26'
           group by 1)
select t.contact_id, coalesce(s.nb, 0) as nb_pa, cast(coalesce(s.nb, 0) > 0 as int) as is_pa
from targets t left join s using (contact_id)
"""

SOLICITATION_COUNT_SQL = """
select contact_id, count(campaign_id) as campaign_solicitations from actions
where action_date > date '2013-06-26' group by 1
"""

CAMPAIGN_RESPONSE_SQL = f"""
with c as (select contact_id, campaign_id, avg(amount) as m from {_GIFTS} g
           where act_date >= date '2013-06-26' and act_date < date '2018-06-26' and campaign_id is not null
           group by 1, 2)
select contact_id, count(*) as tw_number_of_campaign_reactions,
       coalesce(avg(m), 0) as tw_average_campaign_donation from c group by 1
"""

_ZIP_SHORT = "case when c.zip_code is null or c.zip_code = 'NA' then 'missing' else substr(c.zip_code, 1, 2) end"

CONTACT_REGION_SQL = f"""
select t.contact_id, {_ZIP_SHORT} as zip_short, coalesce(r.region, 'Others') as zip_dep
from targets t left join contacts c on c.id = t.contact_id left join {REGIONS_SQL} r on r.prefix = {_ZIP_SHORT}
"""

CONTACT_GENDER_SQL = """
select t.contact_id,
       case when c.id is null then null when upper(c.prefix_id) = 'MR' then 'male'
            when upper(c.prefix_id) in ('MME', 'MLLE') then 'female' else 'unknown' end as prefix_cat
from targets t left join contacts c on c.id = t.contact_id
"""

AMOUNT_FEATURES_SQL = f"""
with s as (select contact_id, avg(amount) as av, max(amount) as mx from {_GIFTS} g group by 1)
select t.contact_id, t.donation, t.calibration, t.amount as targetamount,
       coalesce(s.av, 0) as avgamount, coalesce(s.mx, 0) as maxamount,
       case when s.av > 0 then ln(s.av) end as log_avgamount, case when s.mx > 0 then ln(s.mx) end as log_maxamount
from targets t left join s using (contact_id)
"""

CAMPAIGN_FEATURE_TABLE_SQL = f"""
with r as ({RFM_FEATURES_SQL}), p as ({LATEST_PAYMENT_METHOD_SQL}), a as ({RECURRING_DONOR_FLAG_SQL}),
s as ({SOLICITATION_COUNT_SQL}), cr as ({CAMPAIGN_RESPONSE_SQL}), z as ({CONTACT_REGION_SQL}),
gd as ({CONTACT_GENDER_SQL})
select r.contact_id, r.donation, r.calibration, r.recency, r.frequency, r.avgamount, r.maxamount, p.pay_met,
       a.is_pa, s.campaign_solicitations,
       coalesce(cr.tw_number_of_campaign_reactions, 0) as tw_number_of_campaign_reactions,
       coalesce(cr.tw_average_campaign_donation, 0) as tw_average_campaign_donation,
       z.zip_short, z.zip_dep, gd.prefix_cat
from r join p using (contact_id) join a using (contact_id) left join s using (contact_id)
left join cr using (contact_id) join z using (contact_id) join gd using (contact_id)
"""

CATEGORY_LEVELS_SQL = f"""
with f as ({CAMPAIGN_FEATURE_TABLE_SQL}),
l as (select 'pay_met' as feature, pay_met as level from f union all
      select 'prefix_cat', prefix_cat from f union all select 'zip_dep', zip_dep from f)
select feature, level, replace(feature || '_' || level, ' ', '_') as indicator_name, count(*) as rows
from l where level is not null group by 1, 2
"""

CALIBRATION_SUMMARY_SQL = """
select count(*) as targets, count(*) filter (where calibration = 1) as training_rows,
       count(*) filter (where calibration = 1 and donation = 1) as responders,
       count(*) filter (where calibration = 0) as scoring_rows,
       (count(*) filter (where calibration = 1 and donation = 1))
         / nullif(count(*) filter (where calibration = 1), 0) as response_rate
from targets
"""

RESPONSE_BY_SOLICITATIONS_SQL = f"""
with s as ({SOLICITATION_COUNT_SQL})
select s.campaign_solicitations, count(*) as targets, count(*) filter (where t.donation = 1) as responders,
       (count(*) filter (where t.donation = 1)) / count(*) as response_rate
from targets t left join s using (contact_id) where t.calibration = 1 group by 1
"""

FOLD_ASSIGNMENT_SQL = """
select contact_id, cast((row_number() over (order by contact_id) - 1) % 5 + 1 as int) as fold
from targets where calibration = 1
"""

_SCORED = f"""
with r as ({RFM_FEATURES_SQL})
select contact_id, case when frequency <> 0 then frequency / (1 + recency) end as score, donation,
       row_number() over (order by case when frequency <> 0 then frequency / (1 + recency) end desc nulls last,
                          contact_id) as rank
from r where calibration = 1
"""

SCORE_RANKING_SQL = f"select contact_id, score, donation, rank from ({_SCORED}) x"

PRECISION_AT_K_SQL = f"""
with x as ({_SCORED}), n as (select count(*) as n from x)
select cast(2000 as bigint) as k, n.n, (select sum(donation) from x where rank <= least(2000, n.n))
       / nullif(least(2000, n.n), 0) as precision from n
"""

GAIN_CHART_SQL = f"""
with x as ({_SCORED}), t as (select count(*) as n, sum(donation) as p from x),
c as (select 0 as rank, 0 as cum union all
      select rank, sum(donation) over (order by rank rows between unbounded preceding and current row) from x)
select cast(c.rank as bigint) as rank, c.rank / t.n as depth, c.cum / nullif(t.p, 0) as gain,
       c.rank / t.n as random, least(c.rank / nullif(t.p, 0), 1) as perfect
from c, t
"""

LIFT_TABLE_SQL = f"""
with x as ({_SCORED}), t as (select count(*) as n, sum(donation) as p from x),
q as (select unnest([0.01, 0.05, 0.10, 0.25]::double[]) as q),
h as (select q.q, sum(x.donation * greatest(least(q.q * t.n - x.rank + 1, 1), 0)) / nullif(t.p, 0) as hit_rate,
             least(1, q.q * t.n / nullif(t.p, 0)) as perfect_rate
      from q, t, x group by q.q, t.n, t.p)
select q, hit_rate, perfect_rate, hit_rate / q as lift,
       (hit_rate - q) / nullif(perfect_rate - q, 0) as improvement, hit_rate / nullif(perfect_rate, 0) as share_of_perfect
from h
"""

EXPECTED_VALUE_DECISIONS_SQL = f"""
with r as ({RFM_FEATURES_SQL}),
s as (select contact_id, least(1, frequency / 20) as prob, case when avgamount > 0 then avgamount end as amount
      from r where calibration = 0)
select contact_id, prob, amount, prob * amount as predict,
       case when prob * amount is null then null when prob * amount > 2 then 1 else 0 end as solicit
from s
"""

REPEAT_SUMMARY_SQL = """
with g as (select distinct id, contact_id, amount, act_date from acts where act_date < date '2018-06-26')
select contact_id, count(distinct act_date) - 1 as x,
       datediff('day', min(act_date), max(act_date)) / 365.0 as t_x,
       datediff('day', min(act_date), date '2018-06-26') / 365.0 as "T", avg(amount) as avgamount
from g group by 1
"""

TABLE_LOAD_AUDIT_SQL = """
select 'contacts' as table_name, count(*) as row_count, (select count(*) from (select distinct * from contacts)) as distinct_rows,
       count(*) filter (where id is null) as key_nulls, count(distinct id) as distinct_keys from contacts
union all
select 'acts', count(*), (select count(*) from (select distinct * from acts)), count(*) filter (where id is null),
       count(distinct id) from acts
union all
select 'actions', count(*), (select count(*) from (select distinct * from actions)),
       count(*) filter (where contact_id is null), count(distinct contact_id) from actions
union all
select 'targets', count(*), (select count(*) from (select distinct * from targets)),
       count(*) filter (where contact_id is null), count(distinct contact_id) from targets
union all
select 'campaigns', count(*), (select count(*) from (select distinct * from campaigns)),
       count(*) filter (where campaign_id is null), count(distinct campaign_id) from campaigns
"""

ACTS_INGEST_SQL = """
select distinct id, contact_id, amount, act_date, upper(act_type_id) as act_type_id, payment_method_id,
       campaign_id, entered_at
from acts where contact_id in (select id from contacts)
"""

STREAMING_GIFT_INGEST_SQL = """
select distinct id, contact_id, amount, act_date, upper(act_type_id) as act_type_id, payment_method_id,
       campaign_id, entered_at
from acts
"""

STREAMING_CONTACT_TOTALS_SQL = """
with g as (select distinct * from acts)
select contact_id, count(*) as gifts, coalesce(sum(amount), 0) as total_amount, max(act_date) as last_act_date,
       max(entered_at) as last_entered_at
from g group by 1
"""

STREAMING_DAILY_GIFTS_SQL = """
with g as (select distinct * from acts)
select act_date, count(*) as gifts, coalesce(sum(amount), 0) as total_amount,
       count(*) filter (where upper(act_type_id) = 'PA') as pa_gifts
from g group by 1
"""

STREAMING_SOLICITATION_COUNTS_SQL = """
select campaign_id, channel_id, count(*) as solicitations, count(distinct contact_id) as contacts
from actions group by 1, 2
"""

_FEATURE_DOUBLES = {"recency", "avgamount", "maxamount", "tw_average_campaign_donation"}
_FEATURE_COLUMNS = ["contact_id", "donation", "calibration", "recency", "frequency", "avgamount",
                    "maxamount", "pay_met", "is_pa", "campaign_solicitations",
                    "tw_number_of_campaign_reactions", "tw_average_campaign_donation",
                    "zip_short", "zip_dep", "prefix_cat"]

NULL_PROFILE_SQL = "with f as ({features})\n".format(features=CAMPAIGN_FEATURE_TABLE_SQL) + "\nunion all\n".join(
    f"select '{c}' as column_name, count(*) filter (where {c} is null"
    + (f" or isnan({c})" if c in _FEATURE_DOUBLES else "") + ") as null_count, count(*) as row_count from f"
    for c in _FEATURE_COLUMNS)
