"""Exploration reports over the donor tables, for charts and dashboards.

Each report de-duplicates gift copies first (see ``distinct_gifts``),
aggregates per contact or per (contact, key) with map-side partial
aggregation, and only then joins, so a hot contact never lands whole in one
task.  Where a report's result is exact, a DuckDB statement over views named
after the tables states it as well (``*_SQL`` constants).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.functions.columns import REGION_PREFIXES, as_date, zip_prefix, zip_region
from donorlens.operators.gifts import AS_OF, distinct_gifts
from donorlens.sources.tables import load_tables

HLL_LG_K = 14  # sketch size 2^14: about 0.8% standard error, exact for small groups
QUANTILE_ACCURACY = 10000  # rank error at most 1/10000 of the group size


def _t(spark, source, *names):
    return load_tables(spark, source, names)


# The postcode-prefix to region table as an inline SQL relation (prefix, region).
REGIONS_SQL = "(select * from (values {}) v(prefix, region))".format(", ".join(
    f"('{p}', '{r}')" for r, prefixes in REGION_PREFIXES.items() for p in prefixes))


def _year(col="act_date"):
    return F.year(col).cast("int").alias("year")


GIFTS_BY_YEAR_SQL = """
select cast(year(act_date) as int) as year, count(*) as gifts, count(distinct contact_id) as donors,
       coalesce(sum(amount), 0) as total_amount, avg(amount) as mean_amount
from (select distinct * from acts) g group by 1
"""


def gifts_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Gifts, givers and amounts per calendar year."""
    g = distinct_gifts(_t(spark, source, "acts").acts, ["contact_id", "amount", "act_date"])
    per = g.groupBy(_year(), "contact_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
                                               F.count("amount").alias("c"))
    return per.groupBy("year").agg(
        F.sum("n").alias("gifts"), F.count(F.lit(1)).alias("donors"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("total_amount"),
        (F.sum("s") / F.sum("c")).alias("mean_amount"))


GIFTS_BY_REGION_SQL = """
with g as (select distinct id, contact_id, amount from acts),
c as (select id, case when zip_code is null or zip_code = 'NA' then 'missing'
                      else substr(zip_code, 1, 2) end as zs from contacts)
select coalesce(r.region, 'Others') as region, count(distinct g.contact_id) as donors,
       count(*) as gifts, coalesce(sum(g.amount), 0) as total_amount
from g left join c on g.contact_id = c.id left join {regions} r on r.prefix = c.zs
group by 1
""".replace("{regions}", REGIONS_SQL)


def gifts_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Givers, gifts and amounts per region of the giver's postcode."""
    t = _t(spark, source, "acts", "contacts")
    g = distinct_gifts(t.acts, ["contact_id", "amount"])
    per = g.groupBy("contact_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    c = t.contacts.select(F.col("id").alias("contact_id"), "zip_code", F.lit(True).alias("known"))
    joined = per.join(c, "contact_id", "left")
    region = F.when(F.col("known"), zip_region(zip_prefix(F.col("zip_code")))).otherwise(F.lit("Others"))
    return joined.groupBy(region.alias("region")).agg(
        F.count(F.lit(1)).alias("donors"), F.sum("n").alias("gifts"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("total_amount"))


CAMPAIGN_PERFORMANCE_SQL = """
with s as (select campaign_id, contact_id, count(*) as n from actions
           where campaign_id is not null group by 1, 2),
g as (select distinct id, contact_id, amount, campaign_id from acts where campaign_id is not null),
gc as (select campaign_id, count(*) as gifts, coalesce(sum(amount), 0) as revenue from g group by 1),
r as (select s.campaign_id, count(*) as responders from s
      join (select distinct campaign_id, contact_id from g) d
        on d.campaign_id = s.campaign_id and d.contact_id = s.contact_id group by 1),
sc as (select campaign_id, sum(n) as solicitations, count(*) as solicited from s group by 1)
select c.campaign_id, cast(coalesce(sc.solicitations, 0) as bigint) as solicitations,
       coalesce(sc.solicited, 0) as solicited, coalesce(gc.gifts, 0) as gifts,
       coalesce(gc.revenue, 0) as revenue, coalesce(r.responders, 0) as responders,
       coalesce(sc.solicitations, 0) * c.cost_per_piece as cost,
       coalesce(gc.revenue, 0) - coalesce(sc.solicitations, 0) * c.cost_per_piece as net,
       r2.rate as response_rate
from campaigns c left join sc using (campaign_id) left join gc using (campaign_id)
left join r using (campaign_id)
left join (select sc.campaign_id, coalesce(r.responders, 0) / sc.solicited as rate
           from sc left join r using (campaign_id)) r2 using (campaign_id)
"""


def campaign_performance(spark: SparkSession, source: str) -> DataFrame:
    """Pieces sent, people reached, gifts, revenue, cost, net and response rate per campaign."""
    t = _t(spark, source, "campaigns", "actions", "acts")
    sent = (t.actions.where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id", "contact_id").agg(F.count(F.lit(1)).alias("pieces")))
    gifts = distinct_gifts(t.acts, ["contact_id", "amount", "campaign_id"]).where(F.col("campaign_id").isNotNull())
    gave = gifts.groupBy("campaign_id", "contact_id").agg(F.count(F.lit(1)).alias("gifts"),
                                                          F.sum("amount").alias("revenue"))
    pairs = sent.join(gave, ["campaign_id", "contact_id"], "full")
    per = pairs.groupBy("campaign_id").agg(
        F.coalesce(F.sum("pieces"), F.lit(0)).alias("solicitations"),
        F.count("pieces").alias("solicited"),
        F.coalesce(F.sum("gifts"), F.lit(0)).alias("gifts"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("pieces").isNotNull() & F.col("gifts").isNotNull()).alias("responders"))
    c = t.campaigns.select("campaign_id", "cost_per_piece").join(per, "campaign_id", "left")
    sol = F.coalesce("solicitations", F.lit(0)).cast("bigint")
    solicited = F.coalesce("solicited", F.lit(0)).cast("bigint")
    revenue = F.coalesce("revenue", F.lit(0.0))
    cost = sol * F.col("cost_per_piece")
    responders = F.coalesce("responders", F.lit(0)).cast("bigint")
    return c.select("campaign_id", sol.alias("solicitations"), solicited.alias("solicited"),
                    F.coalesce("gifts", F.lit(0)).cast("bigint").alias("gifts"), revenue.alias("revenue"),
                    responders.alias("responders"), cost.alias("cost"), (revenue - cost).alias("net"),
                    F.try_divide(responders.cast("double"), solicited).alias("response_rate"))


DONOR_RETENTION_BY_YEAR_SQL = """
with gy as (select distinct contact_id, cast(year(act_date) as int) as year from acts),
ys as (select unnest(range(min(year) + 1, max(year) + 1)) as year from gy),
prev as (select a.year + 1 as year, count(*) as previous_donors,
                count(b.contact_id) as retained
         from gy a left join gy b on a.contact_id = b.contact_id and b.year = a.year + 1
         group by 1)
select ys.year, coalesce(previous_donors, 0) as previous_donors, coalesce(retained, 0) as retained,
       retained / nullif(previous_donors, 0) as retention_rate
from ys left join prev using (year)
"""


def donor_retention_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Share of one year's givers who give again the next calendar year."""
    acts = _t(spark, source, "acts").acts
    gy = acts.select("contact_id", _year()).distinct()
    nxt = gy.select("contact_id", (F.col("year") - 1).alias("year"), F.lit(1).alias("again"))
    prev = (gy.join(nxt, ["contact_id", "year"], "left")
            .groupBy((F.col("year") + 1).alias("year"))
            .agg(F.count(F.lit(1)).alias("previous_donors"), F.count("again").alias("retained")))
    span = gy.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = span.where(F.col("hi") > F.col("lo")).select(
        F.explode(F.sequence(F.col("lo") + 1, F.col("hi"))).alias("year"))
    out = years.join(prev, "year", "left")
    pd_ = F.coalesce("previous_donors", F.lit(0)).cast("bigint")
    rt = F.coalesce("retained", F.lit(0)).cast("bigint")
    return out.select(F.col("year").cast("int"), pd_.alias("previous_donors"), rt.alias("retained"),
                      F.try_divide(rt.cast("double"), pd_).alias("retention_rate"))


PAYMENT_METHOD_MIX_SQL = """
with g as (select distinct id, amount, act_date, payment_method_id from acts),
m as (select cast(year(act_date) as int) as year, coalesce(payment_method_id, 'missing') as payment_method,
             count(*) as gifts, coalesce(sum(amount), 0) as total_amount from g group by 1, 2)
select *, gifts / sum(gifts) over (partition by year) as share from m
"""


def payment_method_mix(spark: SparkSession, source: str) -> DataFrame:
    """Gifts and amounts by payment method and year, with each method's share of the year."""
    g = distinct_gifts(_t(spark, source, "acts").acts, ["amount", "act_date", "payment_method_id"])
    m = g.groupBy(_year(), F.coalesce("payment_method_id", F.lit("missing")).alias("payment_method")).agg(
        F.count(F.lit(1)).alias("gifts"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))
    # One row per (year, method): a small table, so the per-year window is cheap.
    share = F.col("gifts") / F.sum("gifts").over(Window.partitionBy("year"))
    return m.select("year", "payment_method", "gifts", "total_amount", share.alias("share"))


TOP_DONORS_SQL = """
with g as (select distinct id, contact_id, amount from acts),
t as (select contact_id, sum(amount) as total_amount, count(*) as gifts from g
      group by 1 having count(amount) > 0)
select cast(row_number() over (order by total_amount desc, contact_id) as int) as rank, *
from t order by rank limit 100
"""


def top_donors(spark: SparkSession, source: str, k: int = 100) -> DataFrame:
    """The k people who gave the most in total, with their gift counts."""
    g = distinct_gifts(_t(spark, source, "acts").acts, ["contact_id", "amount"])
    t = (g.groupBy("contact_id").agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("gifts"),
                                     F.count("amount").alias("with_amount"))
         .where(F.col("with_amount") > 0))
    order = [F.col("total_amount").desc(), F.col("contact_id").asc()]
    top = t.orderBy(*order).limit(k)  # the report is a top-k: each task keeps only k rows
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "contact_id", "total_amount", "gifts")


LAPSED_DONORS_SQL = """
with g as (select distinct id, contact_id, amount, act_date from acts where act_date < date '2018-06-26')
select contact_id, max(act_date) as last_act_date,
       count(*) filter (where act_date >= date '2013-06-26') as gifts_5y,
       coalesce(sum(amount) filter (where act_date >= date '2013-06-26'), 0) as amount_5y
from g group by 1
having max(act_date) >= date '2013-06-26' and max(act_date) < date '2017-06-26'
"""


def lapsed_donors(spark: SparkSession, source: str, as_of=AS_OF, active_years: int = 5,
                  lapse_months: int = 12) -> DataFrame:
    """People who gave in the last five years but not in the last twelve months."""
    g = distinct_gifts(_t(spark, source, "acts").acts, ["contact_id", "amount", "act_date"], until=as_of)
    start = F.add_months(as_date(as_of), -12 * active_years)
    lapse = F.add_months(as_date(as_of), -lapse_months)
    recent = F.col("act_date") >= start
    per = g.groupBy("contact_id").agg(
        F.max("act_date").alias("last_act_date"), F.count_if(recent).alias("gifts_5y"),
        F.coalesce(F.sum(F.when(recent, F.col("amount"))), F.lit(0.0)).alias("amount_5y"))
    return per.where((F.col("last_act_date") >= start) & (F.col("last_act_date") < lapse))


BAND_EDGES = (10, 20, 50, 100)  # gift amount band limits in euros

GIFT_AMOUNT_BANDS_SQL = """
with g as (select distinct id, amount, act_type_id from acts)
select upper(act_type_id) as act_type,
       case when amount is null then 'null' when amount < 10 then '[0,10)' when amount < 20 then '[10,20)'
            when amount < 50 then '[20,50)' when amount < 100 then '[50,100)' else '[100,inf)' end as band,
       count(*) as gifts, coalesce(sum(amount), 0) as total_amount
from g group by 1, 2
"""


def _band(amount):
    edges = [0, *BAND_EDGES]
    expr = F.when(amount.isNull(), F.lit("null"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(amount < hi, F.lit(f"[{lo},{hi})"))
    return expr.otherwise(F.lit(f"[{edges[-1]},inf)"))


def gift_amount_bands(spark: SparkSession, source: str) -> DataFrame:
    """Distribution of gift amounts in fixed bands, per gift type."""
    g = distinct_gifts(_t(spark, source, "acts").acts, ["amount", "act_type_id"])
    return g.groupBy(F.upper("act_type_id").alias("act_type"), _band(F.col("amount")).alias("band")).agg(
        F.count(F.lit(1)).alias("gifts"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))


NEW_DONORS_BY_YEAR_SQL = """
with g as (select distinct id, contact_id, amount, act_date from acts),
d as (select contact_id, act_date, coalesce(sum(amount), 0) as day_amount from g group by 1, 2),
f as (select contact_id, arg_min(day_amount, act_date) as first_gift, min(act_date) as first_date
      from d group by 1)
select cast(year(first_date) as int) as year, count(*) as new_donors, avg(first_gift) as mean_first_gift
from f group by 1
"""


def new_donors_by_year(spark: SparkSession, source: str) -> DataFrame:
    """First-time givers per year and the mean amount of their first day of giving."""
    g = distinct_gifts(_t(spark, source, "acts").acts, ["contact_id", "amount", "act_date"])
    days = g.groupBy("contact_id", "act_date").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("day_amount"))
    first = days.groupBy("contact_id").agg(F.min("act_date").alias("first_date"),
                                            F.min_by("day_amount", "act_date").alias("first_gift"))
    return first.groupBy(_year("first_date")).agg(F.count(F.lit(1)).alias("new_donors"),
                                                  F.avg("first_gift").alias("mean_first_gift"))


RECURRING_GIVING_BY_YEAR_SQL = """
with g as (select distinct id, contact_id, amount, act_date from acts where upper(act_type_id) = 'PA'),
y as (select cast(year(act_date) as int) as year, count(distinct contact_id) as pa_donors,
             count(*) as pa_gifts, coalesce(sum(amount), 0) as pa_amount from g group by 1),
s as (select cast(year(min(act_date)) as int) as year, contact_id from g group by 2)
select y.*, coalesce(n.new_pa_donors, 0) as new_pa_donors
from y left join (select year, count(*) as new_pa_donors from s group by 1) n using (year)
"""


def recurring_giving_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Direct-debit givers, debits, amounts and new debit starters per year."""
    g = distinct_gifts(_t(spark, source, "acts").acts, ["contact_id", "amount", "act_date", "act_type_id"])
    pa = g.where(F.upper("act_type_id") == "PA")
    per = pa.groupBy("contact_id", _year()).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    yearly = per.groupBy("year").agg(F.count(F.lit(1)).alias("pa_donors"), F.sum("n").alias("pa_gifts"),
                                     F.coalesce(F.sum("s"), F.lit(0.0)).alias("pa_amount"))
    starts = (per.groupBy("contact_id").agg(F.min("year").alias("year"))
              .groupBy("year").agg(F.count(F.lit(1)).alias("new_pa_donors")))
    return (yearly.join(starts, "year", "left")
            .select("year", "pa_donors", "pa_gifts", "pa_amount",
                    F.coalesce("new_pa_donors", F.lit(0)).cast("bigint").alias("new_pa_donors")))


ORPHAN_GIFTS_SQL = """
with g as (select distinct id, contact_id, amount, act_date from acts)
select contact_id, count(*) as gifts, coalesce(sum(amount), 0) as total_amount,
       min(act_date) as first_act_date, max(act_date) as last_act_date
from g where contact_id not in (select id from contacts where id is not null) group by 1
"""


def orphan_gifts(spark: SparkSession, source: str) -> DataFrame:
    """Gifts recorded for people with no contact record, per person."""
    t = _t(spark, source, "acts", "contacts")
    g = distinct_gifts(t.acts, ["contact_id", "amount", "act_date"])
    per = g.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("gifts"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.min("act_date").alias("first_act_date"), F.max("act_date").alias("last_act_date"))
    known = t.contacts.select(F.col("id").alias("contact_id"))
    return per.join(known, "contact_id", "left_anti")


def _distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("bigint")


def approx_distinct_donors_by_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct givers per campaign from mergeable HLL sketches."""
    acts = _t(spark, source, "acts").acts.where(F.col("campaign_id").isNotNull())
    return acts.groupBy("campaign_id").agg(_distinct_estimate("contact_id").alias("donors_estimate"))


def approx_solicited_contacts_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Solicitations per year, with the approximate number of distinct people reached."""
    actions = _t(spark, source, "actions").actions
    return actions.groupBy(F.year("action_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("solicitations"), _distinct_estimate("contact_id").alias("contacts_estimate"))


def approx_gift_quantiles_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile of gift amounts per year."""
    g = distinct_gifts(_t(spark, source, "acts").acts, ["amount", "act_date"]).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY)
    per = g.groupBy(_year()).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


TARGET_PROFILE_ROLLUP_SQL = """
with t as (
  select t.contact_id, t.calibration, t.donation,
         case when c.id is null then null when upper(c.prefix_id) = 'MR' then 'male'
              when upper(c.prefix_id) in ('MME', 'MLLE') then 'female' else 'unknown' end as prefix_cat,
         coalesce(r.region, 'Others') as zip_dep
  from targets t left join contacts c on c.id = t.contact_id
  left join {regions} r on r.prefix = case when c.zip_code is null or c.zip_code = 'NA' then 'missing'
                                         else substr(c.zip_code, 1, 2) end)
select grouping(prefix_cat) = 0 as by_gender, grouping(zip_dep) = 0 as by_region, prefix_cat, zip_dep,
       count(*) as targets, count(*) filter (where calibration = 1) as training_rows,
       count(*) filter (where donation = 1) as responders
from t group by cube (prefix_cat, zip_dep)
""".replace("{regions}", REGIONS_SQL)


def target_profile_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Targets, training rows and responders by gender and region, with subtotals."""
    from donorlens.operators.features import contact_gender, contact_region
    t = _t(spark, source, "targets", "contacts")
    prof = (t.targets.select("contact_id", "calibration", "donation")
            .join(contact_gender(t.targets, t.contacts), "contact_id")
            .join(contact_region(t.targets, t.contacts).select("contact_id", "zip_dep"), "contact_id"))
    cubed = prof.cube("prefix_cat", "zip_dep").agg(
        F.grouping("prefix_cat").alias("gg"), F.grouping("zip_dep").alias("gr"),
        F.count(F.lit(1)).alias("targets"), F.count_if(F.col("calibration") == 1).alias("training_rows"),
        F.count_if(F.col("donation") == 1).alias("responders"))
    return cubed.select((F.col("gg") == 0).alias("by_gender"), (F.col("gr") == 0).alias("by_region"),
                        "prefix_cat", "zip_dep", "targets", "training_rows", "responders")


CHANNEL_RETURN_BY_YEAR_SQL = f"""
with p as ({CAMPAIGN_PERFORMANCE_SQL})
select c.channel_id, cast(year(c.launch_date) as int) as year, count(*) as campaigns,
       sum(p.solicitations) as solicitations, sum(p.gifts) as gifts, sum(p.revenue) as revenue,
       sum(p.cost) as cost, sum(p.net) as net, sum(p.net) / nullif(sum(p.cost), 0) as return_on_cost
from campaigns c join p using (campaign_id) group by 1, 2
"""


def channel_return_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Cost against revenue of the campaigns of each main channel, per launch year.

    Built on the per-campaign figures (pieces, gifts, revenue, cost); the
    return on cost is net / cost, null when nothing was spent.
    """
    perf = campaign_performance(spark, source)
    cal = _t(spark, source, "campaigns").campaigns.select("campaign_id", "channel_id", "launch_date")
    j = cal.join(perf, "campaign_id")
    agg = j.groupBy("channel_id", F.year("launch_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("solicitations").alias("solicitations"),
        F.sum("gifts").alias("gifts"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
        F.sum("net").alias("net"))
    return agg.select("*", F.try_divide(F.col("net"), F.col("cost")).alias("return_on_cost"))


COHORT_RETENTION_SQL = """
with gy as (select distinct contact_id, cast(year(act_date) as int) as year from acts),
f as (select contact_id, min(year) as cohort from gy group by 1),
s as (select cohort, count(*) as cohort_size from f group by 1)
select f.cohort, gy.year - f.cohort as years_after, s.cohort_size, count(*) as active,
       count(*) / s.cohort_size as retention_rate
from gy join f using (contact_id) join s using (cohort) group by 1, 2, 3
"""


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Share of each first-gift year's givers who give again 0, 1, 2, ... years later.

    Works on distinct (giver, year) pairs: the first year per giver is a
    partially aggregated minimum, so no giver's gifts gather in one task.
    """
    gy = _t(spark, source, "acts").acts.select("contact_id", _year()).distinct()
    first = gy.groupBy("contact_id").agg(F.min("year").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (gy.join(first, "contact_id")
              .groupBy("cohort", (F.col("year") - F.col("cohort")).alias("years_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    out = active.join(sizes, "cohort")
    return out.select("cohort", F.col("years_after").cast("int"), "cohort_size", "active",
                      (F.col("active") / F.col("cohort_size")).alias("retention_rate"))
