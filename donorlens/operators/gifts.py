"""Per-contact gift history: recency, frequency, amounts, debits, campaign response.

The gift table holds exact copies of some rows, and one catch-all contact can
hold a large share of all gifts.  Every aggregate here therefore

* removes copies with a hash ``distinct`` over the id-carrying projection
  (copies agree in every column, and the shuffle on the whole row is uniform
  whatever the contact skew), and
* aggregates per ``(contact_id, campaign_id)`` and then per ``contact_id``,
  both with map-side partial aggregation, so a hot contact reaches the
  reducers as a handful of partial rows rather than as its raw gifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.columns import MISSING, as_date, log_features, years_since

AS_OF = "2018-06-26"

GIFT_COLUMNS = ["id", "contact_id", "amount", "act_date", "act_type_id",
                "payment_method_id", "campaign_id"]


def distinct_gifts(acts: DataFrame, columns=None, until=None) -> DataFrame:
    """One row per gift id, keeping ``columns`` (``id`` is always kept).

    Rows sharing an id are exact copies, so a distinct over a projection that
    carries the id equals a de-duplication by id, and plans as a hash
    aggregate.  ``until`` keeps only gifts dated strictly before it.
    """
    cols = list(dict.fromkeys(["id", *(columns or GIFT_COLUMNS)]))
    gifts = acts
    if until is not None:
        gifts = gifts.where(F.col("act_date") < as_date(until))
    return gifts.select(*cols).distinct()


def date_window(df: DataFrame, col: str, start=None, end=None, closed: str = "left") -> DataFrame:
    """Keep rows with ``col`` in the interval from ``start`` to ``end``.

    ``closed='left'`` is ``[start, end)``; ``'neither'`` is ``(start, end)``;
    a missing bound is unbounded.
    """
    c = F.col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((c >= as_date(start)) if closed in ("left", "both") else (c > as_date(start)))
    if end is not None:
        cond = cond & ((c <= as_date(end)) if closed in ("right", "both") else (c < as_date(end)))
    return df.where(cond)


def filter_acts(acts: DataFrame, act_type: str | None = None, campaign_only: bool = False) -> DataFrame:
    """Gifts of one type (compared ignoring case) and/or attributed to a campaign."""
    out = acts
    if act_type is not None:
        out = out.where(F.upper("act_type_id") == act_type.upper())
    if campaign_only:
        out = out.where(F.col("campaign_id").isNotNull())
    return out


def _years_before(as_of, years: int):
    return F.add_months(as_date(as_of), -12 * years)


def contact_gift_summary(acts: DataFrame, as_of=AS_OF, until=None,
                         pa_years: int = 1, response_years: int = 5,
                         gifts: DataFrame | None = None) -> DataFrame:
    """One row per contact with any gift: every per-contact gift feature at once.

    Columns: ``last_act_date``, ``frequency`` (gifts with an amount),
    ``avgamount``/``maxamount`` (null without amounts), ``nb_pa`` (direct
    debits in ``[as_of - pa_years, as_of)``), ``campaign_reactions`` and
    ``campaign_mean`` (campaigns answered in ``[as_of - response_years,
    as_of)`` and the unweighted mean of their mean gifts) and
    ``responded`` (any counted campaign gift).  ``gifts`` may pass gifts
    already de-duplicated by ``distinct_gifts`` so that several aggregates
    share one shuffle.
    """
    gifts = gifts if gifts is not None else distinct_gifts(acts, until=until)
    as_of_d = as_date(as_of)
    act_date = F.col("act_date")
    in_pa = ((F.upper("act_type_id") == "PA") & (act_date >= _years_before(as_of, pa_years))
             & (act_date < as_of_d))
    in_resp = ((act_date >= _years_before(as_of, response_years)) & (act_date < as_of_d)
               & F.col("campaign_id").isNotNull())
    per_campaign = gifts.groupBy("contact_id", "campaign_id").agg(
        F.max("act_date").alias("last_act_date"),
        F.count("amount").alias("n_amount"),
        F.sum("amount").alias("sum_amount"),
        F.max("amount").alias("max_amount"),
        F.count_if(in_pa).alias("nb_pa"),
        F.count_if(in_resp).alias("resp_acts"),
        F.sum(F.when(in_resp, F.col("amount"))).alias("resp_sum"),
        F.count(F.when(in_resp, F.col("amount"))).alias("resp_n"),
    )
    return per_campaign.groupBy("contact_id").agg(
        F.max("last_act_date").alias("last_act_date"),
        F.sum("n_amount").alias("frequency"),
        (F.sum("sum_amount") / F.sum("n_amount")).alias("avgamount"),
        F.max("max_amount").alias("maxamount"),
        F.sum("nb_pa").alias("nb_pa"),
        F.count_if(F.col("resp_acts") > 0).alias("campaign_reactions"),
        F.avg(F.when(F.col("resp_acts") > 0, F.col("resp_sum") / F.col("resp_n"))).alias("campaign_mean"),
        (F.sum("resp_acts") > 0).alias("responded"),
    )


def latest_payment(acts: DataFrame, until=None, gifts: DataFrame | None = None) -> DataFrame:
    """Payment method of each contact's latest gift, by date and then larger id.

    A null method on the latest gift stays null (it is not replaced by an
    older one).  One row per contact with any gift.
    """
    if gifts is None:
        gifts = distinct_gifts(acts, ["contact_id", "act_date", "payment_method_id"], until=until)
    latest = F.max(F.struct("act_date", "id", "payment_method_id"))
    return (gifts.groupBy("contact_id").agg(latest.alias("latest"))
            .select("contact_id", F.col("latest.payment_method_id").alias("payment_method_id")))


def _targets(targets: DataFrame) -> DataFrame:
    return targets.select("contact_id", "calibration", "donation")


def amount_summary(acts: DataFrame, until=None) -> DataFrame:
    """Latest gift date, gifts with an amount, mean and largest amount per contact.

    Reads only the four columns it needs; one de-duplicating shuffle and one
    partially aggregated shuffle per contact.
    """
    gifts = distinct_gifts(acts, ["contact_id", "amount", "act_date"], until=until)
    return gifts.groupBy("contact_id").agg(
        F.max("act_date").alias("last_act_date"), F.count("amount").alias("frequency"),
        F.avg("amount").alias("avgamount"), F.max("amount").alias("maxamount"))


def rfm(targets: DataFrame, acts: DataFrame, as_of=AS_OF, until=None,
        summary: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and mean / largest gift for every target.

    Over all gifts (or those before ``until``).  A target without gifts gets
    0 in all four; one whose gifts lack amounts keeps its recency.
    """
    s = summary if summary is not None else amount_summary(acts, until)
    s = s.select("contact_id", "last_act_date", "frequency", "avgamount", "maxamount")
    joined = _targets(targets).join(s, "contact_id", "left")
    return joined.select(
        "contact_id", "calibration", "donation",
        F.coalesce(years_since("last_act_date", as_of), F.lit(0.0)).alias("recency"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("avgamount", F.lit(0.0)).alias("avgamount"),
        F.coalesce("maxamount", F.lit(0.0)).alias("maxamount"),
    )


def payment_method(targets: DataFrame, acts: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """``pay_met`` per target: latest gift's method, or 'missing'."""
    lp = latest if latest is not None else latest_payment(acts)
    return (targets.select("contact_id").join(lp, "contact_id", "left")
            .select("contact_id", F.coalesce("payment_method_id", F.lit(MISSING)).alias("pay_met")))


def recurring_flag(targets: DataFrame, acts: DataFrame, as_of=AS_OF, years: int = 1,
                   summary: DataFrame | None = None) -> DataFrame:
    """``nb_pa`` direct debits in the year before ``as_of`` and the 0/1 ``is_pa``."""
    if summary is None:
        gifts = distinct_gifts(acts, ["contact_id", "act_date", "act_type_id"])
        counted = gifts.where((F.upper("act_type_id") == "PA")
                              & (F.col("act_date") >= _years_before(as_of, years))
                              & (F.col("act_date") < as_date(as_of)))
        summary = counted.groupBy("contact_id").agg(F.count("id").alias("nb_pa"))
    joined = targets.select("contact_id").join(summary.select("contact_id", "nb_pa"), "contact_id", "left")
    nb = F.coalesce("nb_pa", F.lit(0)).cast("bigint")
    return joined.select("contact_id", nb.alias("nb_pa"), (nb > 0).cast("int").alias("is_pa"))


def campaign_response(acts: DataFrame, as_of=AS_OF, years: int = 5) -> DataFrame:
    """Campaigns answered in ``[as_of - years, as_of)`` and the mean of their mean gifts.

    One row per contact with a counted campaign gift.  A campaign whose
    counted gifts all lack an amount is counted but has no mean; the mean of
    means is 0 when no campaign has one.
    """
    gifts = distinct_gifts(filter_acts(acts, campaign_only=True), ["contact_id", "amount", "act_date", "campaign_id"])
    counted = date_window(gifts, "act_date", _years_before(as_of, years), as_date(as_of))
    per_campaign = counted.groupBy("contact_id", "campaign_id").agg(F.avg("amount").alias("mean"))
    return per_campaign.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("tw_number_of_campaign_reactions"),
        F.coalesce(F.avg("mean"), F.lit(0.0)).alias("tw_average_campaign_donation"),
    )


def solicitation_count(actions: DataFrame, as_of=AS_OF, years: int = 5, until=None) -> DataFrame:
    """Solicitations with a campaign sent strictly after ``as_of - years``.

    No upper bound unless ``until`` is given; repeats and copies all count.
    One row per contact with any solicitation in the window.
    """
    window = actions.where(F.col("action_date") > _years_before(as_of, years))
    if until is not None:
        window = window.where(F.col("action_date") < as_date(until))
    return window.groupBy("contact_id").agg(F.count("campaign_id").alias("campaign_solicitations"))


def amount_features(targets: DataFrame, acts: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Gift-size model inputs: observed campaign gift beside past mean and largest gift."""
    s = summary if summary is not None else amount_summary(acts)
    joined = targets.join(s.select("contact_id", "avgamount", "maxamount"), "contact_id", "left")
    base = joined.select(
        "contact_id", "donation", "calibration", F.col("amount").alias("targetamount"),
        F.coalesce("avgamount", F.lit(0.0)).alias("avgamount"),
        F.coalesce("maxamount", F.lit(0.0)).alias("maxamount"))
    return log_features(base, ["avgamount", "maxamount"])
