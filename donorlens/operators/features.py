"""The model-ready feature table: one row per campaign target.

Every piece is one row per contact, so the merge is a chain of left joins
on ``contact_id`` that Spark co-partitions once; no per-gift row is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlens.functions.columns import MISSING, title_gender, years_since, zip_prefix, zip_region
from donorlens.operators import gifts as G

CATEGORICAL = ["pay_met", "prefix_cat", "zip_dep"]
NUMERIC = ["recency", "frequency", "avgamount", "maxamount", "is_pa", "campaign_solicitations",
           "tw_number_of_campaign_reactions", "tw_average_campaign_donation"]

FEATURE_COLUMNS = ["contact_id", "donation", "calibration", "recency", "frequency", "avgamount",
                   "maxamount", "pay_met", "is_pa", "campaign_solicitations",
                   "tw_number_of_campaign_reactions", "tw_average_campaign_donation",
                   "zip_short", "zip_dep", "prefix_cat"]


def one_row_per_contact(contacts: DataFrame) -> DataFrame:
    """Contacts keyed by id; ids are unique, so this only narrows the columns."""
    return contacts.select("id", "zip_code", "prefix_id")


def contact_region(targets: DataFrame, contacts: DataFrame) -> DataFrame:
    """Two-character postcode prefix and region of each target."""
    c = one_row_per_contact(contacts)
    joined = targets.select("contact_id").join(c, targets["contact_id"] == c["id"], "left")
    prefix = zip_prefix(F.col("zip_code"))
    return joined.select("contact_id", prefix.alias("zip_short"), zip_region(prefix).alias("zip_dep"))


def contact_gender(targets: DataFrame, contacts: DataFrame) -> DataFrame:
    """Gender category from the title; null for a target without a contact row."""
    c = one_row_per_contact(contacts)
    joined = targets.select("contact_id").join(c, targets["contact_id"] == c["id"], "left")
    gender = F.when(F.col("id").isNotNull(), title_gender(F.col("prefix_id")))
    return joined.select("contact_id", gender.alias("prefix_cat"))


def feature_table(targets: DataFrame, contacts: DataFrame, acts: DataFrame, actions: DataFrame,
                  as_of=G.AS_OF) -> DataFrame:
    """Merge gift history, debits, solicitations, campaign response, region and gender.

    Only ``campaign_solicitations`` (no solicitation in the window) and
    ``prefix_cat`` (no contact row) may be null.
    """
    gifts = G.distinct_gifts(acts)  # one de-duplicating shuffle shared by both aggregates
    summary = G.contact_gift_summary(acts, as_of, gifts=gifts)
    latest = G.latest_payment(acts, gifts=gifts)
    sols = G.solicitation_count(actions, as_of)
    c = one_row_per_contact(contacts).withColumnRenamed("id", "contact_id")
    base = (targets.select("contact_id", "donation", "calibration")
            .join(summary, "contact_id", "left")
            .join(latest, "contact_id", "left")
            .join(sols, "contact_id", "left")
            .join(c.withColumn("has_contact", F.lit(True)), "contact_id", "left"))
    prefix = zip_prefix(F.col("zip_code"))
    resp = F.col("responded")
    return base.select(
        "contact_id", "donation", "calibration",
        F.coalesce(years_since("last_act_date", as_of), F.lit(0.0)).alias("recency"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("avgamount", F.lit(0.0)).alias("avgamount"),
        F.coalesce("maxamount", F.lit(0.0)).alias("maxamount"),
        F.coalesce("payment_method_id", F.lit(MISSING)).alias("pay_met"),
        (F.coalesce("nb_pa", F.lit(0)) > 0).cast("int").alias("is_pa"),
        F.col("campaign_solicitations").cast("bigint").alias("campaign_solicitations"),
        F.when(resp, F.col("campaign_reactions")).otherwise(F.lit(0)).cast("bigint")
        .alias("tw_number_of_campaign_reactions"),
        F.when(resp, F.coalesce("campaign_mean", F.lit(0.0))).otherwise(F.lit(0.0))
        .alias("tw_average_campaign_donation"),
        prefix.alias("zip_short"),
        zip_region(prefix).alias("zip_dep"),
        F.when(F.col("has_contact"), title_gender(F.col("prefix_id"))).alias("prefix_cat"),
    )


def calibration_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (calibration = 1) and rows to score (calibration = 0); nothing random."""
    return df.where(F.col("calibration") == 1), df.where(F.col("calibration") == 0)


def responders(train: DataFrame) -> DataFrame:
    """Training rows whose contact gave to the campaign."""
    return train.where(F.col("donation") == 1)


def select_profitable(scored: DataFrame, threshold: float = 2.0, value: str = "predict") -> DataFrame:
    """Rows whose expected value is strictly above the threshold (missing values drop out)."""
    return scored.where(F.col(value) > F.lit(threshold))


def fill_missing(df: DataFrame, fills: dict | None = None) -> DataFrame:
    """Replace nulls column by column (the merge leaves only the intended nulls)."""
    return df.fillna(fills or {"tw_number_of_campaign_reactions": 0,
                               "tw_average_campaign_donation": 0.0, "zip_short": MISSING})


def null_profile(df: DataFrame) -> DataFrame:
    """Missing-value count of every column (NaN counts for floating columns).

    One pass: a single global aggregate, then the wide row is turned into one
    row per column with ``stack``.
    """
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f"n{len(exprs)}"))
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), *exprs)
    pairs = ", ".join(f"'{f.name}', n{i}" for i, f in enumerate(df.schema.fields))
    return wide.select(
        F.expr(f"stack({len(exprs)}, {pairs}) as (column_name, null_count)"), "row_count"
    ).select("column_name", F.col("null_count").cast("bigint"), F.col("row_count").cast("bigint"))


def indicator_name(feature: str, level: str) -> str:
    return f"{feature}_{level}".replace(" ", "_")


def category_levels(features: DataFrame, columns=None) -> DataFrame:
    """Every level of the categorical features, its indicator column and its row count."""
    columns = columns or CATEGORICAL
    stacked = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in columns
    ])).alias("kv")).select("kv.feature", "kv.level").where(F.col("level").isNotNull())
    counted = stacked.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("feature", "level",
                          F.regexp_replace(F.concat_ws("_", "feature", "level"), " ", "_")
                          .alias("indicator_name"), "rows")


def learn_levels(features: DataFrame, columns=None) -> dict[str, list[str]]:
    """Sorted levels per categorical column, learned from all rows.

    The vocabulary is small (a few codes per column) and is what a fitted
    model stores, so it is the one thing collected to the driver.
    """
    columns = columns or CATEGORICAL
    rows = category_levels(features, columns).select("feature", "level").collect()
    levels = {c: [] for c in columns}
    for r in rows:
        levels[r["feature"]].append(r["level"])
    return {c: sorted(v) for c, v in levels.items()}


def one_hot(df: DataFrame, levels: dict[str, list[str]]) -> tuple[DataFrame, list[str]]:
    """Add one 0/1 column per level; a null category gives 0 in all of its columns."""
    names, cols = [], []
    groups = indicator_groups(levels)
    for feature, values in levels.items():
        for level, name in zip(values, groups[feature]):
            names.append(name)
            cols.append((F.col(feature) == F.lit(level)).cast("int").alias(name))
    return df.select("*", *cols), names


@dataclass
class Design:
    """Model-ready rows, the ordered model columns and each category's indicators."""

    df: DataFrame
    columns: list[str]
    groups: dict[str, list[str]]


def design_matrix(features: DataFrame, levels: dict[str, list[str]] | None = None,
                  numeric=None) -> Design:
    """Numeric features plus indicators, with the key and labels set aside.

    The frame holds ``contact_id``, ``calibration``, ``donation``, the model
    columns and ``complete`` (false where a feature is null).  Levels are
    learned from all rows before any split, and none is dropped.
    ``zip_short`` is not a model input.
    """
    numeric = list(numeric or NUMERIC)
    levels = levels or learn_levels(features)
    encoded, ind = one_hot(features, levels)
    complete = F.lit(True)
    for c in numeric + [c for c in levels]:
        complete = complete & F.col(c).isNotNull()
    cols = [F.col(c).cast("double").alias(c) for c in numeric] + [F.col(c) for c in ind]
    out = encoded.select("contact_id", "calibration", "donation", *cols, complete.alias("complete"))
    return Design(out, numeric + ind, indicator_groups(levels))


def indicator_groups(levels: dict[str, list[str]]) -> dict[str, list[str]]:
    """Indicator columns of each categorical feature, in level order.

    Levels are compared exactly, column names are not: where a name would clash
    with an earlier one but for its case, or hold a dot or backquote, the level's
    number takes its place.
    """
    groups, used = {}, set()
    for feature, values in levels.items():
        groups[feature] = []
        for number, level in enumerate(values):
            name = indicator_name(feature, level)
            if name.lower() in used or set(name) & set(".`"):
                name = f"{feature}#{number}"
            used.add(name.lower())
            groups[feature].append(name)
    return groups
