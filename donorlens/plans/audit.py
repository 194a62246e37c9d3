"""Loading jobs: table audit, the clean gift table and ad-hoc SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.sources.publish import job_root, publish
from donorlens.sources.tables import KEY_COLUMNS, SCHEMAS, load_tables, run_sql


def audit_table(name: str, df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct whole rows, null keys and distinct keys of one table.

    Two grouping steps instead of distinct aggregates: whole rows first
    (nulls compare equal when grouping), then keys over those rows, both
    with map-side partial aggregation.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    keys = rows.groupBy(key).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return keys.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("key_nulls"),
        F.count(key).cast("bigint").alias("distinct_keys"))


def table_load_audit(spark: SparkSession, source: str) -> DataFrame:
    """Load the five tables with declared schemas and report size, copies and key health.

    Loading fails when a declared column is missing or has another type.
    """
    t = load_tables(spark, source)
    parts = [audit_table(name, df, KEY_COLUMNS[name]) for name, df in t.items()]
    return reduce(DataFrame.unionByName, parts)


ACTS_COLUMNS = [f.name for f in SCHEMAS["acts"].fields]


def clean_gifts(acts: DataFrame) -> DataFrame:
    """One row per gift id (copies agree in every column), type code upper-cased."""
    return acts.select(*ACTS_COLUMNS).distinct().select(
        *[F.upper("act_type_id").alias(c) if c == "act_type_id" else F.col(c) for c in ACTS_COLUMNS])


def mark_known(gifts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Adds ``known``: whether the giver has a contact row.

    A left join, so adaptive execution can split a giver with very many gifts over several tasks.
    """
    ids = contacts.select(F.col("id").alias("contact_id"), F.lit(True).alias("known")).distinct()
    return gifts.join(ids, "contact_id", "left").select(*ACTS_COLUMNS, F.coalesce("known", F.lit(False)).alias("known"))


def acts_ingest(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Clean the raw gift feed into the gift table, setting aside gifts of unknown people.

    Writes the clean table and the quarantine table as new versions under
    ``output`` (so a rerun replaces both, never appends) and returns the
    clean table as stored.
    """
    t = load_tables(spark, source, ["acts", "contacts"])
    root = output or job_root(spark, "acts_ingest")
    gifts = mark_known(clean_gifts(t.acts), t.contacts).persist()
    publish(gifts.where("not known").drop("known"), f"{root}/quarantine")
    path = publish(gifts.where("known").drop("known"), f"{root}/gifts")
    gifts.unpersist()
    return spark.read.parquet(path)


DEFAULT_EXPLORATION_SQL = """
select c.campaign_id, c.theme, c.channel_id, year(c.launch_date) as launch_year,
       count(distinct a.id) as gifts, coalesce(sum(a.amount), 0) as revenue
from campaigns c left join (select distinct id, campaign_id, amount from acts) a
  on a.campaign_id = c.campaign_id
group by c.campaign_id, c.theme, c.channel_id, year(c.launch_date)
"""


def adhoc_sql(spark: SparkSession, source: str, text: str = DEFAULT_EXPLORATION_SQL) -> DataFrame:
    """Free SQL over the donor tables, each registered as a view under its name."""
    return run_sql(spark, load_tables(spark, source), text)


def contacts_ingest(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Clean the typed-in contact records and store them as a table; a rerun replaces it.

    Titles, postcodes and towns get one spelling (single spaces, upper case) and null where
    nothing is left, or ``NA`` in a title or postcode; four-digit postcodes regain their zero.
    """
    contacts = load_tables(spark, source, ["contacts"]).contacts

    def tidy(name: str) -> Column:
        text = F.upper(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))
        return F.when(~text.isin("" if name == "town_clean" else "NA", ""), text)

    zip_code = tidy("zip_code")
    clean = contacts.withColumns({
        "prefix_id": tidy("prefix_id"), "town_clean": tidy("town_clean"),
        "zip_code": F.when(zip_code.rlike("^[0-9]{4}$"), F.concat(F.lit("0"), zip_code)).otherwise(zip_code)})
    return spark.read.parquet(publish(clean, output or job_root(spark, "contacts")))
