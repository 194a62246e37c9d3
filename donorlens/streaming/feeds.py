"""Streaming jobs: gift and solicitation ingest, and figures kept up to date from what has arrived.

Feeds are folders of Parquet files read with their declared schema.  Two
streams append clean rows to stored tables through Spark's Parquet sink, which
writes every row once; each keeps its progress in a checkpoint folder, so a
stopped stream resumes where it left off.  Copies of a gift are removed by gift
id, however late they or the gift arrive; the ids seen so far live in the state
store (on disk with RocksDB, which ``build_session`` sets).

Totals per person, day or campaign are plain aggregates of these tables.  A row
that arrives late, on whichever side of a match, counts the next time they are
read, so results do not depend on the order of arrival.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from donorlens.sources.publish import job_root
from donorlens.sources.tables import SCHEMAS

ACTS_COLUMNS = [f.name for f in SCHEMAS["acts"].fields]
ANSWER_DAYS = 150


def read_feed(spark: SparkSession, folder: str, table: str, file_glob: str = "*.parquet",
              files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob``, with ``table``'s schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def table_feed(spark: SparkSession, source: str, table: str, file_glob: str | None = None) -> DataFrame:
    """Stream a table stored as ``<table>.parquet``, a single file or a folder of part files.

    ``file_glob`` instead picks files of ``source`` itself.
    """
    if file_glob:
        return read_feed(spark, source, table, file_glob)
    # The streaming reader takes a file only through a pattern; this one matches just the table.
    return read_feed(spark, f"{source.rstrip('/')}/{table}.parque[t]", table)


def unique_gifts(feed: DataFrame) -> DataFrame:
    """Gift rows with copies removed (first arrival kept), type code upper-cased."""
    deduped = feed.dropDuplicates(["id"])
    return deduped.select(*[F.upper("act_type_id").alias(c) if c == "act_type_id" else F.col(c)
                            for c in ACTS_COLUMNS])


def start_append(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each row of a stream once to the Parquet table at ``table``.

    With ``available_now`` the stream ends after what has arrived so far; else it goes on.
    """
    writer = (rows.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_gift_ingest(feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new gift id once to the Parquet gift table at ``table``."""
    return start_append(unique_gifts(feed), table, checkpoint, available_now)


def _feed_folder(spark: SparkSession, name: str, source: str) -> str:
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_root(spark, name)}/{tag}"


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_gift_ingest(spark: SparkSession, source: str, file_glob: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Load what is new in the gift feed into a de-duplicated gift table that survives restarts.

    The jobs below share this table; without ``output`` it lies below the session's
    checkpoint directory, one folder per source.
    """
    root = f"{output}/gifts" if output else _feed_folder(spark, "streamed_gifts", source)
    _finish(start_gift_ingest(table_feed(spark, source, "acts", file_glob), f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(SCHEMAS["acts"]).parquet(f"{root}/table")


def solicitation_ingest(spark: SparkSession, source: str, file_glob: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Load what is new in the solicitation feed into a stored table; repeats and copies stay."""
    root = f"{output}/solicitations" if output else _feed_folder(spark, "streamed_solicitations", source)
    _finish(start_append(table_feed(spark, source, "actions", file_glob), f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(SCHEMAS["actions"]).parquet(f"{root}/table")


def contact_totals(gifts: DataFrame) -> DataFrame:
    """Per person: gifts, total, latest gift date and latest recording time."""
    return gifts.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("gifts"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.max("act_date").alias("last_act_date"), F.max("entered_at").alias("last_entered_at"))


def streaming_contact_totals(spark: SparkSession, source: str, file_glob: str | None = None,
                             output: str | None = None) -> DataFrame:
    """Per-person giving totals over all gifts that have arrived."""
    return contact_totals(streaming_gift_ingest(spark, source, file_glob, output))


def daily_gifts(gifts: DataFrame) -> DataFrame:
    """Per gift day (event time, not recording time): gifts, amount and direct debits."""
    return gifts.groupBy("act_date").agg(
        F.count(F.lit(1)).alias("gifts"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.count_if(F.col("act_type_id") == "PA").alias("pa_gifts"))


def streaming_daily_gifts(spark: SparkSession, source: str, file_glob: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Daily gift counts and amounts by gift date, late-recorded gifts included."""
    return daily_gifts(streaming_gift_ingest(spark, source, file_glob, output))


def solicitation_totals(solicitations: DataFrame) -> DataFrame:
    """Per campaign (null forms its own group) and channel: rows and distinct people."""
    people = solicitations.groupBy("campaign_id", "channel_id", "contact_id").agg(F.count(F.lit(1)).alias("n"))
    return people.groupBy("campaign_id", "channel_id").agg(
        F.sum("n").alias("solicitations"), F.count("contact_id").alias("contacts"))


def streaming_solicitation_counts(spark: SparkSession, source: str, file_glob: str | None = None,
                                  output: str | None = None) -> DataFrame:
    """Solicitations and people reached per campaign and channel over all that have arrived."""
    return solicitation_totals(solicitation_ingest(spark, source, file_glob, output))


def campaign_returns(gifts: DataFrame, solicitations: DataFrame, days: int = ANSWER_DAYS) -> DataFrame:
    """Per campaign and gift day: gifts for the campaign from people mailed for it up to ``days`` days before.

    Gifts become one row per person, campaign and day before they meet the mailings, so one
    person's many gifts are no large group.
    """
    given = (gifts.where(F.col("campaign_id").isNotNull()).groupBy("contact_id", "campaign_id", "act_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    sent = solicitations.select(F.col("contact_id").alias("c"), F.col("campaign_id").alias("code"), "action_date").distinct()
    answered = given.join(sent, (F.col("contact_id") == F.col("c")) & (F.col("campaign_id") == F.col("code"))
                          & F.datediff("act_date", "action_date").between(0, days), "left_semi")
    return answered.groupBy("campaign_id", "act_date").agg(
        F.sum("n").alias("gifts"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))


def streaming_campaign_returns(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Each day's gifts from people mailed for the campaign, whichever of gift and mailing arrived first."""
    return campaign_returns(streaming_gift_ingest(spark, source, output=output),
                            solicitation_ingest(spark, source, output=output))


STREAMING_CAMPAIGN_RETURNS_SQL = """
with g as (select distinct id, contact_id, campaign_id, act_date, amount from acts)
select campaign_id, act_date, count(*) as gifts, coalesce(sum(amount), 0) as revenue from g
where exists (select 1 from actions a where a.contact_id = g.contact_id and a.campaign_id = g.campaign_id
              and datediff('day', a.action_date, g.act_date) between 0 and 150)
group by 1, 2
"""
