"""Declared schemas, versioned outputs and free SQL."""

import pytest
from pyspark.sql import functions as F

from donorlens.plans import audit
from donorlens.sources import publish as P
from donorlens.sources.tables import SchemaMismatch, load_tables, read_table


def test_declared_schema_is_enforced(spark, sf001, tmp_path):
    acts = spark.read.parquet(f"{sf001}/acts.parquet")
    acts.drop("campaign_id").write.parquet(str(tmp_path / "acts.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column campaign_id"):
        read_table(spark, str(tmp_path), "acts")
    acts.withColumn("amount", acts["amount"].cast("string")).write.parquet(str(tmp_path / "bad" / "acts.parquet"))
    with pytest.raises(SchemaMismatch, match="column amount is string"):
        read_table(spark, str(tmp_path / "bad"), "acts")


def test_every_part_file_is_checked(spark, sf001, tmp_path):
    acts = spark.read.parquet(f"{sf001}/acts.parquet").coalesce(1)
    for case, bad in (("missing", acts.drop("campaign_id")), ("type", acts.withColumn("amount", acts["amount"].cast("string")))):
        folder = str(tmp_path / case / "acts.parquet")
        acts.write.parquet(folder)
        assert read_table(spark, str(tmp_path / case), "acts").count() == acts.count()
        bad.write.mode("append").parquet(folder)
        with pytest.raises(SchemaMismatch):
            read_table(spark, str(tmp_path / case), "acts")


def test_many_part_files_start_one_job(spark, tmp_path):
    spark.range(0, 300, numPartitions=60).selectExpr(
        "id as contact_id", "1 as calibration", "0 as donation", "cast(null as double) as amount"
    ).write.parquet(str(tmp_path / "targets.parquet"))
    spark.sparkContext.setJobGroup("load", "load a table of many files")
    table = read_table(spark, str(tmp_path), "targets")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("load")) == 1
    spark.sparkContext.setJobGroup("rest", "")
    assert table.count() == 300


def test_a_rerun_replaces_the_table(spark, tmp_path):
    folder = str(tmp_path / "t")
    P.publish(spark.range(3), folder)
    assert spark.read.parquet(folder).persist().count() == 3
    P.publish(spark.range(5).withColumn("word", F.lit("x")), folder)
    stored = spark.read.parquet(folder)
    assert stored.columns == ["id", "word"] and stored.count() == 5
    P.publish(stored.where("id > 3"), folder)  # also from the table itself
    assert spark.read.parquet(folder).count() == 1


def test_adhoc_sql(spark, sf001):
    out = audit.adhoc_sql(spark, sf001, "select count(*) as n from acts join targets using (contact_id)")
    assert out.first()["n"] > 0
    t = load_tables(spark, sf001)
    assert {name for name, _ in t.items()} == {"contacts", "acts", "actions", "targets", "campaigns"}


def test_ingest_splits_gifts_by_known_giver(spark, sf001, tmp_path):
    # A third of the gifts belongs to one giver; another giver has no contact row.
    acts = spark.read.parquet(f"{sf001}/acts.parquet")
    acts = acts.withColumn("contact_id", F.when(F.col("id") % 3 == 0, 100).when(F.col("id") % 50 == 1, -5).otherwise(F.col("contact_id")))
    acts.write.parquet(str(tmp_path / "acts.parquet"))
    spark.read.parquet(f"{sf001}/contacts.parquet").write.parquet(str(tmp_path / "contacts.parquet"))
    out = str(tmp_path / "out")
    for _ in range(2):
        got = audit.acts_ingest(spark, str(tmp_path), output=out)
    known = spark.read.parquet(f"{out}/gifts")
    unknown = spark.read.parquet(f"{out}/quarantine")
    assert known.columns == unknown.columns == acts.columns
    ids = {r.id for r in spark.read.parquet(f"{sf001}/contacts.parquet").select("id").collect()}
    givers = {r.id: r.contact_id for r in acts.select("id", "contact_id").distinct().collect()}
    assert sorted(r.id for r in known.collect()) == sorted(i for i, c in givers.items() if c in ids)
    assert sorted(r.id for r in unknown.collect()) == sorted(i for i, c in givers.items() if c not in ids)
    assert got.count() == known.count()
