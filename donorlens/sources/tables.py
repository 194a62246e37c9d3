"""Declared schemas and loaders for the five donor tables.

Tables are read with their declared column names and types.  A source
whose columns are missing or typed differently fails the load, instead of
silently producing nulls further down the plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("prefix_id", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("town_clean", T.StringType()),
    T.StructField("active", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

ACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("contact_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("act_date", T.DateType()),
    T.StructField("act_type_id", T.StringType()),
    T.StructField("payment_method_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
])

ACTIONS = T.StructType([
    T.StructField("contact_id", T.LongType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("action_date", T.DateType()),
    T.StructField("channel_id", T.StringType()),
])

TARGETS = T.StructType([
    T.StructField("contact_id", T.LongType()),
    T.StructField("calibration", T.IntegerType()),
    T.StructField("donation", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("theme", T.StringType()),
    T.StructField("launch_date", T.DateType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("cost_per_piece", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "contacts": CONTACTS,
    "acts": ACTS,
    "actions": ACTIONS,
    "targets": TARGETS,
    "campaigns": CAMPAIGNS,
}

# The column each table is keyed or grouped by, for load audits.
KEY_COLUMNS = {
    "contacts": "id",
    "acts": "id",
    "actions": "contact_id",
    "targets": "contact_id",
    "campaigns": "campaign_id",
}


FOOTER_THREADS = 32


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def _check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {types[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def _one_of_each_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """One file for every different Parquet schema among ``files``.

    Reads the footers only, many at a time and without starting a Spark job.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    # Looking up a class costs several calls, so it is done once.
    uri, path, hadoop_file = jvm.java.net.URI, jvm.org.apache.hadoop.fs.Path, jvm.org.apache.parquet.hadoop.util.HadoopInputFile
    open_footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.open

    def schema_of(file: str) -> str:
        reader = open_footer(hadoop_file.fromPath(path(uri(file)), conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        return list(dict(zip(pool.map(schema_of, files), files)).values())


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table from ``source/<name>.parquet`` with its declared schema.

    The schema of every part file is checked first, so a part that lacks a column
    cannot pass as nulls; then the declared schema is applied, so the plan never
    depends on inference.
    """
    declared = SCHEMAS[name]
    table = spark.read.schema(declared).parquet(table_path(source, name))
    for file in _one_of_each_schema(spark, table.inputFiles()):
        _check_schema(name, spark.read.parquet(file).schema, declared)
    return table


def read_jdbc(spark: SparkSession, url: str, table: str, name: str,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """Read one table over JDBC, split into ``partitions`` parallel range reads.

    With ``partition_column`` (a numeric key such as ``id``) and its bounds,
    every executor reads one slice, so a large table never streams through
    a single connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    declared = SCHEMAS[name]
    _check_schema(name, df.schema, declared)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass
class DonorTables:
    """The donor database as DataFrames; any table may be absent (None)."""

    contacts: DataFrame | None = None
    acts: DataFrame | None = None
    actions: DataFrame | None = None
    targets: DataFrame | None = None
    campaigns: DataFrame | None = None

    def items(self):
        for name in SCHEMAS:
            df = getattr(self, name)
            if df is not None:
                yield name, df


def load_tables(spark: SparkSession, source: str, names=None) -> DonorTables:
    """Open the donor tables stored as Parquet under ``source``."""
    names = list(names or SCHEMAS)
    return DonorTables(**{n: read_table(spark, source, n) for n in names})


def register_views(tables: DonorTables) -> None:
    """Expose each table as a temporary view under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: DonorTables, text: str) -> DataFrame:
    """Run free SQL over the donor tables, registered as views by name."""
    register_views(tables)
    return spark.sql(text)
