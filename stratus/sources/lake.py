"""The lake's layers on any Hadoop file system: bronze documents, silver runs and published models.

Folders of runs are partitioned by run date and written with dynamic partition overwrite, so a rerun
replaces exactly the dates it writes and leaves every other date alone. The overwrite mode is a
writer option, not a session setting, so concurrent jobs in one session do not interfere. Jobs that
must also be able to empty a date, or to change several tables at once, keep their tables as
:class:`stratus.sources.versions.Versions`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from stratus.functions.payloads import parse, typed_document, with_parsed
from stratus.schemas import MEASURES, SILVER, SILVER_COLUMNS

BRONZE_DOCUMENTS = StructType(
    [
        StructField("location_id", LongType()),
        StructField("object_key", StringType()),
        StructField("city_name", StringType()),
        StructField("body", StringType()),
        StructField("run_date", StringType()),
    ]
)


class EmptyBatch(ValueError):
    """Raised instead of writing a batch with no rows (which would replace nothing silently)."""


def _dynamic_overwrite(df: DataFrame, partition: str):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition)


def _require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptyBatch(f"refusing to write an empty {what} batch")


def _clustered(df: DataFrame, partition: str) -> DataFrame:
    """Bring the rows of each partition value together, so that few tasks write each.

    Adaptive execution splits a value with many rows, such as a catch-up's run date, over several
    tasks and files, and joins small ones.
    """
    return df.hint("rebalance", partition)


def write_bronze(docs: DataFrame, bronze_root: str) -> None:
    """Land documents (location_id, object_key, city_name, body, run_date) under their run dates.

    Documents are rows keyed by location as well as by dated key, so two same-named locations
    sharing a key do not overwrite each other. Landing a date again replaces that date only.
    """
    typed = docs.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_DOCUMENTS.fields])
    _require_rows(typed, "bronze")
    _dynamic_overwrite(_clustered(typed, "run_date"), "run_date").parquet(bronze_root)


def read_bronze(spark: SparkSession, bronze_root: str, run_date: str | None = None) -> DataFrame:
    """Landed documents, only those of ``run_date`` when given (a partition filter: other dates are not read)."""
    df = spark.read.schema(BRONZE_DOCUMENTS).parquet(bronze_root)
    return df.where(F.col("run_date") == F.lit(run_date)) if run_date is not None else df


def parse_documents(docs: DataFrame) -> DataFrame:
    """Typed bronze shape of landed documents; a document that is not valid JSON fails the query."""
    broken = F.raise_error(F.concat(F.lit("landed document is not valid JSON: "), F.col("object_key")))
    valid = with_parsed(parse("body"), lambda doc: F.when(doc.isNull(), broken).otherwise(doc))
    typed = with_parsed(valid, lambda doc: F.struct(*typed_document(doc)))
    return docs.select("location_id", "run_date", F.inline(F.array(typed)))


def typed_silver(rows: DataFrame) -> DataFrame:
    """The silver columns with their declared types: an all-integer or all-NULL measure is a DOUBLE too."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER.fields])


def write_silver(rows: DataFrame, silver_root: str) -> None:
    """Write silver rows as Parquet partitioned by ingested_at; reruns replace only their dates.

    An empty batch is rejected, since it would leave the rows of its dates in place.
    """
    typed = typed_silver(rows)
    _require_rows(typed, "silver")
    _dynamic_overwrite(_clustered(typed, "ingested_at"), "ingested_at").parquet(silver_root)


def scan_silver(
    spark: SparkSession, silver_root: str, recursive: bool = False, verify_types: bool | None = None
) -> DataFrame:
    """Every silver Parquet file under ``silver_root`` as one table with the declared silver schema.

    ``recursive=False`` reads run-date partition folders (``ingested_at=YYYY-MM-DD``);
    ``recursive=True`` reads files at any depth (such as ``YYYY/MM/DD/weather_data.parquet``)
    whose rows carry ingested_at themselves.

    With ``verify_types`` (the default for recursive scans, whose files may come from other
    writers) the footers' merged schema is checked first: a measure stored as anything but
    DOUBLE is an error, not a silent cast. Spark would widen 32-bit integers without a word.
    Files written by :func:`write_silver` always hold doubles, so their scans skip the check.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if recursive if verify_types is None else verify_types:
        stored = reader.option("mergeSchema", "true").parquet(silver_root).schema
        for name in MEASURES:
            if name in stored.names and not isinstance(stored[name].dataType, DoubleType):
                kind = stored[name].dataType.simpleString()
                raise TypeError(f"silver column {name} is stored as {kind}, not double")
    return reader.schema(SILVER).parquet(silver_root).select(*SILVER_COLUMNS)


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def publish_table(df: DataFrame, layer: str, name: str, folder: str) -> DataFrame:
    """Publish ``df`` as table ``layer.name``, fully replacing earlier content, and read it back by name.

    The rows are first written to a new folder under ``folder``; then the catalog entry is pointed
    at it. A job that stops while writing leaves the earlier table as it was, and a query that has
    begun to read it can finish.
    """
    spark, table = df.sparkSession, qualified(layer, name)
    ensure_layer(spark, layer)
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(table):
        if [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in df.schema]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    return spark.table(table)


def publish_view(spark: SparkSession, layer: str, name: str, sql: str) -> None:
    """Publish SQL text as view ``layer.name``, replacing an earlier definition.

    A catalog view keeps its text and is analysed again on every read, so a view over a
    Parquet folder lists the folder afresh each time: rows landed later appear on the next
    read without republishing.
    """
    ensure_layer(spark, layer)
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {sql}")


def qualified(layer: str, name: str) -> str:
    return f"`{layer}`.`{name}`"
