"""Readers for the raw activity log, from Parquet or Avro, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from skein.session import table_path

# The six columns of the raw log, as the producer declares them.
ACTIVITY_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("user_id", LongType(), True),
        StructField("session_id", StringType(), True),
        StructField("event_type", StringType(), True),
        StructField("timestamp", StringType(), True),
        StructField("amount", DoubleType(), True),
    ]
)
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]

# Spark ships Avro as an external module; the short name "avro" resolves only when the
# spark-avro package is registered, the class name works whenever its jar is on the classpath.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def read_activity_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Raw activity rows from Parquet files, read with the declared schema (no inference)."""
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(path)


def load_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``activity_log`` table of a folder of Parquet tables."""
    return read_activity_parquet(spark, table_path(tables_dir, "activity_log"))


def _avro_format(spark: SparkSession) -> str:
    for fmt in AVRO_FORMATS:
        try:
            spark._jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
                fmt, spark._jsparkSession.sessionState().conf()
            )
            return fmt
        except Exception:
            continue
    raise RuntimeError("no Avro data source on the classpath")


def avro_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Avro files with the schema embedded in them, or with a declared ``schema``.

    Filters and projections applied to the result reach the Avro scan.
    """
    reader = spark.read.format(_avro_format(spark))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Avro files (one per partition)."""
    df.write.mode(mode).format(_avro_format(df.sparkSession)).save(path)
