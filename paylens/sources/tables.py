"""Reading the declared sources from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.schemas import SOURCES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema and cast every column to it.

    The declared schema goes to the reader, so only the named columns are
    read and filters on them are pushed into the scan.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def source_table_scan(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the declared sources (payments, client_accounts, ...) by name."""
    return parquet_scan(spark, table_path(source_dir, name), SOURCES[name])


def labelled_folders(spark: SparkSession, folder: str, label: str, schema: str) -> DataFrame:
    """Rows of all folders ``<label>=<value>`` below ``folder``; no rows if there are none.

    ``schema`` ends with the label's own column.
    """
    try:
        return spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/{label}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Sources:
    """The source tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            return source_table_scan(self.spark, self.source_dir, name)
        raise AttributeError(name)
