"""Writing snapshots, tables and views, with row counts observed during the write."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = logging.getLogger("paylens.loads")


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet and return the rows written.

    The count is read back from the written files, whose footers carry row
    counts, so the data is not scanned twice. (A ``DataFrame.observe``
    metric would count during the write, but leaves the session unable to
    serialise later ML stages in this Spark version.)
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path).count()


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a folder and read it back: later steps start from its files and read only the columns they need."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parquet_snapshot_sink(df: DataFrame, path: str) -> int:
    """Overwrite a bronze snapshot; rerunning replaces it. Returns the rows written."""
    return write_counted(df, path, "overwrite")


def load_row_audit(name: str, rows: int) -> None:
    """Report how many rows a load wrote, in the log."""
    LOG.info("%s: %d rows written", name, rows)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def table_replace(spark: SparkSession, df: DataFrame, table: str, root: str) -> int:
    """Drop and recreate ``table`` from ``df``; the schema follows the data.

    The rows are written to a new folder first, so a failed write leaves the
    old table in place.
    """
    path = f"{root}/{table.replace('.', '/')}/v={uuid.uuid4().hex}"
    rows = write_counted(df, path)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{path}'")
    return rows


def table_truncate_reload(spark: SparkSession, df: DataFrame, table: str, root: str) -> int:
    """Replace the rows of an existing table, keeping its definition and the views on it.

    Columns are matched by name and cast to the table's types. The new rows
    go to a fresh folder and the table is then pointed at it in one catalog
    update, so readers see either the old or the new rows, never none.
    """
    target = spark.table(table)
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    path = f"{root}/{table.replace('.', '/')}/v={uuid.uuid4().hex}"
    rows = write_counted(aligned, path)
    point_table_at(spark, table, path)
    return rows


def point_table_at(spark: SparkSession, table: str, path: str) -> None:
    """Make ``table`` read the Parquet files at ``path``: one catalog update for an existing table."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {_quote(table)}")
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{path}'")


def mart_materialize(spark: SparkSession, df: DataFrame, table: str, root: str) -> int:
    """Rebuild a mart in full: new rows in a new folder, then swap the table onto it.

    If the mart's columns changed, the table is recreated with the new ones.
    """
    path = f"{root}/{table.replace('.', '/')}/v={uuid.uuid4().hex}"
    rows = write_counted(df, path)
    if spark.catalog.tableExists(table) and spark.table(table).schema != spark.read.parquet(path).schema:
        spark.sql(f"DROP TABLE {_quote(table)}")
    point_table_at(spark, table, path)
    return rows


def view_publish(df: DataFrame, name: str) -> None:
    """Expose a staging or silver model to SQL by name."""
    df.createOrReplaceTempView(name)
