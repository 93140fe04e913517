"""Parquet and CSV tables: reading named inputs, writing layers and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; ``columns`` prunes the scan to those columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns is not None else df


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Overwrite the table at ``path`` as a whole and return the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Overwrite a headed CSV table (no index column); quotes are doubled inside fields.

    ``single_file`` coalesces to one part file, which suits small reports whose row
    order should survive; large tables should pass ``False``.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV report back with a declared schema.

    Only an empty unquoted cell is missing: labels such as ``None`` or ``NA`` stay text.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def require_same_text(written: DataFrame, read: DataFrame) -> None:
    """Raise ``ValueError`` unless both have the same rows in their text columns, repeats counted."""
    text = [f.name for f in written.schema.fields if isinstance(f.dataType, StringType)]
    a, b = written.select(*text), read.select(*text)
    differs = a.exceptAll(b).unionByName(b.exceptAll(a)).first()
    if differs:
        raise ValueError(f"the report's text changed on its way: {differs.asDict()}")
