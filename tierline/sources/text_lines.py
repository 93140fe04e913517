"""Text files of any size as numbered lines.

A large file is read in splits by many tasks, so no task knows where in the file it stands. The lines
of each split are counted first; a line's number is its place in its split plus the counts of the
file's earlier splits. Only a line feed ends a line; a carriage return before it is taken off.

The same steps serve a folder that is read once and a micro-batch of newly arrived files, because
the file source always delivers a file's splits together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_rows(spark: SparkSession, path: str, stream: bool = False, max_files: int | None = None) -> DataFrame:
    """The lines of all files under ``path`` with the place of their split, not yet numbered."""
    reader = (spark.readStream if stream else spark.read).option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Paths are delivered URL-encoded, except for plus signs.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return reader.text(path).select(
        F.col("value").alias("line"),
        decoded.alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def _without_return(line: Column) -> Column:
    return F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)


def numbered_lines(rows: DataFrame, of_header: Callable[[Column], Column] | None = None) -> DataFrame:
    """``path``, ``line_no`` (from 1, blank lines counted), ``line`` and ``arrived_at`` of :func:`text_rows`.

    ``of_header`` computes something from each file's first line, once per split; every line gets it
    as ``header``. The table of splits is small beside the text, and is joined on the split.
    """
    placed = rows.withColumn("_at", F.monotonically_increasing_id())
    splits = placed.groupBy("path", "split").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"), F.min_by("line", "_at").alias("_line"))
    of_file = Window.partitionBy("path")
    earlier = F.coalesce(F.sum("_n").over(of_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    columns = {"_shift": earlier - F.col("_first") + 1}
    if of_header is not None:
        columns["_line"] = F.max(F.when(F.col("split") == 0, _without_return(F.col("_line")))).over(of_file)
    splits = splits.withColumns(columns)
    header = [] if of_header is None else [of_header(F.col("_line")).alias("header")]
    splits = splits.select("path", "split", "_shift", *header)
    line_no = (F.col("_at") + F.col("_shift")).alias("line_no")
    return placed.join(splits, ["path", "split"]).select("path", line_no, _without_return(F.col("line")).alias("line"), "arrived_at", *(["header"] if header else []))


def log_lines(rows: DataFrame) -> DataFrame:
    """Numbered lines of log files kept in one folder per host: ``host``, ``log_file``, ``line_no``, ``line``."""
    parts = F.split("path", "/")
    host, name = F.element_at(parts, -2), F.element_at(parts, -1)
    return numbered_lines(rows).select(host.alias("host"), F.concat_ws("/", host, name).alias("log_file"), "line_no", "line")
