"""Bronze ingestion: keep rows as delivered and stamp lineage."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def new_batch() -> tuple[str, dt.datetime]:
    """A fresh batch id and ingestion time, made once on the driver for a whole run."""
    return str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, leaving other columns untouched."""
    cols = [
        F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def stamp(
    df: DataFrame,
    source: str | None = None,
    batch_id: str | None = None,
    ingested_at: dt.datetime | None = None,
    source_column: str | None = None,
) -> DataFrame:
    """Add ``_ingested_at``, ``_source_file`` and ``_batch_id``.

    The batch id and time are literals, identical on every row of the call (``uuid()``
    and ``current_timestamp()`` would differ per row or per action). ``_source_file`` is
    the literal ``source`` or, with ``source_column``, that column's value.
    """
    if batch_id is None or ingested_at is None:
        made_id, made_at = new_batch()
        batch_id = batch_id or made_id
        ingested_at = ingested_at or made_at
    if source_column is not None:
        src = F.col(source_column).cast("string")
    else:
        src = F.lit(source).cast("string")
    return df.withColumns(
        {
            "_ingested_at": F.lit(ingested_at).cast("timestamp"),
            "_source_file": src,
            "_batch_id": F.lit(batch_id),
        }
    )


def bronze(
    df: DataFrame,
    source: str | None = None,
    batch_id: str | None = None,
    ingested_at: dt.datetime | None = None,
    source_column: str | None = None,
) -> DataFrame:
    """Bronze layer: NaN becomes NULL, nothing is cleaned or dropped, lineage is added."""
    return stamp(nan_to_null_all(df), source, batch_id, ingested_at, source_column)
