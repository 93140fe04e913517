"""Stored state that grows by changes: what a batch writes, and that it equals a full build."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tests.test_survey_rules import rows
from tierline.plans import layers
from tierline.plans.merge import SilverMerge
from tierline.presets.survey import SURVEY_COLUMNS
from tierline.sources import tables
from tierline.streaming.state import VersionedState


def _bytes(folder: Path) -> int:
    return sum(f.stat().st_size for f in folder.rglob("*.parquet"))


def _rows(df, *unstable):
    return sorted(map(str, df.drop(*unstable).collect()))


def test_changes_keep_the_newest_row_of_each_key(spark, tmp_path: Path):
    state, expected = VersionedState(spark, str(tmp_path)), {}
    assert state.current("t", None, ["k"]) is None
    for batch in range(9):
        changed = {k: batch for k in (range(2000) if batch == 0 else (batch, batch + 1, None))}
        expected |= changed
        for _ in range(2 if batch in (3, 5) else 1):  # some batches run again before their commit
            state.change("t", batch, spark.createDataFrame(list(changed.items()), "k long, v long"), ["k"])
        state.commit(batch)
        assert {r["k"]: r["v"] for r in state.current("t", batch, ["k"]).collect()} == expected
    assert state.current("t", 4, ["k"]).filter("k is null").first()["v"] == 4
    sizes = [_bytes(tmp_path / "t" / f"n={n:012d}") for n in range(1, 10)]
    assert max(sizes[2], sizes[4], sizes[5], sizes[6], sizes[8]) < sizes[0] / 2


def test_a_merge_replaces_only_the_parts_it_touches(spark, data_root, tmp_path: Path):
    bronze = layers.bronze(tables.read_table(spark, str(data_root / "odd"), "survey_responses"))
    few = bronze.filter(F.col("person_id").isNotNull()).orderBy("person_id", "file_name", "line_no").limit(2)
    few = few.withColumns({"file_name": F.lit("late.csv"), "_source_file": F.lit("late.csv"), "received_at": F.lit("2031-01-01").cast("timestamp")})
    merge = SilverMerge(spark, str(tmp_path), parts=16)
    first = merge.merge(bronze)
    second = merge.merge(few)
    homes = merge.valid_table.homes(second)
    assert second == first + 1 and sum(home == second for home in homes.values()) <= 2 < len(homes)
    before = _bytes(tmp_path)
    assert merge.merge(few) == merge.merge(bronze) == second and _bytes(tmp_path) == before
    valid, quarantine = layers.silver(bronze.unionByName(few))
    assert _rows(merge.valid(), "_batch_id", "_ingested_at") == _rows(valid, "_batch_id", "_ingested_at")
    assert _rows(merge.quarantine(), "_batch_id", "_ingested_at") == _rows(quarantine, "_batch_id", "_ingested_at")


def test_a_merge_does_not_write_stored_rows_again(spark, tmp_path: Path):
    measured = {name: F.rand(k) * 50 for k, name in enumerate(n for n, kind in SURVEY_COLUMNS if kind == "double")}
    people = spark.range(5000).selectExpr("id as person_id", "id as line_no")
    stored = rows(spark, {}).drop("person_id", "line_no").crossJoin(people).withColumns(measured)
    late = rows(spark, *[{"person_id": k, "file_name": "late.csv", "received_at": dt.datetime(2031, 1, 1)} for k in (1, 2, 5001)])
    merge = SilverMerge(spark, str(tmp_path), parts=1)
    merge.merge(layers.bronze(stored))
    first = _bytes(tmp_path)
    merge.merge(layers.bronze(late))
    assert _bytes(tmp_path) - first < first / 2
    assert merge.valid().count() + merge.quarantine().count() == 5001
    assert sorted(r["person_id"] for r in merge.valid().filter("file_name = 'late.csv'").collect()) == [1, 2, 5001]


def test_merging_nothing_gives_empty_tables(spark, tmp_path: Path):
    merge = SilverMerge(spark, str(tmp_path), reports=True)
    merge.merge(layers.bronze(spark.createDataFrame([], merge.spec.schema)))
    assert merge.valid().count() == merge.quarantine().count() == 0
    assert merge.gold()["gold_lifestyle_impact"].count() == 0
