"""Text files read by splits, and reports kept as sums, against reading and building everything at once.

All log lines and survey answers here are made up for the tests.
"""

import random
import re

import pytest

from tierline.functions.bins import Bins
from tierline.operators import running, stats
from tierline.plans import layers, log_queries
from tierline.plans.merge import SilverMerge
from tierline.sources import tables, text_lines
from tierline.streaming import survey as live


@pytest.fixture()
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lines_are_numbered_over_all_splits(spark, tmp_path, tiny_splits):
    texts = {"a.log": "one\ntwo\r\n\n" + "long " * 100 + "\nlone\rreturn\x0b x\n\r\nlast", "b c+d.log": "\n" * 300 + "end\n", "empty.log": "", "é.log": "x\n" * 200}
    (tmp_path / "logs" / "host 1").mkdir(parents=True)
    for name, text in texts.items():
        (tmp_path / "logs" / "host 1" / name).write_bytes(text.encode())
    rows = text_lines.text_rows(spark, str(tmp_path / "logs"))
    assert rows.select("path", "split").distinct().count() > 10
    got = {(r["log_file"], r["line_no"]): r["line"] for r in text_lines.log_lines(rows).collect()}
    expected = {}
    for name, text in texts.items():
        for k, line in enumerate(re.sub(r"\n\Z", "", text).split("\n") if text else []):
            expected[f"host 1/{name}", k + 1] = line.removesuffix("\r")
    assert got == expected


def test_runs_from_text_logs_equal_runs_from_rows(spark, tmp_path, data_root, tiny_splits):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    small = str(data_root / "sf0.001")
    lines = tables.read_table(spark, small, "log_lines")
    for name, rows in lines.toPandas().sort_values("line_no").groupby("log_file"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(rows["line"]) + "\n")
    got = log_queries.text_log_runs(spark, str(tmp_path), tables.read_table(spark, small, "run_summaries"))
    expected = log_queries.log_batch_runs(spark, small)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())) != []


def sums_of(changed):
    return (
        running.pair_sums(changed, ["x", "y", "z"])
        .unionByName(running.group_sums(changed, "factor", ["f", "g"], ["x", "y", "one"]))
        .unionByName(running.group_sums(changed, "profile", ["f"], ["x", "z"]))
    )


def test_sums_follow_replaced_rows(spark):
    draw = random.Random(5)
    schema = "id long, f string, g double, x double, y double, z double, one double"

    def row(k):
        x = draw.choice([None, float("nan"), draw.gauss(0, 1) // 0.01 / 100])
        return (k, draw.choice(["a", "b", None]), draw.choice([1.0, 2.5]), x, None if draw.random() < 0.2 else 1e6 + (x or 1) * 2, 3.0, 1.0)

    old, new = [row(k) for k in range(300)], [row(k) for k in range(100)]
    frames = [spark.createDataFrame(rows, schema) for rows in (old, new, old[:100], old[100:] + new)]
    added = sums_of(running.changes(frames[0], frames[0].limit(0)))
    sums = running.merged(added.unionByName(sums_of(running.changes(frames[1], frames[2]))))
    now = layers.ingest.nan_to_null_all(frames[3])
    orders = {"f": Bins((0, 1, 2), ("b", "a"))}
    outcomes = [("x", "mean_x"), ("y", "mean_y")]
    assert running.factor_impact(sums, ["f", "g"], outcomes, orders).collect() == stats.factor_impact(now, ["f", "g"], outcomes, "one", label_orders=orders).collect()
    assert running.group_profiles(sums, ["a", "b", "c"], ["x", "z"]).collect() == stats.group_profiles(now, "f", ["a", "b", "c"], ["x", "z"]).collect()
    assert running.correlations(sums, ["x", "y", "z"], 0.05).collect() == stats.strongest(stats.pairwise_correlation(now, ["x", "y", "z"]), 0.05).collect()
    gone = running.merged(sums.unionByName(sums_of(running.changes(frames[3].limit(0), frames[3]))))
    assert gone.collect() == []


def test_merged_reports_equal_a_full_build_in_any_order(spark, scratch, data_root):
    bronze = layers.bronze(tables.read_table(spark, str(data_root / "sf0.001"), "survey_responses"))
    files = sorted(r[0] for r in bronze.select("file_name").distinct().collect())
    merger = SilverMerge(spark, scratch, reports=True)
    for part in (files[1::2], files[::2], files[:1]):
        merger.merge(bronze.filter(bronze["file_name"].isin(part)))
    for name, report in layers.gold(layers.silver(bronze)[0]).items():
        assert merger.gold()[name].collect() == report.collect(), name


def test_a_repeated_batch_changes_nothing(spark, tmp_path, data_root):
    lines = tables.read_table(spark, str(data_root / "sf0.001"), "survey_csv_lines").toPandas().sort_values("line_no")
    for name, rows in lines.groupby("file_name"):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(rows["line"]) + "\n")
    handler = live.LiveSurvey(spark, str(tmp_path / "store"))
    batch = text_lines.text_rows(spark, str(tmp_path / "in"))
    seen = []
    for _ in range(2):
        handler(batch, 0)
        seen.append((handler.bronze.table().count(), handler.silver.valid().count(), handler.silver.gold()["gold_lifestyle_impact"].collect()))
    assert seen[0] == seen[1] and seen[0][0] == sum(1 for line in lines["line"] if line.strip()) - lines["file_name"].nunique()
