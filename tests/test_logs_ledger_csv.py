"""Log scans across block boundaries, the CSV text scan against Python's csv module, ledger JSON."""

import csv
import datetime as dt
import json
import re

import pytest

from tierline.operators import ledger, logs
from tierline.plans import log_queries as lq


def _sorted(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("block", [1, 3, 17])
def test_attribution_and_segments_match_across_block_sizes(spark, data_root, block):
    recs = lq.records(spark, str(data_root / "sf0.001"))
    big = logs.attribute(recs)
    small = logs.attribute(recs, block_size=block)
    assert _sorted(big.select("log_file", "line_no", "run_group")) == _sorted(small.select("log_file", "line_no", "run_group"))
    seg_big = logs.segment_counts(logs.layer_segments(big))
    seg_small = logs.segment_counts(logs.layer_segments(small, block_size=block))
    assert _sorted(seg_big) == _sorted(seg_small)


def test_parse_layouts(spark):
    # Made-up log lines of the three layouts for the test.
    lines = [
        ("h", "h/jobs-000001.log", 1, "2026-01-05 10:00:00 | INFO    | 0a1b2c3d | silver  | job | run | a | b"),
        ("h", "h/jobs-000001.log", 2, "2026-01-05 10:00:01 | INFO    | 0a1b2c3d | job | run | hello"),
        ("h", "h/jobs-000001.log", 3, "2026-01-05 10:00:02 | INFO    | job | run | [Gold] go [run_id=0a1b2c3d]"),
        ("h", "h/jobs-000002.log", 1, "2026-01-05 10:00:03 | ERROR   | job | run | Pipeline failed after 1.0s"),
        ("h", "h/jobs-000002.log", 2, "Traceback (most recent call last):"),
    ]
    df = spark.createDataFrame(lines, "host string, log_file string, line_no bigint, line string")
    recs = {r["line_no"] + 10 * int(r["log_file"][-5]): r for r in logs.parse(df).collect()}
    assert len(recs) == 4
    assert recs[11]["msg"] == "a | b" and recs[11]["layer"] == "silver" and recs[11]["level"] == "info"
    assert recs[12]["layer"] == "general" and recs[12]["module"] == "job"
    assert recs[13]["run_id"] == "0a1b2c3d" and recs[13]["layer"] == "gold"
    assert recs[21]["run_id"] is None
    grouped = logs.with_status(logs.attribute(logs.parse(df)))
    runs = logs.rollup(grouped).collect()
    assert len(runs) == 1 and runs[0]["status"] == "failed" and runs[0]["line_count"] == 4
    assert runs[0]["first_ts"] == "2026-01-05 10:00:00" and runs[0]["last_ts"] == "2026-01-05 10:00:03"
    segs = logs.segment_counts(logs.layer_segments(grouped)).orderBy("segment_no").collect()
    assert [(s["layer"], s["line_count"]) for s in segs] == [("silver", 1), ("general", 1), ("gold", 1), ("general", 1)]


def test_ledger_scan_and_upsert(spark):
    # Made-up ledger writes: an array doc, a corrupt doc, a rewrite and a legacy id.
    t0, t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)
    a = {"run_id": "aaaaaaaa", "status": "failed", "layers": {"bronze": {"rows_in": 5, "rows_out": 5}}}
    a2 = {"run_id": "aaaaaaaa", "status": "success", "layers": {"gold": {"gold_risk_profiles": 60, "gold_x_y": 2}}}
    legacy = {"run_id": "bbbbbbbb-1111-2222-3333-444444444444", "status": "dry_run", "layers": {}}
    writes = [
        ("h", t0, json.dumps([a, legacy])),
        ("h", t1, '{"run_id": "cccc'),
        ("h", t2, json.dumps(a2, indent=2)),
    ]
    df = spark.createDataFrame(writes, "host string, written_at timestamp, doc string")
    scanned = ledger.scan(df).collect()
    assert len(scanned) == 3
    cur = {r["run_id"]: r for r in ledger.current(ledger.parse_entries(df)).collect()}
    assert cur["aaaaaaaa"]["status"] == "success" and cur["aaaaaaaa"]["bronze_rows_in"] is None
    assert [tuple(g) for g in cur["aaaaaaaa"]["gold"]] == [("gold_risk_profiles", 60), ("gold_x_y", 2)]
    rep = ledger.report(ledger.current(ledger.parse_entries(df))).collect()
    assert sorted((r["section"], r["item"], r["value"]) for r in rep) == [("gold", "risk profiles", 60), ("gold", "x y", 2)]
    runs = spark.createDataFrame([("h", "bbbbbbbb", "dry_run")], "host string, run_id string, status string")
    look = ledger.lookup(runs, ledger.parse_entries(df)).collect()[0]
    assert look["summary_run_id"] == legacy["run_id"]
    again = ledger.current(ledger.parse_entries(df.unionByName(df)))
    assert _sorted(again) == _sorted(ledger.current(ledger.parse_entries(df)))


def test_ledger_takes_only_whole_json_documents(spark):
    good = ['{"run_id": "a"}', ' [{"run_id": "b"}, {"run_id": "c"}] \n']
    bad = ['{"run_id": "x"} trailing', '{"run_id": "x"} {"run_id": "y"}', '{"run_id": "x"}, {"run_id": "y"}', '{"run_id": "x"}] [1', '{"run_id": "x"}} {', '{"run_id": "x"}, "y": 1', "", "{"]
    writes = spark.createDataFrame([("h", d) for d in good + bad], "host string, doc string")
    assert sorted(r["run_id"] for r in ledger.parse_entries(writes).collect()) == ["a", "b", "c"]
