"""Live log state fed from closed text log files equals the batch queries over the same lines."""

from pathlib import Path

from tierline.operators import logs
from tierline.streaming import logs as live

# Made-up log files of one host for the test: the run id carries across the file boundary.
FILES = {
    "jobs-000001.log": [
        "2026-01-05 10:00:00 | INFO    | job | run | Pipeline started [run_id=0a1b2c3d]",
        "2026-01-05 10:00:01 | INFO    | 0a1b2c3d | silver  | job | run | step",
        "Traceback (most recent call last):",
    ],
    "jobs-000002.log": [
        "2026-01-05 10:00:02 | ERROR   | job | run | Pipeline failed after 1.0s",
        "2026-01-05 10:00:03 | INFO    | job | run | [Gold] late",
    ],
}


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_text_stream_matches_batch(spark, tmp_path: Path):
    landing = tmp_path / "landing"
    (landing / "hostA").mkdir(parents=True)
    handler = live.LiveLogState(spark, str(tmp_path / "state"), block_size=2)
    for name, lines in FILES.items():
        (landing / "hostA" / name).write_text("\n".join(lines) + "\n")
        q = live.start_log_stream(live.log_text_stream(spark, str(landing)), handler, str(tmp_path / "ckpt"))
        q.awaitTermination()
    rows = [("hostA", f"hostA/{name}", i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    batch = spark.createDataFrame(rows, "host string, log_file string, line_no bigint, line string")
    grouped = logs.with_status(logs.attribute(logs.parse(batch)))
    assert _sorted(handler.records()) == _sorted(logs.parse(batch))
    assert _sorted(handler.runs()) == _sorted(logs.rollup(grouped))
    assert _sorted(handler.segments()) == _sorted(logs.segment_counts(logs.layer_segments(grouped)))
    runs = handler.runs().collect()
    assert [(r["run_id"], r["line_count"], r["status"]) for r in runs] == [("0a1b2c3d", 4, "failed")]
