"""Streaming jobs: fixed cases, plain-Python derivations and restarts."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import pytest
from tests.helpers import bag

T0 = dt.datetime(2024, 1, 1)


def _text_table(spark, rows):
    """A folder holding a text_lines table built from (arrival_s, sent_s, line)."""
    folder = tempfile.mkdtemp(prefix="lines-")
    data = [(T0 + dt.timedelta(seconds=a), None if s is None else T0 + dt.timedelta(seconds=s), "h", line)
            for a, s, line in rows]
    df = spark.createDataFrame(data, "arrival_ts timestamp, sent_ts timestamp, host string, line string")
    df.coalesce(1).write.parquet(os.path.join(folder, "text_lines.parquet"))
    return folder


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


LINES = "arrival_ts timestamp, sent_ts timestamp, host string, line string"


def _one_by_one(spark, folder, batches, schema):
    """A stream that brings each of ``batches`` as its own micro-batch."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b{i}")
        for name in os.listdir(f"{folder}/b{i}"):
            os.utime(f"{folder}/b{i}/{name}", (1_000_000 + i, 1_000_000 + i))
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d")
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_log_ingest_from_plain_file_tree_resumes(spark, tmp_path):
    from logweave.sources.text import read_log_files
    from logweave.streaming.ingest import ingest_app_logs, read_event_table
    # Collector files made up for the test, landing in two waves.
    root = tmp_path / "logs"
    good = '{"cm":{"mid":"m1","uid":"1"},"ap":"app","et":[{"en":"a","ett":"5","kv":{"id":1}}]}'

    def land(name, lines):
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines))

    def run():
        files = read_log_files(spark, str(root), streaming=True, max_files_per_trigger=1)
        ingest_app_logs(spark, files, str(tmp_path / "events"), str(tmp_path / "q"), str(tmp_path / "ck"))
        return bag(read_event_table(spark, str(tmp_path / "events")).select("log_file", "dt", "en").collect())

    land("c0/app-1.log", [f"1780272689932|{good}", "junk"])
    assert run() == bag([("c0/app-1.log", "2026-06-01", "a")])
    land("c1/app-2.log", [f"1780272689932|{good}", f"1780272689932|{good}"])
    assert run() == bag([("c0/app-1.log", "2026-06-01", "a")] + [("c1/app-2.log", "2026-06-01", "a")] * 2)
    quarantine = spark.read.parquet(str(tmp_path / "q")).select("log_file", "reason").collect()
    assert [tuple(r) for r in quarantine] == [("c0/app-1.log", "no_payload")]
