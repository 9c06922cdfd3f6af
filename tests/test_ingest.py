"""Ingesting log files in the order in which they land."""

from __future__ import annotations

import datetime as dt
import os

from logweave.session import fresh_dir
from logweave.sources.text import read_log_files
from logweave.streaming.ingest import ingest_app_logs, ingest_first_uploads, read_event_table, read_first_uploads


# Made-up log lines; "again" is uploaded by three files.
def _line(mid: str, *events: str) -> str:
    return f'1780000000000|{{"cm":{{"mid":"{mid}"}},"et":[{",".join(f"""{{"en":"{e}"}}""" for e in events)}]}}'


AGAIN, TWICE = _line("again", "a", "a"), _line("twice", "b")
FILES = {"late.log": (3, [AGAIN, _line("late", "c")]), "first.log": (1, [TWICE, TWICE, "junk", "5|{}"]),
         "a-second.log": (2, [AGAIN, TWICE]), "b-second.log": (2, [AGAIN, _line("b", "d")]), "never.log": (None, [_line("never", "e")])}


def _land(folder, names):
    for name in names:
        when, lines = FILES[name]
        path = folder / name
        path.write_text("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + 10 * (when or 9) + (name > "b"),) * 2)


def test_restart_and_repeated_batch(spark, tmp_path):
    day = lambda d: dt.datetime(2026, 6, d, tzinfo=dt.timezone.utc)
    landings = spark.createDataFrame([(n, day(d)) for n, (d, _) in FILES.items() if d] * 2, "log_file string, landed_at timestamp")
    folder, base = tmp_path / "logs", fresh_dir(spark, "test-first-uploads")
    folder.mkdir()

    def run(checkpoint="checkpoint"):
        lines = read_log_files(spark, str(folder), streaming=True, max_files_per_trigger=1)
        ingest_first_uploads(spark, lines, landings, f"{base}/events", f"{base}/{checkpoint}")
        rows = read_first_uploads(spark, f"{base}/events").collect()
        return sorted((r.log_file, r.landed_at.day, r.mid_id, r.en) for r in rows)

    _land(folder, ["first.log", "a-second.log"])
    want = [("a-second.log", 2, "again", "a"), ("a-second.log", 2, "again", "a"), ("first.log", 1, "twice", "b")]
    assert run() == want
    _land(folder, ["b-second.log", "late.log", "never.log"])
    want = sorted([*want, ("b-second.log", 2, "b", "d"), ("late.log", 3, "late", "c")])
    assert run() == want
    assert run() == want
    assert run("lost-checkpoint") == want  # every batch is written anew


def test_small_files_share_a_batch(spark, tmp_path):
    base = fresh_dir(spark, "test-small-files")
    for i in range(30):
        (tmp_path / f"{i}.log").write_text(_line(f"m{i}", "a", "b") + "\n")
    lines = read_log_files(spark, str(tmp_path), streaming=True, max_bytes_per_trigger=1 << 20)
    ingest_app_logs(spark, lines, f"{base}/events", f"{base}/rejected", f"{base}/checkpoint")
    assert read_event_table(spark, f"{base}/events").count() == 60
    assert spark.read.parquet(f"{base}/events").select("batch_id").distinct().count() == 1
