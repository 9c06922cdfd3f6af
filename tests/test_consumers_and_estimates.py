"""Topic consumers, distinct and quantile estimates, and schema reports."""

from __future__ import annotations

import collections
import json
import math

import pytest

from logweave.plans import applog, people
from tests import brute
from tests.helpers import assert_same, bag, duck


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


LOG = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
POSITIONS = ("group_id string, topic string, partition int, next_offset bigint, "
             "batch_id bigint, saved_at timestamp")


def _log(spark):
    rows = [("t", 0, o, None, b"x y", None) for o in range(0, 120)] + [("t", 1, 0, None, b"z", None)]
    return spark.createDataFrame(rows + rows[60:70], LOG), spark.createDataFrame([("g", "t", 0, 50, 3, None)], POSITIONS)


def _saved(spark, path):
    from logweave.streaming.consumer import ledger_rows
    return sorted((r.partition, r.next_offset, r.batch_id) for r in ledger_rows(spark, path).collect())


@pytest.mark.parametrize("batches", [1, 4096])
def test_ledger_consumer_saves_capped_batches(spark, tmp_path, batches):
    from logweave.streaming.consumer import word_count_from_ledger
    log, saved = _log(spark)
    out, ledger = str(tmp_path / "out"), str(tmp_path / "ledger")
    counts = word_count_from_ledger(spark, log, saved, "g", "t", " ", 50, out, ledger, batches)
    assert bag(counts.collect()) == bag([("x", 70), ("y", 70), ("z", 1)])
    assert _saved(spark, ledger) == [(0, 100, 4), (0, 120, 5), (1, 1, 4)]
    assert bag(spark.read.parquet(out).select("batch_id", "word", "n").collect()) == bag(
        [(4, "x", 50), (4, "y", 50), (4, "z", 1), (5, "x", 20), (5, "y", 20)])


def test_ledger_consumer_resumes_after_a_stop(spark, tmp_path):
    from logweave.operators.records import end_offsets
    from logweave.streaming.consumer import read_from_ledger, word_count_from_ledger
    log, saved = _log(spark)
    out, ledger = str(tmp_path / "out"), str(tmp_path / "ledger")
    assert read_from_ledger(spark, log, end_offsets(log), saved, "g", "t", " ", 50, out, ledger, 1)
    assert _saved(spark, ledger) == [(0, 100, 4), (1, 1, 4)]
    # The next batch stopped after its output, while its positions were being written.
    spark.createDataFrame([("stale", 7)], "word string, n long").write.parquet(f"{out}/first_batch=5")
    (tmp_path / "ledger/first_batch=5").mkdir()
    counts = word_count_from_ledger(spark, log, saved, "g", "t", " ", 50, out, ledger, 1)
    assert bag(counts.collect()) == bag([("x", 70), ("y", 70), ("z", 1)])
    assert _saved(spark, ledger) == [(0, 100, 4), (0, 120, 5), (1, 1, 4)]


def test_commits_count_offsets_that_arrive_out_of_order(spark, tmp_path):
    from logweave.streaming.consumer import committed_ranges, word_count_with_commits
    # Offsets 10-19 come first, then 0-9 with some of 10-19 again.
    for i, offsets in enumerate([range(10, 20), [*range(0, 10), 12, 13]]):
        spark.createDataFrame([("t", 0, o, None, b"w", None) for o in offsets], LOG).coalesce(1) \
            .write.parquet(str(tmp_path / f"in/b{i}"))
    stream = (spark.readStream.schema(LOG).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(tmp_path / "in")))
    commits = str(tmp_path / "commits")
    counts = word_count_with_commits(spark, stream, "t", " ", str(tmp_path / "out"), commits, str(tmp_path / "ck"))
    assert bag(counts.collect()) == bag([("w", 20)])
    ranges = sorted((r.from_offset, r.until_offset) for r in committed_ranges(spark, commits).collect())
    assert ranges == [(0, 10), (10, 20)]


def test_daily_devices_estimate(spark, tables):
    from logweave.plans import applog_sql
    exact = {r[0]: (r[1], r[2]) for r in duck(tables, applog_sql.DAILY_ACTIVE_DEVICES)}
    got = {r.dt: (r.devices_est, r.lines) for r in applog.daily_active_devices_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, (devices, lines) in exact.items():
        assert got[day][1] == lines and abs(got[day][0] - devices) <= 0.05 * devices


def test_delay_quantiles_within_rank_bound(spark, tables):
    from logweave.plans import applog_sql
    sql = applog_sql.DEDUP_APP_EVENTS
    delays = collections.defaultdict(list)
    for server, _, _, en, ett, _ in duck(tables, sql).elements():
        s, e = brute.to_long(server), brute.to_long(ett)
        if s is None or e is None or not -62135596800000 <= s <= 253402300799999:
            continue
        day = brute.stamp(s * 1000).strftime("%Y-%m-%d")
        delays[(day, en)].append(s - e)
    got = {(r.dt, r.en): r for r in applog.event_delay_quantiles(spark, tables).collect()}
    assert set(got) == set(delays)
    for key, values in delays.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.events == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def _json_kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    return "string"


def _merge(shape, value):
    """Merge a JSON value into a schema shape, following the inference rules."""
    if value is None:
        return shape
    if isinstance(value, dict):
        fields = dict(shape[1]) if shape and shape[0] == "obj" else {}
        if shape and shape[0] != "obj":
            return ("leaf", "string")
        for k, v in value.items():
            fields[k] = _merge(fields.get(k), v)
        return ("obj", fields)
    if isinstance(value, list):
        if shape and shape[0] != "arr":
            return ("leaf", "string")
        elem = shape[1] if shape else None
        for v in value:
            elem = _merge(elem, v)
        return ("arr", elem)
    kind = _json_kind(value)
    if shape is None:
        return ("leaf", kind)
    if shape[0] != "leaf":
        return ("leaf", "string")
    if shape[1] == kind:
        return shape
    if {shape[1], kind} == {"bigint", "double"}:
        return ("leaf", "double")
    return ("leaf", "string")


def _leaves(shape, path=""):
    if shape is None:
        return [(path, "string")]
    if shape[0] == "obj":
        return [x for k, v in shape[1].items() for x in _leaves(v, f"{path}.{k}" if path else k)]
    if shape[0] == "arr":
        if shape[1] is None:
            return [(path, "string")]
        return _leaves(shape[1], path + "[]")
    return [(path, shape[1])]


def _report(docs):
    shape, corrupt = ("obj", {}), False
    for d in docs:
        if d is None or not d.strip():
            continue
        try:
            v = json.loads(d)
        except ValueError:
            corrupt = True
            continue
        if not isinstance(v, dict):
            corrupt = True
            continue
        shape = _merge(shape, v)
    out = _leaves(shape)
    return out + [("_corrupt_record", "string")] if corrupt else out


def test_json_lines_schema_report(spark, tables):
    want = []
    for dataset, table in people.JSON_DATASETS.items():
        want += [(dataset, p, t) for p, t in _report(r["value"] for r in brute.rows(tables, table))]
    assert_same(bag(people.json_lines_schema_report(spark, tables).collect()), bag(want))


def test_app_log_schema_report(spark, tables):
    payloads = [brute.jvm_split(r["line"], "|") for r in brute.rows(tables, "app_log_lines")]
    want = _report(f[1] for f in payloads if len(f) >= 2)
    assert_same(bag(applog.app_log_schema_report(spark, tables).collect()), bag(want))


def test_event_array_element_as_json(spark, tables):
    got = applog.event_array_element(spark, tables).collect()
    for r in got:
        fields = brute.jvm_split(r.line, "|")
        try:
            doc = json.loads(fields[1]) if len(fields) >= 2 else None
        except ValueError:
            doc = None
        et = doc.get("et") if isinstance(doc, dict) else None
        if not isinstance(et, list):
            assert r.element is None and r.n_events is None
            continue
        assert r.n_events == len(et)
        if len(et) > 1 and et[1] is not None:
            assert json.loads(r.element) == et[1]
        elif len(et) <= 1:
            assert r.element is None


def test_extract_event_array_as_json(spark, tables):
    for r in applog.extract_event_array(spark, tables).collect():
        fields = brute.jvm_split(r.line, "|")
        valid = len(fields) == 2 and fields[1].strip() != ""
        if not valid:
            assert r.et_text == "" and r.ap is None
            continue
        try:
            doc = json.loads(fields[1])
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or doc.get("et") is None:
            assert r.et_text is None
        else:
            assert json.loads(r.et_text) == doc["et"]


def test_plan_shapes(spark, small):
    from logweave.plans import records
    flat = applog.flatten_app_events_table(spark, small)
    plan = flat._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1 and "Exchange" not in plan
    reduce = records.token_self_join_reduce(spark, small)
    plan = reduce._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    scan = applog.daily_active_devices(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in scan


def test_schema_report_rules(spark):
    from logweave.sources.json_schema import discover_leaves
    # Documents made up for the test: mixed kinds, nulls, empty arrays, a bad line.
    docs = ['{"a":1,"b":"x","c":null,"d":[],"e":[1,2.5],"f":{"g":true},"h w":1,"i":99999999999999999999}',
            '{"a":2.5,"b":3,"c":null,"d":[],"f":{"g":false,"k":[{"z":1}]},"j":"s","dup":1,"dup":"t"}',
            "[1]", "bad", "", "   "]
    df = spark.createDataFrame([(d,) for d in docs], "v string")
    assert sorted(discover_leaves(df, "v")) == sorted([
        ("a", "double"), ("b", "string"), ("c", "string"), ("d", "string"), ("e[]", "double"),
        ("f.g", "boolean"), ("f.k[].z", "bigint"), ("h w", "bigint"), ("i", "bigint"), ("j", "string"),
        ("dup", "string"), ("_corrupt_record", "string")])
