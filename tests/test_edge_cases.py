"""Hand-made rows with the edge cases each operator has to get right."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from logweave.functions.text import glob_to_regex, split_fields, to_long_strict
from logweave.operators import applog, people
from logweave.operators.tokens import tokenize
from tests.helpers import bag


@pytest.mark.parametrize("text,tokens", [
    ("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]),
    ("", [""]), ("  ", []), ("a\tb ", ["a\tb"]), ("a b \r", ["a", "b", "\r"]),
])
def test_split_fields_follows_jvm_split(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "line string")
    assert df.select(split_fields(F.col("line"), " ")).first()[0] == tokens


def test_tokenize_positions(spark):
    df = spark.createDataFrame([("x  y",)], "line string")
    assert [tuple(r) for r in tokenize(df, "line", " ").collect()] == [(0, "x"), (1, ""), (2, "y")]


# Log lines made up for the test, covering each shape a collector can send.
LOG_LINES = [
    '1000|{"ap":"app","cm":{"mid":"m1","uid":"1"},"et":[{"en":"favorites","ett":"900",'
    '"kv":{"id":7,"course_id":3,"userid":1,"add_time":"890"}},{"en":"view","ett":"950","kv":{}}]}',
    '2000|{"ap":"app","cm":{"mid":"m2","uid":"2"},"et":[]}',
    '3000|{"ap":"app","cm":{"mid":"m3","uid":"3"}}',
    "4000", "5000|", "6000|  ",
    '7000|{"ap":"a|b","et":[]}',
    "8000|{bad",
    '9000|{"et":[]}|',
    '9500|{"cm":{"mid":"m9","uid":""},"et":[null,{"en":5,"ett":12,"kv":{"id":"42"}},{"kv":{"id":1.5}}]}',
]


@pytest.fixture()
def log_lines(spark):
    return spark.createDataFrame([("f.log", line) for line in LOG_LINES], "log_file string, line string")


def test_flag_and_extract(spark, log_lines):
    flags = {r.line: (r.prefix, r.payload, r.valid) for r in applog.flag_lines(log_lines).collect()}
    assert flags["4000"] == ("4000", None, False)
    assert flags["5000|"] == ("5000", None, False)
    assert flags["6000|  "] == ("6000", "  ", False)
    assert flags['7000|{"ap":"a|b","et":[]}'] == ("7000", '{"ap":"a', False)
    assert flags['9000|{"et":[]}|'] == ("9000", '{"et":[]}', True)
    assert flags["8000|{bad"][2] is True
    texts = {r.line: r.et_text for r in applog.event_array_text(log_lines).collect()}
    assert texts['2000|{"ap":"app","cm":{"mid":"m2","uid":"2"},"et":[]}'] == "[]"
    assert texts['9000|{"et":[]}|'] == "[]"
    assert texts['3000|{"ap":"app","cm":{"mid":"m3","uid":"3"}}'] is None
    assert texts["8000|{bad"] is None
    for line in ["4000", "5000|", "6000|  ", '7000|{"ap":"a|b","et":[]}']:
        assert texts[line] == ""


def test_flatten_events(spark, log_lines):
    got = bag(applog.flatten_events(log_lines).collect())
    assert got == bag([("m1", "1", "favorites", "900", 7), ("m1", "1", "view", "950", None),
                       ("m9", "", None, None, None), ("m9", "", "5", "12", 42),
                       ("m9", "", None, None, None)])


def test_quarantine_reasons(spark, log_lines):
    got = {r.line: r.reason for r in applog.quarantine_reasons(log_lines).collect()}
    assert got == {"4000": "no_payload", "5000|": "no_payload", "6000|  ": "blank_payload",
                   '7000|{"ap":"a|b","et":[]}': "extra_fields", "8000|{bad": "bad_json",
                   '3000|{"ap":"app","cm":{"mid":"m3","uid":"3"}}': "no_events"}


# Person documents made up for the test.
PEOPLE = ['{"id":1,"name":"zhangsan","age":18}', '{"id":2,"name":"lisi","age":19}',
          '{"id":3,"name":"zhangsanfeng","age":20}', '{"id":4,"name":"zhangsan","age":null}',
          '{"id":5,"name":null,"age":21}', '{"id":6,"name":"x","age":"22"}',
          '{"id":7,"name":"y","age":3000000000}', '{"id":8,"name":"z","age":1.5}', "{oops", ""]


@pytest.fixture()
def person_docs(spark):
    return spark.createDataFrame([(d,) for d in PEOPLE], "value string")


def test_people_fold_and_counts(spark, person_docs):
    typed = people.typed_people(person_docs)
    rows = {r.id: (r.name, r.age) for r in typed.collect()}
    assert rows[4] == ("zhangsan", 0) and rows[6] == ("x", 22)
    assert rows[7] == ("y", None) and rows[8] == ("z", None) and len(rows) == 8
    assert tuple(people.count_equal(typed).first()) == ("zhangsan", 2)
    from logweave.operators.aggregates import count_names_containing
    assert count_names_containing(spark, typed).first()[0] == "zhangsan3"
    assert count_names_containing(spark, typed.where("false")).first()[0] == "zhangsan0"
    first_three = typed.where("id <= 3")
    assert tuple(people.conditional_fold(first_three).first()) == ("zhangsanlisi", 37)
    assert people.conditional_fold(typed.where("false")).count() == 0


def test_fold_continues_through_empty_names(spark):
    rows = spark.createDataFrame([(1, "zhangsan", 1), (2, None, 2), (3, "", 3), (4, "b", 4), (5, "c", 5)],
                                 "id long, name string, age int")
    assert tuple(people.conditional_fold(rows).first()) == ("zhangsanb", 10)
    repeated = spark.createDataFrame([(1, "zhangsan", 1), (1, "zhangsan", 1), (2, "b", 4)],
                                     "id long, name string, age int")
    assert tuple(people.conditional_fold(repeated).first()) == ("zhangsanzhangsan", 2)


def test_score_lag_example(spark):
    from logweave.operators.windows import lag_by_key
    # Scores made up for the test: (a, 18) with two elements, (a, 20) with one, (b, 19) with none.
    docs = spark.createDataFrame([('{"name":"a","age":18,"scores":[{"dili":1},{"dili":"2"}]}',),
                                  ('{"name":"a","age":20,"scores":[null]}',),
                                  ('{"name":"b","age":19,"scores":[]}',)], "value string")
    rows = people.explode_scores(docs)
    assert bag(rows.select("dili").collect()) == bag([(1,), (2,), (None,)])
    lagged = lag_by_key(rows.select("name", "age"), ["name"], "age", "prev_age", default=0)
    assert bag(lagged.collect()) == bag([("a", 18, 0), ("a", 18, 18), ("a", 20, 18)])


def test_lag_keeps_null_keys_and_null_values(spark):
    from logweave.operators.windows import lag_by_key
    rows = spark.createDataFrame([(None, 5), (None, None), ("k", 1), ("k", 3), ("k", 3)],
                                 "name string, age long")
    got = lag_by_key(rows, ["name"], "age", "prev", default=0, slice_bits=1)
    assert bag(got.collect()) == bag([(None, None, 0), (None, 5, None), ("k", 1, 0), ("k", 3, 1), ("k", 3, 3)])


def test_lag_on_a_hot_key_spread_over_runs(spark):
    from logweave.operators.windows import lag_by_key
    rows = spark.range(0, 5000).select(F.lit("hot").alias("k"), (F.col("id") * 7 % 5000).alias("t"))
    got = lag_by_key(rows, ["k"], "t", "prev", default=0, slice_bits=8)
    assert got.where(F.col("t") != F.when(F.col("t") == 0, F.lit(0)).otherwise(F.col("prev") + 1)).count() == 0


def test_lag_writes_out_many_equal_rows(spark):
    from logweave.operators.windows import COPIES, lag_by_key
    n = 2 * COPIES + 3
    rows = spark.range(n).select(F.lit("hot").alias("k"), F.lit(18).alias("age")).union(
        spark.createDataFrame([("hot", 20), ("hot", None), ("hot", None)], "k string, age int"))
    got = lag_by_key(rows, ["k"], "age", "prev").groupBy("age", "prev").count()
    assert bag(got.collect()) == bag([(None, 0, 1), (None, None, 1), (18, None, 1), (18, 18, n - 1), (20, 18, 1)])


def test_lag_evaluates_its_input_once_and_writes_no_checkpoint(spark):
    from logweave.operators.windows import lag_by_key
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("t")).mapInArrow(count, "k long, t long")
    assert lag_by_key(rows, ["k"], "t", "prev", slice_bits=4).count() == 1000
    assert seen.value == 1000


@pytest.mark.parametrize("slice_bits", [1, 22])
def test_registrations_find_the_last_view(spark, slice_bits, monkeypatch):
    from logweave.operators import clicks, windows
    monkeypatch.setattr(clicks, "running_max_by_key",
                        lambda *args: windows.running_max_by_key(*args, slice_bits=slice_bits))
    # Clicks made up for the test.
    rows = [(0, 0, 1, 10, "a", "View"), (0, 1, 1, 10, "b", "View"), (1, 0, 1, 10, "", "View"),
            (0, 2, 1, 10, "x", "Register"), (0, 3, 1, 900, "y", "Register"), (0, 4, 1, 901, "z", "View"),
            (0, 5, 2, 5, "x", "Register"), (0, 6, 2, 6, "q", "View"), (0, 7, 3, 5, "w", "view"),
            (0, 8, 3, 7, None, "Register"), (0, 9, 4, -50, "m", "View"), (0, 10, 4, 50, "n", "Register")]
    df = spark.createDataFrame(rows, "partition int, offset long, user_id long, epoch_ms long, channel string, action string")
    assert bag(clicks.attribute_registrations(df).collect()) == bag([
        (0, 2, 1, 10, "x", "", 10), (0, 3, 1, 900, "y", "", 10), (0, 5, 2, 5, "x", None, None),
        (0, 8, 3, 7, None, None, None), (0, 10, 4, 50, "n", "m", -50)])


@pytest.mark.parametrize("pattern,key,hit", [
    ("user:*", "user:12 ", True), ("user:*", "USER:12", False), ("u?er:1", "user:1", True),
    ("[a-c]x", "bx", True), ("[^a]x", "ax", False), ("a\\*", "a*", True), ("a\\*", "ab", False),
    ("*", "", True), ("cfg:[0-9]", "cfg:5\n", False),
])
def test_glob(spark, pattern, key, hit):
    df = spark.createDataFrame([(key,)], "key string")
    assert (df.where(F.col("key").rlike(glob_to_regex(pattern))).count() == 1) == hit


def test_sessions_on_a_hot_key_spread_over_runs(spark):
    from logweave.operators.sessions import sessionize
    times = sorted({(i * 7919) % 200_000 for i in range(4000)})
    rows = [("hot", t * 1000) for t in times] + [("cold", 5), ("cold", 5), ("cold", 2_000_000)]
    df = spark.createDataFrame(rows, "k string, t long")
    want = []
    for key in ("hot", "cold"):
        ts = sorted(t for k, t in rows if k == key)
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if t - prev > 1_800_000:
                want.append((key, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((key, start, prev, n))
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = sessionize(df, "k", "t", 1_800_000)
        assert bag(got.collect()) == bag(want)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_days_of_far_off_times(spark):
    from logweave.functions.applog import epoch_ms_day
    from logweave.functions.times import MAX_EPOCH_MS, MIN_EPOCH_MS, epoch_ms_to_timestamp
    texts = ["253402300800000", "1780272689932", "-1", "x", str(MAX_EPOCH_MS), str(MAX_EPOCH_MS + 1), str(MIN_EPOCH_MS)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    hour = F.date_trunc("hour", epoch_ms_to_timestamp(F.col("t").try_cast("bigint")))
    got = [tuple(r) for r in df.select(epoch_ms_day("t"), hour.isNull()).collect()]
    assert got == [("+10000-01-01", False), ("2026-06-01", False), ("1969-12-31", False), (None, True),
                   ("+294247-01-09", False), (None, True), ("-290308-12-22", False)]


# Deliberately malformed documents, made up for the test.
NOT_ONE_OBJECT = ['{"cm":{"mid":"a"},"et":[{"en":"d"}]} junk', '{"et":[{"en":"d"}]}{"a":2}', '{"et":[{"en":"d"}]}}',
                  "{'et':[{'en':'d'}]}", '{"et":[]},{"et":[{"en":"d"}]}', '[{"et":[{"en":"d"}]}]', "5"]


def test_payloads_that_are_not_one_object_are_quarantined(spark):
    lines = spark.createDataFrame([("f", f"1000|{p}") for p in NOT_ONE_OBJECT], "log_file string, line string")
    assert applog.flatten_events(lines).count() == 0
    assert [r.reason for r in applog.quarantine_reasons(lines).collect()] == ["bad_json"] * len(NOT_ONE_OBJECT)
    values = spark.createDataFrame([(p,) for p in NOT_ONE_OBJECT], "value string")
    assert people.typed_people(values).count() == 0


def test_one_odd_event_keeps_the_others(spark):
    line = '1000|{"cm":{"mid":"a"},"et":[5,{"en":"d"},"x",{"en":"e","kv":7}]}'
    lines = spark.createDataFrame([("f", line), ("f", '1|{"et":"[x"}')], "log_file string, line string")
    assert [(r.mid_id, r.en) for r in applog.flatten_events(lines).collect()] == [
        ("a", None), ("a", "d"), ("a", None), ("a", "e")]
    assert [r.reason for r in applog.quarantine_reasons(lines).collect()] == ["no_events"]
    assert applog.event_array_element(lines, 2).first().element == '"x"'


def test_integers_end_with_their_last_digit(spark):
    df = spark.createDataFrame([("5",), ("5\n",), ("5\r",), (" 5",)], "t string")
    assert [r[0] for r in df.select(to_long_strict("t")).collect()] == [5, None, None, None]


def test_repeated_members_keep_the_event(spark):
    lines = spark.createDataFrame([("f", '1000|{"cm":{"mid":"a"},"et":[{"en":"x","en":"y"}]}')], "log_file string, line string")
    assert [(r.mid_id, r.en) for r in applog.flatten_events(lines).collect()] == [("a", "y")]


# Made-up documents: repeated members, text after the object, an element with a repeated member.
REPEATED = [('{"id":1,"infos":{"age":1,"age":2,"gender":"m"}}',), ('{"id":2} junk',), ('{"id":3}{"id":4}',), ('{"id":5},{"id":6}',)]
SCORES = [('{"name":"a","age":3,"scores":[{"dili":1,"dili":2,"yuwen":4}]}',)]


def test_json_results_do_not_depend_on_earlier_queries(spark):
    from logweave.operators import applog, people
    from logweave.sources.json_schema import discover_leaves
    docs, scores = spark.createDataFrame(REPEATED, "value string"), spark.createDataFrame(SCORES, "value string")
    lines = spark.createDataFrame([('1|{"cm":{"mid":"m"},"et":[{"en":"a","kv":{"id":1,"id":2}}]}',)], "line string")

    def results(*jobs):
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")  # as in a new session
        built = [job() for job in jobs]
        return [[tuple(r) for r in b.collect()] for b in built]

    profiles, exploded = lambda: people.profiles(docs), lambda: people.explode_scores(scores)
    events = lambda: applog.flatten_events(lines)
    want = [[(1, 2, "m")], [("a", 3, 0, 2, None, None, 4)], [("m", None, "a", None, 2)]]
    assert results(profiles, exploded, events) == want
    assert results(events, exploded, profiles) == want[::-1]
    report = discover_leaves(docs, "value")
    assert ("_corrupt_record", "string") in report and ("infos.age", "bigint") in report
    assert results(profiles) == want[:1]
    assert ("_corrupt_record", "string") not in discover_leaves(docs.limit(1), "value")
