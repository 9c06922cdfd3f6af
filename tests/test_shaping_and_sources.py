"""Table-shaping helpers, JSON sources, catalog tables and SQL functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.operators import tables
from logweave.sources import catalog, json as json_src
from tests.helpers import bag


def test_projections_and_views(spark):
    # Profiles made up for the test; one has no infos at all.
    docs = json_src.from_values(spark, ['{"infos":{"age":3,"gender":"f"}}', '{"other":1}'])
    parsed = json_src.parse_json_column(spark, docs, "value")
    assert bag(tables.project_nested(parsed, "doc.infos.age", "doc.infos.gender").collect()) == \
        bag([(3, "f"), (None, None)])
    renamed = tables.project_aliased(parsed, years="doc.infos.age")
    assert renamed.columns == ["years"]
    out = tables.sql_over_view(spark, "SELECT count(*) AS n FROM p WHERE doc.infos IS NULL", p=parsed)
    assert out.first().n == 1
    assert tables.rebalance(parsed, 3).rdd.getNumPartitions() == 3
    assert bag(tables.pair_with_weight(docs, "value").select("weight").collect()) == bag([(1,), (1,)])


def test_explode_structs_and_preview(spark):
    df = spark.createDataFrame([(1, [(1, "a"), (2, "b")]), (2, []), (3, None)],
                               "id int, xs array<struct<n:int,s:string>>")
    assert bag(tables.explode_structs(df, "xs", ["id"]).collect()) == bag([(1, 1, "a"), (1, 2, "b")])
    assert [r.id for r in tables.preview(df, 2, ["id"]).collect()] == [1, 2]


def test_scan_json_and_schema(spark, tmp_path):
    path = tmp_path / "people.json"
    # Documents made up for the test, one of them broken.
    path.write_text('{"name":"a","age":1}\n{"name":"b","age":"x"}\n{oops\n')
    df = json_src.scan_json(spark, str(path))
    assert set(df.columns) == {"name", "age", "_corrupt_record"}
    assert dict(df.dtypes)["age"] == "string"


def test_external_table_survives_drop(spark, tmp_path):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("dt", T.StringType())])
    name, location = "ext_days", str(tmp_path / "ext")
    catalog.drop_table_if_exists(spark, name)
    catalog.create_external_table(spark, name, schema, ["dt"], location)
    rows = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], schema)
    catalog.overwrite_partitions(rows, name)
    catalog.overwrite_partitions(rows.where("dt = '2024-01-01'"), name)
    assert bag(spark.table(name).collect()) == bag([(1, "2024-01-01"), (2, "2024-01-02")])
    catalog.drop_table_if_exists(spark, name)
    catalog.create_external_table(spark, name, schema, ["dt"], location)
    assert spark.table(name).count() == 2
    catalog.drop_table_if_exists(spark, name)


def test_save_as_new_table_refuses_existing(spark):
    df = spark.createDataFrame([(1,)], "x int")
    catalog.save_as_new_table(df, "once_only")
    with pytest.raises(Exception):
        catalog.save_as_new_table(df, "once_only")
    assert spark.table("once_only").count() == 1
    spark.sql("DROP TABLE once_only")


def test_log_payload_sql_function_matches_column_function(spark):
    from logweave.functions.applog import log_payload
    from logweave.operators.udfs import register_log_payload_function
    register_log_payload_function(spark)
    lines = ["", "|", "||", "a", "a|", "a||", "|b", "a|b", "a|b|", "a||b", "a|b|c", "a| |", "a|b\r", "a|\r|"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select("line", F.expr("log_payload(line)").alias("s"), log_payload(F.col("line")).alias("c"))
    for r in got.collect():
        fields = r.line.rstrip("|").split("|") if r.line.rstrip("|") else ([""] if r.line == "" else [])
        want = fields[1] if len(fields) >= 2 else None
        assert r.s == want and r.c == want, r.line


def test_registered_sql_function(spark):
    from logweave.operators.udfs import register_sql_function
    register_sql_function(spark, "day_of", "ms BIGINT", "STRING",
                          "date_format(timestamp_millis(ms), 'yyyy-MM-dd')")
    rows = spark.createDataFrame([(0,), (86_400_000,), (None,)], "ms long").selectExpr("day_of(ms)").collect()
    assert [r[0] for r in rows] == ["1970-01-01", "1970-01-02", None]


def test_read_log_files_names_files_by_relative_path(spark, tmp_path):
    from logweave.sources.text import read_log_files
    # Two collector files made up for the test; one line ends in CR.
    (tmp_path / "logs" / "collector-00").mkdir(parents=True)
    (tmp_path / "logs" / "collector-00" / "app-2026-06-01.log").write_bytes(b"1|{}\n2|{}\r\n")
    (tmp_path / "logs" / "collector-01").mkdir()
    (tmp_path / "logs" / "collector-01" / "app-2026-06-02.log").write_bytes(b"\n3\n")
    root = str(tmp_path / "logs")
    df = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(root)
    assert df.count() == 4
    got = bag(read_log_files(spark, root).collect())
    assert got == bag([("collector-00/app-2026-06-01.log", "1|{}"), ("collector-00/app-2026-06-01.log", "2|{}\r"),
                       ("collector-01/app-2026-06-02.log", ""), ("collector-01/app-2026-06-02.log", "3")])


def test_scan_text_keeps_carriage_returns_and_spreads(spark, tmp_path):
    from logweave.sources.text import scan_text
    (tmp_path / "t.txt").write_bytes(b"a b\r\n\nc\n")
    df = scan_text(spark, str(tmp_path / "t.txt"), min_partitions=4)
    assert df.rdd.getNumPartitions() >= 4
    assert bag(df.collect()) == bag([("a b\r",), ("",), ("c",)])
