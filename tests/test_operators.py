"""Operators checked against brute force on small made-up rows, odd rows included."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.scalar import minutes_between, recover_double, recover_int, whole_int
from tripflow.operators.quantiles import exact_quantiles
from tripflow.operators.rescue import conform_to_target, drift_issues

TARGET = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
    ]
)


def test_conform_rescues_type_mismatch_extra_columns_and_case(spark):
    schema = T.StructType(
        [
            T.StructField("VendorID", T.LongType()),
            T.StructField("passenger_count", T.IntegerType()),
            T.StructField("airport_fee", T.DoubleType()),
            T.StructField("cbd_fee", T.DoubleType()),
        ]
    )
    rows = [(2, 3, 1.25, 0.75), (None, None, None, None), (7, None, 0.0, None)]
    out = conform_to_target(spark.createDataFrame(rows, schema), TARGET).collect()
    assert [f for f in out[0].asDict()] == ["VendorID", "passenger_count", "Airport_fee", "trip_distance",
                                            "_rescued_data"]
    assert out[0]["VendorID"] is None and out[0]["passenger_count"] == 3 and out[0]["Airport_fee"] == 1.25
    assert json.loads(out[0]["_rescued_data"]) == {"VendorID": 2, "cbd_fee": 0.75}
    assert out[0]["trip_distance"] is None
    assert out[1]["_rescued_data"] is None
    assert json.loads(out[2]["_rescued_data"]) == {"VendorID": 7}
    issues = sorted(drift_issues(schema, TARGET))
    assert issues == [
        ("Airport_fee", "case", "double", "double"),
        ("VendorID", "type", "bigint", "int"),
        ("cbd_fee", "extra", "double", None),
        ("passenger_count", "type", "int", "bigint"),
        ("trip_distance", "missing", None, "double"),
    ]


def test_conform_without_rescue_has_null_rescue_column(spark):
    df = spark.createDataFrame([(1, 2, 0.5, 3.0)], TARGET)
    row = conform_to_target(df, TARGET).collect()[0]
    assert row["_rescued_data"] is None and row["VendorID"] == 1


def test_whole_int_and_recovery(spark):
    texts = ["1", "1.0", "1.5", "abc", "99999999999", None, "-2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(whole_int(F.col("t"))).collect()]
    assert got == [1, 1, None, None, None, None, -2]
    rows = [(None, None, '{"VendorID":2,"passenger_count":1.0}'), (6, 3, None), (None, None, "not json")]
    df = spark.createDataFrame(rows, "VendorID int, passenger_count bigint, _rescued_data string")
    got = [tuple(r) for r in df.select(recover_int("VendorID"), recover_double("passenger_count")).collect()]
    assert got == [(2, 1.0), (6, 3.0), (None, None)]


def test_a_rescued_value_is_looked_up_once_for_each_row(spark):
    rows = spark.range(1).select(F.lit(None).cast("int").alias("VendorID"), F.concat(F.lit('{"VendorID":'), "id", F.lit("}")).alias("_rescued_data"))
    found = rows.select(recover_int("VendorID").alias("vendor_id"))
    assert found.first()[0] == 0
    assert found._jdf.queryExecution().analyzed().toString().count("get_json_object") == 1


def test_recovering_a_value_is_compiled_with_its_query(spark, tmp_path):
    """Expressions that Spark can't compile take the whole projection out of the compiled stage."""
    texts = {"0": 0, "10.0": 10, "1.0E7": 10_000_000, "-0.0": 0, "1e-9": None}
    spark.createDataFrame([(t,) for t in texts], "t string").write.parquet(str(tmp_path / "texts"))
    found = spark.read.parquet(str(tmp_path / "texts")).select("t", whole_int(F.col("t")).alias("n"))
    assert {r["t"]: r["n"] for r in found.collect()} == texts
    assert "*(1) Project" in found._jdf.queryExecution().executedPlan().toString()


def test_minutes_truncate_toward_zero(spark):
    pairs = [("2023-02-03 09:00:50", "2023-02-03 09:01:49"), ("2023-02-03 09:00:00", "2023-02-03 08:58:00"),
             ("2023-02-03 09:00:00", "2023-02-03 08:59:01"), ("2023-02-03 09:00:00", None)]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        F.to_timestamp("a").alias("a"), F.to_timestamp("b").alias("b")
    )
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [0, -2, 0, None]


def _nearest_rank(values, p):
    vals = sorted(values)
    k = max(1, math.ceil(p * len(vals)))
    return vals[k - 1]


def test_exact_quantiles_match_brute_force_with_a_hot_value(spark):
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b"):
        n = 3000 if g == "a" else 17
        for i in range(n):
            if g == "a" and i % 3 == 0:
                v = 10.0  # a value held by a third of the group's rows
            else:
                v = round(rnd.uniform(-50, 500), 2)
            rows.append((g, v))
    rows += [("a", None), ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    ps = [0.0001, 0.25, 0.5, 0.99, 0.999, 1.0]
    names = [f"q{i}" for i in range(len(ps))]
    got = {r["g"]: [r[n] for n in names] for r in exact_quantiles(df, ["g"], "v", ps, names, buckets=16).collect()}
    assert set(got) == {"a", "b"}
    for g in ("a", "b"):
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g] == [_nearest_rank(vals, p) for p in ps], g


def test_command_line_lists_and_runs_reports(spark, sf0001, capsys):
    from tripflow.__main__ import main, report_names

    names = report_names()
    assert "avg_monthly_revenue" in names and "numeric_profile" in names and "gold" not in names
    assert main(["report", "avg_amount_per_trip", "--tables", sf0001, "--show", "5"]) == 0
    assert "avg_amount_per_trip" in capsys.readouterr().out


def test_generic_profiles(spark):
    from tripflow.operators import frames

    rows = [("a", 1.0, 2, "2023-05-01 10:00:00", "2023-05-01 10:30:00"),
            ("a", 3.0, None, "2023-05-02 10:00:00", None),
            ("b", None, None, None, None),
            ("b", 5.0, 7, "2023-06-01 00:00:00", "2023-06-01 00:00:30")]
    df = spark.createDataFrame(rows, "g string, x double, n int, pu string, do string").select(
        "g", "x", "n", F.to_timestamp("pu").alias("pu"), F.to_timestamp("do").alias("do")
    )
    num = {(r["g"], r["column_name"]): r for r in frames.profile_numeric(df, ["x", "n"], by=["g"]).collect()}
    assert num[("a", "x")]["count"] == 2 and num[("a", "x")]["mean"] == 2.0 and num[("a", "x")]["stddev"] > 1.41
    assert num[("a", "n")]["count"] == 1 and num[("a", "n")]["stddev"] is None
    assert num[("b", "x")]["min"] == 5.0 and num[("b", "n")]["max"] == 7.0
    nulls = {(r["g"], r["column_name"]): (r["rows"], r["nulls"]) for r in frames.profile_nulls(df, ["x", "do"], by=["g"]).collect()}
    assert nulls == {("a", "x"): (2, 0), ("a", "do"): (2, 1), ("b", "x"): (2, 1), ("b", "do"): (2, 1)}
    tr = {r["g"]: r for r in frames.profile_time_range(df, "pu", "do", by=["g"]).collect()}
    assert tr["b"]["pickup_nulls"] == 1 and tr["a"]["dropoff_nulls"] == 1 and tr["a"]["rows"] == 2
    pct = frames.profile_percentiles(df, ["g"], ["x"], [0.5, 0.99], exact=True).collect()
    assert {r["g"]: (r["x_p50"], r["x_p99"]) for r in pct} == {"a": (1.0, 3.0), "b": (5.0, 5.0)}


def test_versions_replace_content_without_deleting(spark, tmp_path):
    import os

    from tripflow.tables import latest_version, publish_version

    location = str(tmp_path / "table")
    assert latest_version(spark, location) is None
    first = publish_version(spark.createDataFrame([(1,)], "x int"), location)
    second = publish_version(spark.createDataFrame([(2,), (3,)], "x int"), location)
    assert latest_version(spark, location) == second
    assert sorted(r[0] for r in spark.read.parquet(latest_version(spark, location)).collect()) == [2, 3]
    assert os.path.isdir(first) and [r[0] for r in spark.read.parquet(first).collect()] == [1]


def test_files_pyarrow_cannot_open_still_group_by_schema(spark, tmp_path, monkeypatch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tripflow.sources import landing

    for i, t in enumerate((pa.int32(), pa.int32(), pa.int64())):
        pq.write_table(pa.table({"a": pa.array([1], type=t)}), str(tmp_path / f"f{i}.parquet"))
    paths = [f"file://{tmp_path}/f{i}.parquet" for i in range(3)]
    assert sorted(len(g) for g in landing.group_by_schema(spark, paths)) == [1, 2]
    # Pretend pyarrow could open none of the paths: Spark's schema inference groups them.
    def unread(df):
        return df.select("path", F.concat(F.lit(landing.UNREAD), F.col("path")).alias("schema_key"))

    monkeypatch.setattr(landing, "fingerprint_files", unread)
    assert sorted(len(g) for g in landing.group_by_schema(spark, paths)) == [1, 2]
