import math

from pyspark.sql import functions as F

from stratum.operators.profile import (
    approx_medians, column_extremes, column_stddev, global_extremes, max_stddev_column,
    numeric_columns,
)
from stratum.operators.summary import (
    add_counters, change_sign, group_summary, present, signed_counters,
)


def profile_frame(spark):
    return spark.createDataFrame(
        [(1.0, 11.0, 5, "w"), (2.0, 12.0, 5, "x"), (3.0, 13.0, 5, "y"), (None, math.nan, 5, "z")],
        "a double, b double, c int, s string")


def test_stddev_ties_and_text_ignored(spark):
    df = profile_frame(spark)
    assert numeric_columns(df) == ["a", "b", "c"]
    sd = {r["column"]: r["stddev"] for r in column_stddev(df).collect()}
    assert sd == {"a": 1.0, "b": 1.0, "c": 0.0}
    best = max_stddev_column(column_stddev(df)).first()
    assert (best["column"], best["stddev"]) == ("a", 1.0)


def test_extremes_skip_nan_and_single_row_stddev_is_null(spark):
    df = profile_frame(spark)
    g = global_extremes(column_extremes(df)).first()
    assert (g["global_max"], g["global_min"]) == (13.0, 1.0)
    one = df.limit(1)
    assert all(r["stddev"] is None for r in column_stddev(one).collect())
    assert max_stddev_column(column_stddev(one)).first()["column"] is None


def test_medians_are_data_values(spark):
    df = spark.range(1, 102).select(F.col("id").cast("double").alias("x"))
    assert approx_medians(df, ["x"]).first()["median"] == 51.0


def test_signed_counters_equal_recompute_with_nan_and_vanishing_group(spark):
    schema = "age string, california_region string, population double, median_house_value double"
    before = spark.createDataFrame([
        ("a", "n", 1.0, 10.0), ("a", "n", 2.0, math.nan), ("b", "s", 5.0, 50.0)], schema)
    after = spark.createDataFrame([("a", "n", 1.0, 10.0), ("a", "n", 3.0, 30.0)], schema)
    base = add_counters(signed_counters(before))
    changes = spark.createDataFrame([
        ("a", "n", 2.0, math.nan, "update_preimage"), ("a", "n", 3.0, 30.0, "update_postimage"),
        ("b", "s", 5.0, 50.0, "delete")], schema + ", _change_type string")
    delta = signed_counters(changes, sign=change_sign())
    incremental = present(add_counters(base.unionByName(delta)))
    expected = group_summary(after)
    assert sorted(incremental.collect()) == sorted(expected.collect())


def test_presented_nan_and_null(spark):
    df = spark.createDataFrame([("a", "n", math.nan, None), ("a", "n", 1.0, None)],
                               "age string, california_region string, population double, median_house_value double")
    r = present(add_counters(signed_counters(df))).first()
    assert math.isnan(r["s_population"]) and r["m_median_house_value"] is None
