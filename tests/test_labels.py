import math

from stratum.functions.labels import enrich_housing, rename_columns

import pytest

# Boundary cases: (housing_median_age, longitude, expected age, expected region).
CASES = [
    (-1.0, -119.01, "de_0_ate_18", "norte"),
    (17.99, -119.0, "de_0_ate_18", "sul"),
    (18.0, -118.99, "ate_29", "sul"),
    (28.99, -124.3, "ate_29", "norte"),
    (29.0, None, "ate_37", "sul"),
    (36.99, math.nan, "ate_37", "sul"),
    (37.0, -114.3, "acima_37", "sul"),
    (None, -120.0, "acima_37", "norte"),
    (math.nan, -120.0, "acima_37", "norte"),
]


def test_age_band_and_region_edges(spark):
    df = spark.createDataFrame([(i, a, l) for i, (a, l, _, _) in enumerate(CASES)],
                               "i int, housing_median_age double, longitude double")
    got = {r["i"]: (r["age"], r["california_region"]) for r in enrich_housing(df).collect()}
    for i, (_, _, age, reg) in enumerate(CASES):
        assert got[i] == (age, reg), CASES[i]


def test_enrich_keeps_every_column(spark):
    df = spark.createDataFrame([(1, 20.0, -120.0, "x")],
                               "id long, housing_median_age double, longitude double, note string")
    out = enrich_housing(df)
    assert out.columns == ["id", "housing_median_age", "longitude", "note", "age", "california_region"]


def test_rename_ignores_absent_and_rejects_clash(spark):
    df = spark.createDataFrame([(1, "a")], "hma_cat long, c_ns string")
    assert rename_columns(df, {"hma_cat": "age", "missing": "x"}).columns == ["age", "c_ns"]
    with pytest.raises(ValueError):
        rename_columns(df, {"hma_cat": "c_ns"})
