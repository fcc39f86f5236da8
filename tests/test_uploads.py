import pytest
from pyspark.sql import functions as F

from stratum.operators.joins import flatten_one_to_one, lookup_join
from stratum.plans.batches import final_bronze, housing_batches
from stratum.session import work_folder
from stratum.sources.extracts import read_uploads
from tests.test_extracts import lines_frame


def write_upload(spark, folder, name, lines):
    frame = spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1)
    frame.write.text(f"{folder}/file_name={name}")


def test_line_numbers_hold_across_the_splits_of_a_file(spark):
    folder = work_folder(spark, "split-upload")
    lines = [f"line {i}," + "x" * (i % 50) for i in range(3000)]
    write_upload(spark, folder, "a.csv", lines)
    write_upload(spark, folder, "b.csv", ["only"])
    name, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(name, "10000")
    try:
        found = read_uploads(spark, folder).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(map(tuple, found)) == sorted(
        [("a.csv", i + 1, line) for i, line in enumerate(lines)] + [("b.csv", 1, "only")])


def test_only_the_named_files_are_read(spark):
    folder = work_folder(spark, "named-uploads")
    for name in ("a.csv", "b.csv"):
        write_upload(spark, folder, name, [f"in {name}", "second"])
    found = read_uploads(spark, folder, ["b.csv"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert all("file_name" in scan.split("]")[0] for scan in plan.split("PartitionFilters: [")[1:])
    assert sorted(map(tuple, found.collect())) == [("b.csv", 1, "in b.csv"), ("b.csv", 2, "second")]


def test_salted_and_broadcast_lookups_agree(spark):
    big = spark.range(500).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 3).alias("k"))
    small = spark.createDataFrame([(0, "a"), (1, "b")], "k long, name string")
    for how in ("inner", "left"):
        one = lookup_join(big, small, ["k"], ["id"], how)
        two = lookup_join(big, small, ["k"], ["id"], how, max_broadcast_bytes=0)
        assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))
        hot = lookup_join(big, small, ["k"], ["id"], how, max_broadcast_bytes=0, hot_rows=143)
        assert sorted(map(str, one.collect())) == sorted(map(str, hot.collect()))


def test_flattening_keeps_keyless_rows_and_refuses_repeated_keys(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z"), (None, "z")], "id long, v string")
    right = spark.createDataFrame([(1, "a"), (None, "b")], "key long, name string")
    flat = flatten_one_to_one(left, right, "id", "key", ["name"])
    assert sorted(map(str, map(tuple, flat.collect()))) \
        == sorted(map(str, [(1, "x", "a"), (2, "y", None), (None, "z", None), (None, "z", None)]))
    with pytest.raises(ValueError, match="repeated keys"):
        flatten_one_to_one(left, right.union(right), "id", "key", ["name"])
