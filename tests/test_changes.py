import pytest
from pyspark.sql import functions as F

from stratum.operators import changes as operators
from stratum.operators.changes import (
    align_schemas, apply_changes, capture_changes, change_pairs, drop_preimages, keep_last_deliveries, last_per_key,
    near_keys, pairs_to_changes, upsert,
)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_upsert_with_drift_and_null_keys(spark):
    target = spark.createDataFrame([(1, 10.0, "a"), (2, 20.0, "b"), (None, 30.0, "c")],
                                   "id bigint, population double, note string")
    source = spark.createDataFrame([(2, 25.0, "x"), (3, 40.0, "y"), (None, 50.0, "z")],
                                   "id bigint, population double, extra string")
    out = upsert(target, source, ["id"])
    assert out.columns == ["id", "population", "note", "extra"]
    got = sorted(out.collect(), key=lambda r: (r.id is None, r.id or 0, r.population))
    assert [tuple(r) for r in got] == [
        (1, 10.0, "a", None), (2, 25.0, None, "x"), (3, 40.0, None, "y"),
        (None, 30.0, "c", None), (None, 50.0, None, "z")]
    assert "extra" not in upsert(target, source, ["id"], evolve=False).columns


def test_upsert_rejects_repeated_source_keys_and_keeps_target_on_empty(spark):
    target = spark.createDataFrame([(1, 10.0)], "id bigint, population double")
    dup = spark.createDataFrame([(2, 1.0), (2, 2.0)], "id bigint, population double")
    with pytest.raises(ValueError):
        upsert(target, dup, ["id"]).collect()
    empty = spark.createDataFrame([], "id bigint, population double")
    assert rows(upsert(target, empty, ["id"]), "id", "population") == [(1, 10.0)]


def test_feed_with_repeated_changes_and_delete(spark):
    feed = spark.createDataFrame([
        (1, 10.0, "insert", 0), (2, 20.0, "insert", 0), (3, 30.0, "insert", 0),
        (1, 10.0, "update_preimage", 1), (1, 11.0, "update_postimage", 1),
        (1, 11.0, "update_preimage", 2), (1, 12.0, "update_postimage", 2),
        (2, 20.0, "delete", 2)],
        "id bigint, population double, _change_type string, _commit_version bigint")
    feed = feed.withColumn("_commit_timestamp", F.lit(None).cast("timestamp"))
    assert drop_preimages(feed).count() == 6
    assert rows(apply_changes(None, feed, "id"), "id", "population") == [(1, 12.0), (3, 30.0)]


def test_stored_rows_and_changes_meet_without_gathering_either(spark):
    snapshot = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (None, 9.0)], "id bigint, v double")
    changes = spark.createDataFrame(
        [(1, 5.0, "update_postimage"), (2, 2.0, "delete"), (4, 4.0, "insert"), (None, 8.0, "insert")],
        "id bigint, v double, _change_type string").selectExpr("*", "2L _commit_version", "timestamp '2024-03-01' _commit_timestamp")
    after = apply_changes(snapshot, changes, "id")
    assert "Broadcast" not in after._jdf.queryExecution().executedPlan().toString()
    assert rows(after, "id", "v") == [(1, 5.0), (3, 3.0), (4, 4.0), (None, 8.0), (None, 9.0)]


def test_multi_version_pairs_match_sequential_capture(spark):
    stored = spark.createDataFrame([(1, 1.0), (2, 2.0)], "id bigint, v double")
    incoming = spark.createDataFrame([(1, 5.0, 1), (3, 3.0, 1), (1, 6.0, 2), (2, 2.0, 2)],
                                     "id bigint, v double, ver bigint")
    pairs = change_pairs(incoming, "id", "ver", stored=stored.withColumn("ver", F.lit(None).cast("bigint")))
    got = rows(pairs_to_changes(pairs), "id", "v", "_change_type", "_commit_version")
    assert got == sorted([
        (1, 1.0, "update_preimage", 1), (1, 5.0, "update_postimage", 1), (3, 3.0, "insert", 1),
        (1, 5.0, "update_preimage", 2), (1, 6.0, "update_postimage", 2),
        (2, 2.0, "update_preimage", 2), (2, 2.0, "update_postimage", 2)])


def test_capture_changes_skip_unchanged_and_nan(spark):
    target = spark.createDataFrame([(1, float("nan")), (2, 2.0)], "id bigint, v double")
    source = spark.createDataFrame([(1, float("nan")), (2, 3.0), (None, 9.0)], "id bigint, v double")
    all_changes = capture_changes(target, source, "id")
    assert all_changes.count() == 5
    real = capture_changes(target, source, "id", skip_unchanged=True)
    assert rows(real, "id", "_change_type") == [
        (2, "update_postimage"), (2, "update_preimage"), (None, "insert")]


def test_last_per_key_puts_nulls_first(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "x")],
                               "k int, t int, v string")
    assert rows(last_per_key(df, ["k"], ["t"]), "k", "v") == [(1, "b"), (2, "x")]


def test_align_schemas_types_and_case(spark):
    left = spark.createDataFrame([(1, 2)], "ID int, a int")
    right = spark.createDataFrame([(1, 2.5, "s")], "id bigint, a double, b string")
    l2, r2 = align_schemas(left, right)
    assert l2.columns == r2.columns == ["ID", "a", "b"]
    assert dict(l2.dtypes) == {"ID": "bigint", "a": "double", "b": "string"}
    bad = spark.createDataFrame([("x",)], "a string")
    with pytest.raises(TypeError):
        align_schemas(left, bad)


def test_decimals_stay_decimal_when_schemas_are_aligned(spark):
    left = spark.sql("select cast(1.25 as decimal(20,2)) a, cast(1 as decimal(5,4)) b, 1.5d c")
    right = spark.sql("select cast(2.5 as decimal(18,3)) a, 7L b, cast(2 as decimal(9,1)) c")
    both = align_schemas(left, right)
    assert [frame.dtypes for frame in both] == [
        [("a", "decimal(21,3)"), ("b", "decimal(24,4)"), ("c", "double")]] * 2


def test_new_rows_say_which_later_version_replaces_them(spark):
    incoming = spark.createDataFrame([(1, 5.0, 1, "upsert"), (1, 6.0, 3, "upsert"), (2, 2.0, 1, "upsert"),
                                      (2, None, 2, "delete"), (2, None, 3, "delete")], "id bigint, v double, ver bigint, op string")
    changes = pairs_to_changes(change_pairs(incoming, "id", "ver", op="op"), replaced=True)
    found = rows(drop_preimages(changes), "id", "_commit_version", "_replaced_at")
    assert found == [(1, 1, 3), (1, 3, None), (2, 1, 2), (2, 2, None)]


def test_stored_rows_are_not_gathered_on_the_driver(spark, workdir):
    spark.createDataFrame([(1, 10.0), (2, 20.0), (None, 5.0)], "id bigint, population double").write.parquet(workdir)
    stored = spark.read.parquet(workdir)
    incoming = spark.createDataFrame([(2, 25.0, 7), (3, 30.0, 7)], "id bigint, population double, _v bigint")
    pairs = change_pairs(incoming, "id", "_v", stored=stored, carry=["_v"])
    changes = pairs_to_changes(pairs)
    table = apply_changes(stored, changes, "id", once=True)
    for frame in (pairs, table):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()
    assert rows(table, "id", "population") == [(1, 10.0), (2, 25.0), (3, 30.0), (None, 5.0)]


def test_landed_rows_are_dealt_out_once_even_for_a_busy_key(spark, monkeypatch):
    monkeypatch.setattr(operators, "OFTEN", 20)
    landed = spark.range(300).selectExpr("IF(id % 3 = 0, 7, id % 50) AS id", "id % 4 AS batch", "id AS line")
    keyed, _ = keep_last_deliveries(landed, "id", "batch", ["line"], ["line"])
    last = {}
    for row in landed.collect():
        last[row.id, row.batch] = max(row.line, last.get((row.id, row.batch), 0))
    assert rows(keyed, "id", "batch", "line") == sorted(((*k, v) for k, v in last.items()), key=lambda t: tuple((False, str(x)) for x in t))
    plan = change_pairs(keyed, "id", "batch")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_key" not in plan


def test_rows_near_keys_hold_every_match_and_few_others(spark):
    table = spark.range(20_000).selectExpr("if(id = 7, null, id) as id", "id * 2 as value")
    keys = spark.createDataFrame([(5,), (5,), (19_000,), (None,), (50_000,)], "id int")
    near = [row.id for row in near_keys(table, keys, "id").collect()]
    assert {5, 19_000} <= set(near) and None not in near
    assert len(near) == len(set(near)) < 100
    assert near_keys(table, keys.where("id is null"), "id").isEmpty()
