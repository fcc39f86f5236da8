import pytest

from stratum.plans import batches as B
from stratum.plans.layers import HousingLayers, run_layers, withdraw_batch
from stratum.session import read_source, work_folder


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def assert_layers_hold(layers, rows):
    silver = B.final_silver(rows)
    assert same(layers.bronze.read().select(*B.BATCH_COLUMNS), B.final_bronze(rows))
    assert same(layers.silver.read().select(*B.SILVER_COLUMNS), silver.select(*B.SILVER_COLUMNS))
    assert same(layers.gold_summary(), B.group_summary(silver).select(*B.GOLD_COLUMNS))


def test_order_of_arrival_never_changes_the_tables(spark, small):
    rows = read_source(spark, small, "housing_batches").where("batch_id <= 5")
    layers = run_layers(spark, rows, work_folder(spark, "late"), runs=[[1], [4], [3], [2], [5]])
    assert_layers_hold(layers, rows)
    assert layers.bronze.applied_batches() == {1: 1, 4: 4, 3: 5, 2: 6, 5: 7}
    assert same(spark.table(layers.bronze.identifier), layers.bronze.read())


def test_withdrawn_batches_leave_no_trace(spark, small):
    rows = read_source(spark, small, "housing_batches").where("batch_id <= 5")
    root = work_folder(spark, "withdrawn")
    # batch 2 arrives late, so some of its rows are outdated until batch 4 goes
    layers = run_layers(spark, rows, root, runs=[[1], [3, 4], [2], [5]])
    for batch, left in ((4, "batch_id != 4"), (5, "batch_id < 4")):
        withdraw_batch(layers, batch)
        assert_layers_hold(layers, rows.where(left))
    versions = layers.bronze.versions()
    withdraw_batch(layers, 4)
    run_layers(spark, rows, root, runs=[[1, 2, 3, 4, 5]])
    assert layers.bronze.versions() == versions
    with pytest.raises(ValueError, match="never merged"):
        withdraw_batch(layers, 9)


def test_snapshot_interval_does_not_change_results(spark, small):
    rows = read_source(spark, small, "housing_batches").where("batch_id <= 4")
    root = work_folder(spark, "interval")
    layers = run_layers(spark, rows, root, runs=[[1], [2], [3], [4]])
    assert layers.bronze.snapshots() == layers.silver.snapshots() == [4]
    assert same(layers.bronze.read_as_of(3).select(*B.BATCH_COLUMNS), B.final_bronze(rows.where("batch_id <= 3")))


def test_two_lakes_never_share_a_catalog_table(spark, small):
    rows = read_source(spark, small, "housing_batches").where("batch_id <= 2")
    one = run_layers(spark, rows, work_folder(spark, "one"), "shared", [[1, 2]], "bronze")
    two = run_layers(spark, rows, work_folder(spark, "two"), "shared", [[1]], "bronze")
    assert one.bronze.identifier != two.bronze.identifier
    assert same(spark.table("bronze.shared"), one.bronze.read())
    assert same(spark.table(two.bronze.identifier), two.bronze.read())


def test_named_readers_lose_nothing_and_history_is_cleaned_up(spark, small):
    rows = read_source(spark, small, "housing_batches").where("batch_id <= 5")
    root = work_folder(spark, "readers")
    layers, seen = HousingLayers(spark, root), {"fast": 0, "slow": 0}
    for batch in range(1, 6):
        run_layers(spark, rows, root, runs=[[batch]], until="bronze")
        for reader in ("fast", "slow") if batch in (2, 5) else ("fast",):
            seen[reader] += layers.bronze.unread(reader).count()
            layers.bronze.confirm(reader, batch)
    assert seen["fast"] == seen["slow"] == B.bronze_feed(rows).count()
    layers.bronze.clean_up(["fast", "slow"])
    assert same(layers.bronze.read().select(*B.BATCH_COLUMNS), B.final_bronze(rows))
    with pytest.raises(ValueError, match="cleaned up"):
        layers.bronze.read_changes()
