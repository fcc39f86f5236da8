from datetime import datetime, timezone

from pyspark.sql import functions as F

from stratum.plans import batches as B
from stratum.plans.layers import HousingLayers, batch_ids, bronze_changes, run_layers
from stratum.session import read_source, work_folder
from stratum.sources.layers import LayerTable


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_result_does_not_depend_on_run_grouping(spark, small):
    rows = read_source(spark, small, "housing_batches").where(F.col("batch_id") <= 6)
    ids = batch_ids(rows)
    one = run_layers(spark, rows, work_folder(spark, "one"), runs=[[b] for b in ids])
    grouped = run_layers(spark, rows, work_folder(spark, "grouped"), runs=[ids[:2], ids[2:]])
    assert same(one.bronze.read(), grouped.bronze.read())
    assert same(one.silver.read(), grouped.silver.read())
    assert same(one.gold_summary(), grouped.gold_summary())
    assert same(one.bronze.read_changes(), grouped.bronze.read_changes())
    assert same(one.gold_summary(), B.group_summary(B.final_silver(rows)).select(*B.GOLD_COLUMNS))
    assert one.bronze.version() == one.silver.version() == one.gold.version() == max(ids)


def test_rerun_skips_and_stop_then_restart_gives_same_tables(spark, small):
    rows = read_source(spark, small, "housing_batches").where(F.col("batch_id") <= 4)
    ids = batch_ids(rows)
    root = work_folder(spark, "restart")
    run_layers(spark, rows, root, runs=[ids[:2]])
    # a stop after bronze of the next run: silver and gold lag behind
    run_layers(spark, rows, root, runs=[ids[2:]], until="bronze")
    layers = run_layers(spark, rows, root, runs=[[b] for b in ids])
    clean = run_layers(spark, rows, work_folder(spark, "clean"), runs=[ids])
    assert same(layers.bronze.read(), clean.bronze.read())
    assert same(layers.silver.read(), clean.silver.read())
    assert same(layers.gold_summary(), clean.gold_summary())
    versions = layers.bronze.versions()
    run_layers(spark, rows, root, runs=[ids])
    assert layers.bronze.versions() == versions


def test_uncommitted_change_rows_are_invisible(spark, small):
    rows = read_source(spark, small, "housing_batches").where(F.col("batch_id") <= 2)
    layers = run_layers(spark, rows, work_folder(spark, "partial"), runs=[[1]], until="bronze")
    committed = layers.bronze.read_changes().count()
    extra = layers.bronze.read_changes().withColumn("_commit_version", F.lit(2).cast("bigint"))
    extra.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "_commit_version").parquet(layers.bronze.changes_root)
    assert layers.bronze.read_changes().count() == committed
    assert layers.bronze.version() == 1


def test_history_and_catalog(spark, small):
    rows = read_source(spark, small, "housing_batches")
    ids = batch_ids(rows)
    layers = run_layers(spark, rows, work_folder(spark, "hist"), runs=[ids[:1], ids[1:]], until="bronze")
    assert same(layers.bronze.read_as_of(5), B.final_bronze(rows.where("batch_id <= 5")))
    assert spark.table(layers.bronze.identifier).count() == layers.bronze.read().count()
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {layers.bronze.identifier}").collect()}
    assert props["stratum.changeFeed"] == "true"


def test_layer_feed_equals_whole_history_feed(spark, small):
    rows = read_source(spark, small, "housing_batches")
    ids = batch_ids(rows)
    layers = run_layers(spark, rows, work_folder(spark, "feed"), runs=[ids[:1], ids[1:]], until="bronze")
    assert same(layers.bronze.read_changes().select(*B.FEED_COLUMNS), B.bronze_feed(rows))


def test_changes_since_a_time_read_recent_versions_only(spark, small):
    rows = read_source(spark, small, "housing_batches").where("batch_id <= 6")
    layers = run_layers(spark, rows, work_folder(spark, "since"), runs=[[1], [2, 3, 4, 5, 6]], until="bronze")
    since = datetime(2024, 3, 4, 23, tzinfo=timezone.utc)
    recent = layers.bronze.read_changes(since=since)
    assert same(recent, layers.bronze.read_changes(after=3))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "_commit_version" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "> 3" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert layers.bronze.read_changes(since=datetime(2030, 1, 1, tzinfo=timezone.utc)).isEmpty()


def test_silver_differences_equal_a_comparison_of_two_tables(spark, small):
    rows = read_source(spark, small, "housing_batches")
    old, new = (
        {row.id: row.asDict() for row in B.final_silver(part).where("id is not null").collect()}
        for part in (rows.where("landed_at < timestamp'2024-03-20'"), rows))
    text = lambda row: [str(row[m]) for m in B.MEASURES]
    expected = {}
    for key, row in new.items():
        if key not in old:
            expected[key] = ("added", None, None, row["age"])
        elif text(old[key]) != text(row):
            names = [m for m, a, b in zip(B.MEASURES, text(old[key]), text(row)) if a != b]
            expected[key] = ("altered", names, old[key]["age"], row["age"])
    found = {row.id: (row.change, row.differing, row.old_age, row.new_age)
             for row in B.silver_diff_since_time(spark, small).collect()}
    assert found == expected and {kind for kind, *_ in found.values()} == {"added", "altered"}


def test_a_column_added_later_shows_in_the_catalog(spark, small):
    rows = read_source(spark, small, "housing_batches").where("batch_id <= 2")
    root = work_folder(spark, "added")
    run_layers(spark, rows, root, "with_added_column", [[1]], "bronze")
    wider = rows.withColumn("surveyor", F.lit("A"))
    layers = run_layers(spark, wider, root, "with_added_column", [[2]], "bronze")
    listed = spark.table("bronze.with_added_column")
    assert same(listed, layers.bronze.read())
    assert listed.where("batch_id = 1 and surveyor is not null").isEmpty()
    assert not listed.where("surveyor = 'A'").isEmpty()


def test_a_run_of_several_batches_can_be_read_in_its_middle(spark, workdir):
    columns = "batch_id long, id long, v double, source_file string, line_no long, extracted_at timestamp, landed_at timestamp"
    made = [(b, i, float(10 * b + i), f"f{b}", i) for b, ids in ((1, (1, 2)), (2, (1, 3)), (3, (1, 2))) for i in ids]
    rows = spark.createDataFrame([(*row, None, None) for row in made], columns)
    bronze = LayerTable(spark, workdir, "bronze", "middle", delivery=("source_file", "line_no"))
    bronze.commit(bronze_changes(rows, None), 3)
    values = {v: sorted((r.id, r.v) for r in bronze.read(v).collect()) for v in (1, 2, 3)}
    assert values == {1: [(1, 11.0), (2, 12.0)], 2: [(1, 21.0), (2, 12.0), (3, 23.0)],
                      3: [(1, 31.0), (2, 32.0), (3, 23.0)]}
    # the run marked what it replaced itself, so its rows need not be compared again
    assert "Exchange" not in bronze.read()._jdf.queryExecution().executedPlan().toString()
    assert "_replaced_at" not in bronze.read_changes().columns


def test_versions_that_lie_far_apart_cost_no_more(spark, workdir):
    table = LayerTable(spark, workdir, "bronze", "far_apart")
    row = "select {} as id, 'insert' as _change_type, {}L as _commit_version, timestamp'2024-01-01' as _commit_timestamp"
    for number, version in enumerate((1, 200_000)):
        table.commit(spark.sql(row.format(number, version)), version)
    assert table._written == {f"{table.changes_root}/_commit_version={version}" for version in (1, 200_000)}
    assert table.read().count() == 2


def test_a_run_meets_only_stored_rows_near_its_keys(spark, workdir):
    rows = spark.range(3000).selectExpr(
        "1L as batch_id", "id", "cast(id as double) as longitude", "20D as housing_median_age", "1D as population",
        "2D as median_house_value", "'a.csv' as source_file", "id as line_no",
        "timestamp'2024-03-01' as extracted_at", "timestamp'2024-03-01' as landed_at")
    second, third = (rows.where(F.col("id") < 5).withColumn("batch_id", F.lit(b).cast("bigint"))
                     .withColumn("source_file", F.lit(f"{b}.csv")) for b in (2, 3))
    layers = run_layers(spark, rows.unionByName(second).unionByName(third), workdir, runs=[[1], [2]])
    for table in (layers.bronze, layers.silver):
        near = table.read(keys=third)
        assert near.where("id < 5 and batch_id = 2").count() == 5
        assert near.count() < 100
    run_layers(spark, rows.unionByName(second).unionByName(third), workdir, runs=[[3]])
    assert layers.bronze.read().groupBy("batch_id").count().orderBy("batch_id").collect() == [(1, 2995), (3, 5)]
    assert layers.bronze.read_changes(after=2).where("_change_type = 'update_preimage' and batch_id = 2").count() == 5
