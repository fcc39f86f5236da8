from stratum.plans import batches


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_recompute_stays_in_the_jvm(spark, small):
    text = plan_text(batches.gold_full_recompute(spark, small))
    assert "Python" not in text and "ArrowEval" not in text


def test_changes_after_batch_prunes_change_folders(spark, small):
    df = batches.changes_after_batch(spark, small, last=20)
    scan = [line for line in plan_text(df).split("\n") if "PartitionFilters" in line]
    assert scan, "change rows must be read through a partition filter"
    pruned = scan[0].split("PartitionFilters: ")[1]
    assert "_commit_version" in pruned and "> 20" in pruned
    assert df.where("_commit_version <= 20").count() == 0


def test_scan_reads_only_needed_columns(spark, small):
    df = batches.gold_full_recompute(spark, small)
    text = plan_text(df)
    assert "median_income" not in text.split("ReadSchema")[1].split("\n")[0]
