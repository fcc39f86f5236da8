import math

import numpy as np
from pyspark.sql import functions as F

from stratum.operators.summary import GOLD_COLUMNS, group_summary
from stratum.plans import analytics, batches
from stratum.session import read_source


def canon(rows):
    out = []
    for r in rows:
        out.append(tuple("NaN" if isinstance(x, float) and math.isnan(x) else
                         (round(x, 6) if isinstance(x, float) else x) for x in r))
    return sorted(out, key=lambda t: tuple(str(x) for x in t))


def test_gold_after_each_batch_equals_recompute(spark, small):
    rows = read_source(spark, small, "housing_batches")
    history = batches.gold_as_of_each_batch(spark, small)
    for v in (1, 7, 30):
        got = history.where(F.col("_commit_version") == v).drop("_commit_version")
        want = group_summary(batches.final_silver(rows.where(F.col("batch_id") <= v))).select(*GOLD_COLUMNS)
        assert canon(got.collect()) == canon(want.collect())


def test_gold_feed_replays_to_each_state(spark, small):
    feed = batches.gold_change_feed(spark, small).collect()
    history = batches.gold_as_of_each_batch(spark, small).collect()
    state = {}
    for v in range(1, 31):
        for r in [r for r in feed if r["_commit_version"] == v]:
            key = (r["age"], r["california_region"])
            if r["_change_type"] in ("insert", "update_postimage"):
                state[key] = (r["s_population"], r["m_median_house_value"])
            elif r["_change_type"] == "delete":
                state.pop(key)
        want = {(r["age"], r["california_region"]): (r["s_population"], r["m_median_house_value"])
                for r in history if r["_commit_version"] == v}
        assert canon([(k, *val) for k, val in state.items()]) == canon([(k, *val) for k, val in want.items()])


def test_batch_counter_laws_and_skip_unchanged(spark, odd):
    counts = batches.batch_change_counts(spark, odd).collect()
    assert all(r.rows == r.repeated + r.superseded + r.inserts + r.updates for r in counts)
    assert all(r.unchanged <= r.updates for r in counts)
    full = batches.bronze_feed(read_source(spark, odd, "housing_batches")).count()
    skipped = batches.skip_unchanged_change_feed(spark, odd).count()
    assert full - skipped == 2 * sum(r.unchanged for r in counts)


def test_value_history_versions_are_contiguous(spark, small):
    hist = batches.district_value_history(spark, small)
    assert hist.groupBy("id").agg(F.sum(F.col("valid_to").isNull().cast("int")).alias("open")).where(
        "open != 1").count() == 0
    assert hist.where("valid_to <= valid_from").count() == 0


def test_approx_distinct_within_bound(spark, odd):
    rows = read_source(spark, odd, "housing_batches")
    exact = {r.batch_id: r.n for r in rows.groupBy("batch_id").agg(F.countDistinct("id").alias("n")).collect()}
    for r in analytics.approx_distinct_districts_per_batch(spark, odd).collect():
        assert abs(r.approx_districts - exact[r.batch_id]) <= 0.05 * exact[r.batch_id]


def test_linear_fit_matches_numpy(spark, small):
    rows = analytics.training_rows(batches.final_silver(read_source(spark, small, "housing_batches")))
    pdf = rows.toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy() for c in analytics.PREDICTORS])
    beta, *_ = np.linalg.lstsq(x, pdf[analytics.LABEL].to_numpy(), rcond=None)
    pred = x @ beta
    res = {r.id: r.predicted for r in analytics.house_value_fit_residuals(spark, small).collect()}
    scale = pdf[analytics.LABEL].std()
    assert max(abs(res[i] - p) for i, p in zip(pdf["id"], pred)) <= 1e-6 * scale
