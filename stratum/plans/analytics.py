"""Approximate summaries and models over the housing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.summary import GOLD_KEYS
from stratum.plans.batches import BATCH, deliveries, final_silver, housing_batches

LABEL = "median_house_value"
PREDICTORS = ("median_income", "housing_median_age", "total_rooms", "total_bedrooms",
              "population", "households", "longitude", "latitude")


def approx_distinct_districts_per_batch(spark: SparkSession, folder: str,
                                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ids per batch (order independent)."""
    return housing_batches(spark, folder).groupBy(BATCH).agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("approx_districts"))


def approx_value_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of house value per age band and region of silver."""
    silver = final_silver(housing_batches(spark, folder))
    v = F.col(LABEL)
    clean = silver.where(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(LABEL, [0.25, 0.5, 0.75], accuracy)
    return clean.groupBy(*GOLD_KEYS).agg(q.alias("_q")).select(
        *GOLD_KEYS, F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def approx_hot_districts(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Districts holding at least ``min_share`` of all deliveries.

    Counts are exact: a partially aggregated count per id, so even a district
    with a third of all rows costs one small partial row per task.
    """
    d = deliveries(housing_batches(spark, folder))
    total = d.count()
    if total == 0:
        return d.select(F.col("id"), F.lit(None).cast("double").alias("approx_share")).limit(0)
    counts = d.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    share = (F.col("_n") / F.lit(float(total))).alias("approx_share")
    return counts.select("id", share).where(F.col("approx_share") >= F.lit(min_share))


# ---------------------------------------------------------------------------
# Linear model of house value
# ---------------------------------------------------------------------------

def training_rows(silver: DataFrame) -> DataFrame:
    """Silver rows with an id and every model value present and finite."""
    cond = F.col("id").isNotNull()
    for c in (LABEL, *PREDICTORS):
        x = F.col(c)
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return silver.where(cond).select("id", LABEL, *PREDICTORS)


def fit_house_value(rows: DataFrame):
    """Ordinary least squares with an intercept and no penalty or scaling,
    fitted by Spark ML's normal-equation solver (one distributed pass that
    aggregates the small Gram matrix)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembled = VectorAssembler(inputCols=list(PREDICTORS), outputCol="_x").transform(rows)
    lr = LinearRegression(featuresCol="_x", labelCol=LABEL, predictionCol="predicted",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True)
    return lr.fit(assembled), assembled


def house_value_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the house value model, one row per term."""
    rows = training_rows(final_silver(housing_batches(spark, folder)))
    model, _ = fit_house_value(rows)
    n = model.summary.numInstances
    terms = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(PREDICTORS, model.coefficients.toArray())]
    return spark.createDataFrame([(t, c, int(n)) for t, c in terms],
                                 "term string, coefficient double, n_rows bigint")


def fit_residuals(rows: DataFrame) -> DataFrame:
    model, assembled = fit_house_value(rows)
    predicted = model.transform(assembled)
    return predicted.select("id", LABEL, "predicted",
                            (F.col(LABEL) - F.col("predicted")).alias("residual"))


def house_value_fit_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction and residual for every training row of the model."""
    return fit_residuals(training_rows(final_silver(housing_batches(spark, folder))))


def district_value_outliers(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Training rows whose residual exceeds ``threshold`` residual standard errors."""
    res = house_value_fit_residuals(spark, folder)
    stats = res.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("residual") ** 2).alias("ss")).first()
    dof = stats["n"] - (len(PREDICTORS) + 1)
    if dof <= 0:
        return res.select("id", "residual", F.lit(None).cast("double").alias("z")).limit(0)
    s = (stats["ss"] / dof) ** 0.5
    return res.select("id", "residual", (F.col("residual") / F.lit(s)).alias("z")).where(
        F.abs(F.col("z")) > F.lit(threshold))


# ---------------------------------------------------------------------------
# Location clusters
# ---------------------------------------------------------------------------

def district_location_clusters(spark: SparkSession, folder: str, k: int = 8,
                               seed: int = 7) -> DataFrame:
    """Cluster districts of silver by location with Spark ML k-means
    (k-means|| initialisation, distributed Lloyd iterations).

    One row per district with a usable location: the cluster, its centre and
    the district's distance to it in degrees.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    silver = final_silver(housing_batches(spark, folder))
    lon, lat = F.col("longitude"), F.col("latitude")
    usable = silver.where(F.col("id").isNotNull() & lon.isNotNull() & lat.isNotNull()
                          & ~F.isnan(lon) & ~F.isnan(lat)).select("id", "longitude", "latitude")
    assembled = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="_x").transform(usable)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(assembled)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre_longitude double, centre_latitude double")
    labelled = model.transform(assembled).select("id", "longitude", "latitude", "cluster")
    out = labelled.join(F.broadcast(centres), "cluster")
    dist = F.sqrt((F.col("longitude") - F.col("centre_longitude")) ** 2
                  + (F.col("latitude") - F.col("centre_latitude")) ** 2)
    return out.select("id", "longitude", "latitude", "cluster", "centre_longitude",
                      "centre_latitude", dist.alias("distance_deg"))

