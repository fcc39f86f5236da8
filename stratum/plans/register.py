"""Jobs over the district register and county list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.joins import flatten_one_to_one, lookup_join, remove_sensitive
from stratum.plans.batches import BATCH_COLUMNS, final_bronze, final_silver, housing_batches
from stratum.sources.files import overwrite_parquet
from stratum.sources.relational import read_ranges
from stratum.session import read_source, work_folder

EARTH_RADIUS_KM = 6371.0
MOST_SEATS = 10_000
SENSITIVE_COLUMNS = ("contact_email", "contact_phone")
REGISTER_ATTRIBUTES = ("county_code", "tract_name", "zip_code", "updated_at", "is_active")
REGISTER_COLUMNS = ("district_id", "county_code", "tract_name", "zip_code", "contact_email",
                    "contact_phone", "created_at", "updated_at", "is_active")


def districts(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "districts")


def counties(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "counties")


def clean_code(c: str | Column) -> Column:
    """County code with surrounding white space removed and letters upper-cased."""
    x = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(x, r"^\s+|\s+$", ""))


def ingest_district_source(spark: SparkSession, folder: str, num_partitions: int = 8) -> DataFrame:
    """Copy the district register into bronze, read in parallel district_id
    ranges, replacing the bronze copy on each run."""
    source = read_ranges(districts(spark, folder), "district_id", num_partitions)
    path = f"{work_folder(spark, 'register')}/bronze/district_register"
    overwrite_parquet(source.select(*REGISTER_COLUMNS), path)
    return spark.read.parquet(path)


def districts_without_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The register without its sensitive contact columns."""
    return remove_sensitive(districts(spark, folder), SENSITIVE_COLUMNS)


def district_county_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each register row's county code checked against the county list."""
    reg = districts(spark, folder).select(
        "district_id", "county_code", clean_code("county_code").alias("clean_code"))
    names = counties(spark, folder).select(F.col("county_code").alias("clean_code"), "county_name")
    joined = lookup_join(reg, names, ["clean_code"], ["district_id"], "left")
    status = (F.when(F.col("clean_code").isNull() | (F.col("clean_code") == ""), F.lit("missing"))
               .when(F.col("county_name").isNotNull(), F.lit("ok"))
               .otherwise(F.lit("unknown")))
    return joined.select("district_id", "county_code", "clean_code", status.alias("status"),
                         F.when(status == "ok", F.col("county_name")).alias("county_name"))


def county_of(register: DataFrame, county_list: DataFrame) -> DataFrame:
    """Register rows with ``known_code`` and ``county_name``, null where their county code is not in the list."""
    names = county_list.select(F.col("county_code").alias("_code"), F.col("county_code").alias("known_code"), "county_name")
    return lookup_join(register.withColumn("_code", clean_code("county_code")), names, ["_code"],
                       ["district_id"], "left").drop("_code")


def great_circle_km(longitude: Column, latitude: Column, other_longitude: Column, other_latitude: Column) -> Column:
    """Distance in km between two places in degrees, on a sphere (haversine formula)."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((latitude, other_latitude), (longitude, other_longitude))]
    h = half[0] * half[0] + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half[1] * half[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_seat(places: DataFrame, county_list: DataFrame) -> DataFrame:
    """``places`` with county_code, county_name and distance_km of the nearest county seat.

    The seats, 10,000 at most, travel with the plan, so places are neither
    shuffled nor joined.  Ties go to the smallest code; a place without a
    valid longitude and latitude gets nulls.
    """
    seats = county_list.select("county_code", "county_name", "seat_longitude", "seat_latitude").limit(MOST_SEATS + 1).collect()
    if len(seats) > MOST_SEATS:
        raise ValueError(f"more than {MOST_SEATS} county seats")
    longitude, latitude = F.col("longitude"), F.col("latitude")
    listed = F.array(*[F.struct(*map(F.lit, seat)) for seat in seats])
    ranked = F.transform(listed, lambda seat: F.struct(
        great_circle_km(longitude, latitude, seat["col3"], seat["col4"]).alias("distance_km"),
        seat["col1"].alias("county_code"), seat["col2"].alias("county_name")))
    # NaN lies above every number, so it is outside too
    valid = longitude.between(-180, 180) & latitude.between(-90, 90)
    return places.withColumn("_seat", F.when(valid, F.array_min(ranked))).select(
        *places.columns, "_seat.county_code", "_seat.county_name", "_seat.distance_km")


def assign_nearest_county(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest county seat for each district whose county is unknown."""
    bronze = final_bronze(housing_batches(spark, folder), ("id", "longitude", "latitude")).where(F.col("id").isNotNull())
    known = county_of(districts(spark, folder), counties(spark, folder)).where(F.col("known_code").isNotNull())
    unknown = bronze.join(known.select(F.col("district_id").alias("id")), "id", "left_anti")
    return nearest_seat(unknown, counties(spark, folder)).select("id", "county_code", "county_name", "distance_km")


def district_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered but missing from the register, and register ids never delivered."""
    delivered = (housing_batches(spark, folder).where(F.col("id").isNotNull())
                 .select("id").distinct().withColumn("_b", F.lit(True)))
    registered = districts(spark, folder).select(F.col("district_id").alias("id")).withColumn(
        "_r", F.lit(True))
    both = delivered.join(registered, "id", "full")
    side = (F.when(F.col("_r").isNull(), F.lit("no_register"))
             .when(F.col("_b").isNull(), F.lit("no_batches")))
    return both.select("id", side.alias("side")).where(F.col("side").isNotNull())


def county_population_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Districts and population per county over the current bronze table."""
    bronze = final_bronze(housing_batches(spark, folder)).where(F.col("id").isNotNull())
    reg = districts(spark, folder).select(F.col("district_id").alias("id"),
                                          clean_code("county_code").alias("_code"))
    with_code = bronze.select("id", "population").join(reg, "id", "left")
    names = counties(spark, folder).select(F.col("county_code").alias("_code"), "county_name",
                                           F.col("county_code").alias("_known"))
    matched = lookup_join(with_code, names, ["_code"], ["id"], "left")
    return matched.groupBy(F.col("_known").alias("county_code"), "county_name").agg(
        F.count(F.lit(1)).alias("districts"),
        F.sum("population").alias("s_population"))


def flatten_district_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with their one-to-one register attributes (contacts excluded)."""
    silver = final_silver(housing_batches(spark, folder))
    flat = flatten_one_to_one(silver, districts(spark, folder), "id", "district_id",
                              REGISTER_ATTRIBUTES)
    head = ["id", *[c for c in BATCH_COLUMNS if c != "id"]]
    return flat.select(*head, "age", "california_region", *REGISTER_ATTRIBUTES)
