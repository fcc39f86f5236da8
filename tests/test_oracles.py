import datetime
import math

import duckdb
import pytest

from stratum.plans import batches, oracles, quality, register

CASES = [
    (batches.enrich_batch_rows, oracles.ENRICHED_BATCH_ROWS_SQL),
    (batches.landing_to_bronze, oracles.FINAL_BRONZE_SQL),
    (batches.initial_bronze_load, oracles.FIRST_BATCH_BRONZE_SQL),
    (batches.bronze_as_of_version, oracles.BRONZE_AFTER_BATCH_15_SQL),
    (batches.bronze_to_silver, oracles.FINAL_SILVER_SQL),
    (batches.gold_full_recompute, oracles.GOLD_RECOMPUTE_SQL),
    (batches.silver_to_gold, oracles.GOLD_RECOMPUTE_SQL),
    (batches.bronze_preview, oracles.BRONZE_PREVIEW_SQL),
    (batches.latest_by_extraction_time, oracles.LATEST_BY_EXTRACTION_SQL),
    (batches.bronze_change_feed, oracles.BRONZE_FEED_SQL),
    (batches.net_changes_without_preimages, oracles.NET_CHANGES_SQL),
    (batches.changes_after_batch, oracles.CHANGES_AFTER_20_SQL),
    (batches.changes_since_time, oracles.CHANGES_SINCE_SQL),
    (quality.repeated_deliveries, oracles.REPEATED_DELIVERIES_SQL),
    (quality.most_resent_districts, oracles.MOST_RESENT_SQL),
    (quality.late_arrivals_per_batch, oracles.LATE_ARRIVALS_SQL),
    (register.district_key_mismatches, oracles.KEY_MISMATCHES_SQL),
    (register.district_county_validation, oracles.COUNTY_VALIDATION_SQL),
    (register.districts_without_contacts, oracles.REGISTER_WITHOUT_CONTACTS_SQL),
    (register.ingest_district_source, oracles.REGISTER_COPY_SQL),
    (register.county_population_summary, oracles.COUNTY_POPULATION_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("housing_batches", "extract_lines", "districts", "counties", "api_responses"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    assert canon(job(spark, folder).collect()) == canon(con.execute(sql).fetchall())
