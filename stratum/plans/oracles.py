"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes, over the raw tables registered as views under their
own names, the rows the job of the same meaning must return.  The tests run
them in DuckDB and compare.  They restate the merge rules in plain SQL
(row_number per key, lag per id) and are written for clarity, not speed.
"""

from __future__ import annotations

_MEASURES = ("longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, "
             "households, median_income, median_house_value")
_BATCH_COLS = f"batch_id, id, {_MEASURES}, source_file, line_no, extracted_at, landed_at"


def _bronze(where: str = "TRUE") -> str:
    return f"""
SELECT {_BATCH_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC,
         extracted_at DESC NULLS LAST, source_file DESC, line_no DESC) AS rn
  FROM housing_batches WHERE id IS NOT NULL AND ({where})) WHERE rn = 1
UNION ALL
SELECT DISTINCT ON (source_file, line_no) {_BATCH_COLS}
FROM housing_batches WHERE id IS NULL AND ({where})
"""


_LABELS = """
  CASE WHEN housing_median_age < 18 THEN 'de_0_ate_18'
       WHEN housing_median_age < 29 THEN 'ate_29'
       WHEN housing_median_age < 37 THEN 'ate_37'
       ELSE 'acima_37' END AS age,
  CASE WHEN longitude < -119 THEN 'norte' ELSE 'sul' END AS california_region"""

# Bronze after every batch: latest row per id, every keyless delivery.
FINAL_BRONZE_SQL = _bronze()
# Bronze created from the first batch alone.
FIRST_BATCH_BRONZE_SQL = _bronze("batch_id = (SELECT min(batch_id) FROM housing_batches)")
# Bronze as it stood after batch 15.
BRONZE_AFTER_BATCH_15_SQL = _bronze("batch_id <= 15")

# Every landed row with its labels.
ENRICHED_BATCH_ROWS_SQL = f"SELECT {_BATCH_COLS}, {_LABELS} FROM housing_batches"

# Silver: final bronze plus labels.
FINAL_SILVER_SQL = f"SELECT {_BATCH_COLS}, {_LABELS} FROM ({FINAL_BRONZE_SQL}) b"

# Gold recomputed over silver.
GOLD_RECOMPUTE_SQL = f"""
SELECT age, california_region, CAST(sum(population) AS DOUBLE) AS s_population,
       avg(median_house_value) AS m_median_house_value
FROM ({FINAL_SILVER_SQL}) s GROUP BY age, california_region
"""

# The twenty bronze rows with the smallest ids.
BRONZE_PREVIEW_SQL = f"""
SELECT * FROM ({FINAL_BRONZE_SQL}) b WHERE id IS NOT NULL ORDER BY id LIMIT 20
"""

# Newest row per district by extraction time.
LATEST_BY_EXTRACTION_SQL = f"""
SELECT {_BATCH_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, batch_id DESC,
         source_file DESC, line_no DESC) AS rn
  FROM housing_batches WHERE id IS NOT NULL AND extracted_at IS NOT NULL) WHERE rn = 1
"""

# Lines delivered more than once.
REPEATED_DELIVERIES_SQL = """
SELECT source_file, line_no, any_value(batch_id) AS batch_id, any_value(id) AS id,
       CAST(count(*) AS BIGINT) AS copies
FROM housing_batches GROUP BY source_file, line_no HAVING count(*) > 1
"""

# Ten districts with the most distinct deliveries.
MOST_RESENT_SQL = """
SELECT id, deliveries, CAST(row_number() OVER (ORDER BY deliveries DESC, id) AS INTEGER) AS rank
FROM (SELECT id, CAST(count(DISTINCT (source_file, line_no)) AS BIGINT) AS deliveries
      FROM housing_batches WHERE id IS NOT NULL GROUP BY id)
ORDER BY deliveries DESC, id LIMIT 10
"""

# Deliveries extracted before their batch's day.
LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT ON (source_file, line_no) * FROM housing_batches),
t AS (SELECT *, extracted_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
                 + (batch_id - 1) * INTERVAL 1 DAY AS late FROM d)
SELECT batch_id, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       min(extracted_at) FILTER (WHERE late) AS earliest_extracted_at
FROM t GROUP BY batch_id
"""

# Ids on one side only of batches and register.
KEY_MISMATCHES_SQL = """
SELECT id, 'no_register' AS side FROM (SELECT DISTINCT id FROM housing_batches WHERE id IS NOT NULL)
WHERE id NOT IN (SELECT district_id FROM districts)
UNION ALL
SELECT district_id AS id, 'no_batches' AS side FROM districts
WHERE district_id NOT IN (SELECT id FROM housing_batches WHERE id IS NOT NULL)
"""

# Register county codes checked against the county list.
COUNTY_VALIDATION_SQL = """
WITH r AS (SELECT district_id, county_code, upper(trim(county_code)) AS clean_code FROM districts)
SELECT r.district_id, r.county_code, r.clean_code,
       CASE WHEN r.clean_code IS NULL OR r.clean_code = '' THEN 'missing'
            WHEN c.county_code IS NOT NULL THEN 'ok' ELSE 'unknown' END AS status,
       c.county_name
FROM r LEFT JOIN counties c ON c.county_code = r.clean_code
"""

# The register without contact columns.
REGISTER_WITHOUT_CONTACTS_SQL = """
SELECT district_id, county_code, tract_name, zip_code, created_at, updated_at, is_active
FROM districts
"""

# The register copied unchanged.
REGISTER_COPY_SQL = "SELECT * FROM districts"

# Population and districts per county over current bronze.
COUNTY_POPULATION_SQL = f"""
WITH b AS (SELECT id, population FROM ({FINAL_BRONZE_SQL}) x WHERE id IS NOT NULL),
m AS (SELECT b.*, c.county_code, c.county_name FROM b
      LEFT JOIN districts d ON d.district_id = b.id
      LEFT JOIN counties c ON c.county_code = upper(trim(d.county_code)))
SELECT county_code, county_name, CAST(count(*) AS BIGINT) AS districts,
       CAST(sum(population) AS DOUBLE) AS s_population
FROM m GROUP BY county_code, county_name
"""

# Bronze change rows of every batch.
BRONZE_FEED_SQL = f"""
WITH kept AS (
  SELECT {_BATCH_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id, batch_id ORDER BY extracted_at DESC NULLS LAST,
           source_file DESC, line_no DESC) AS rn
    FROM housing_batches WHERE id IS NOT NULL) WHERE rn = 1),
p AS (SELECT *, lag(batch_id) OVER (PARTITION BY id ORDER BY batch_id) AS prev_batch FROM kept)
SELECT {_BATCH_COLS}, 'insert' AS _change_type, batch_id AS _commit_version,
       landed_at AS _commit_timestamp FROM p WHERE prev_batch IS NULL
UNION ALL
SELECT {_BATCH_COLS}, 'update_postimage', batch_id, landed_at FROM p WHERE prev_batch IS NOT NULL
UNION ALL
SELECT k.batch_id, k.id, k.longitude, k.latitude, k.housing_median_age, k.total_rooms,
       k.total_bedrooms, k.population, k.households, k.median_income, k.median_house_value,
       k.source_file, k.line_no, k.extracted_at, k.landed_at,
       'update_preimage', p.batch_id, p.landed_at
FROM p JOIN kept k ON k.id = p.id AND k.batch_id = p.prev_batch
UNION ALL
SELECT DISTINCT ON (source_file, line_no) {_BATCH_COLS}, 'insert', batch_id, landed_at
FROM housing_batches WHERE id IS NULL
"""

# Change rows without pre-images.
NET_CHANGES_SQL = f"SELECT * FROM ({BRONZE_FEED_SQL}) f WHERE _change_type <> 'update_preimage'"

# Change rows of versions after 20.
CHANGES_AFTER_20_SQL = f"SELECT * FROM ({BRONZE_FEED_SQL}) f WHERE _commit_version > 20"

# Change rows committed at or after 2024-03-20 00:00 UTC.
CHANGES_SINCE_SQL = (f"SELECT * FROM ({BRONZE_FEED_SQL}) f "
                     "WHERE _commit_timestamp >= TIMESTAMPTZ '2024-03-20 00:00:00+00'")
