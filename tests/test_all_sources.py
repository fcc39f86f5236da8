import math

from pyspark.sql import functions as F

from stratum.functions.compare import MEASURES
from stratum.plans import operations, register
from stratum.plans import batches as B
from stratum.session import read_source


def values(row):
    return tuple(str(row[m]) for m in MEASURES)


def test_corrections_show_late_and_withdrawn_rows(spark, small):
    rows = B.housing_batches(spark, small)
    for job, batch, without in ((operations.late_batch_corrections, 12, False), (operations.withdrawn_batch_corrections, 15, True)):
        before = B.final_bronze(rows if without else rows.where(F.col("batch_id") != batch))
        after = B.final_bronze(rows.where(F.col("batch_id") != batch) if without else rows)
        changes = job(spark, small)
        gone = changes.where("_change_type in ('delete', 'update_preimage')").drop("_change_type")
        new = changes.where("_change_type in ('insert', 'update_postimage')").drop("_change_type")
        assert before.exceptAll(after).exceptAll(gone).isEmpty() and gone.exceptAll(before.exceptAll(after)).isEmpty()
        assert after.exceptAll(before).exceptAll(new).isEmpty() and new.exceptAll(after.exceptAll(before)).isEmpty()


def test_nearest_seat_equals_a_search_of_all(spark, small):
    seats = register.counties(spark, small).collect()
    places = [(1, -119.0, 36.0), (2, float("nan"), 36.0), (3, None, 1.0), (4, -181.0, 0.0), (5, 0.0, 90.0), (6, 10.0, -50.0)]
    found = register.nearest_seat(spark.createDataFrame(places, "id long, longitude double, latitude double"),
                                  register.counties(spark, small)).collect()

    def distance(place, seat):
        a, b, c, d = map(math.radians, (place[1], place[2], seat.seat_longitude, seat.seat_latitude))
        return 6371 * math.acos(min(1, math.sin(b) * math.sin(d) + math.cos(b) * math.cos(d) * math.cos(a - c)))

    for place, row in zip(places, sorted(found)):
        if place[0] in (2, 3, 4):
            assert (row.county_code, row.distance_km) == (None, None)
        else:
            best = min((distance(place, seat), seat.county_code) for seat in seats)
            assert abs(row.distance_km - best[0]) < 0.01 and row.county_code == best[1]
    assigned = register.assign_nearest_county(spark, small)
    without = register.county_population_summary(spark, small).where("county_code is null").first().districts
    assert assigned.count() == without
