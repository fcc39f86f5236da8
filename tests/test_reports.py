from collections import defaultdict
from statistics import fmean

from stratum.plans import batches as B
from stratum.plans import county_report, register, rolling


def test_every_level_of_the_county_report_equals_a_recompute(spark, small):
    codes = {r.district_id: r.known_code for r in register.county_of(
        register.districts(spark, small), register.counties(spark, small)).collect()}
    groups = defaultdict(list)
    for row in B.final_silver(B.housing_batches(spark, small)).collect():
        place = {"county_code": codes.get(row.id) or "unknown", "california_region": row.california_region, "age": row.age}
        for level, columns in county_report.LEVELS.items():
            groups[(level, *(place[c] if c in columns else None for c in county_report.REPORT_KEYS[1:]))].append(row)

    def summary(rows):
        people, prices = ([r[c] for r in rows if r[c] is not None] for c in ("population", "median_house_value"))
        return len(rows), sum(people) if people else None, round(fmean(prices), 4) if prices else None

    got = {tuple(r)[:4]: (r.districts, r.s_population, r.m_median_house_value and round(r.m_median_house_value, 4))
           for r in county_report.county_report(spark, small).collect()}
    assert got == {group: summary(rows) for group, rows in groups.items()}


def test_rolling_profile_stays_within_its_error(spark, small, workdir):
    rows = B.housing_batches(spark, small)
    delivered = B.enrich_housing(B.deliveries(rows)).collect()
    got = rolling.rolling_week_profile(spark, small).collect()
    wanted = {(b, r.age, r.california_region) for r in delivered for b in range(r.batch_id, min(r.batch_id + 7, 31))}
    assert {tuple(r)[:3] for r in got} == wanted
    for report in got:
        window = [r for r in delivered if (r.age, r.california_region) == (report.age, report.california_region)
                  and report.batch_id - 7 < r.batch_id <= report.batch_id]
        exact = len({r.id for r in window if r.id is not None})
        assert abs(report.approx_districts - exact) <= max(1, 0.05 * exact)
        values = sorted(r.median_house_value for r in window if r.median_house_value is not None)
        ranks = [i for i, value in enumerate(values, 1) if value == report.approx_median]
        assert min(abs(rank - len(values) / 2) for rank in ranks) <= 0.02 * len(values) + 1 if values else report.approx_median is None
    rolling.add_summaries(rows.where("batch_id <= 2"), f"{workdir}/parts")
    rolling.add_summaries(rows, f"{workdir}/parts")
    assert spark.read.parquet(f"{workdir}/parts").count() == rolling.batch_summaries(rows).count()
