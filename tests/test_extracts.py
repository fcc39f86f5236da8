import math

from pyspark.sql import functions as F

from stratum.sources.extracts import (
    accepted_rows, classify_lines, file_validation_summary, header_drift, rejected_lines,
)
from stratum.session import read_source

HEADER = "id,longitude,latitude,housing_median_age,total_rooms,total_bedrooms,population,households,median_income,median_house_value"


def lines_frame(spark, files):
    data = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def test_reading_rules(spark):
    # Invented extract files exercising each reading rule.
    files = {
        "a.csv": ["﻿" + HEADER + "\r",
                  "1,-120.5,35.0,20,100,20,50,10,3.5,100000\r",
                  "\r",
                  HEADER + "\r",
                  '2,-121.0,36.0,nan,100,20,"1,000",10,3.5,100000\r',
                  "3,-121.0,36.0,NaN, 100 ,,50,10,3.5,100000\r",
                  "x4,-121.0,36.0,1,100,20,50,10,3.5,100000\r",
                  "5,-121.0,36.0,1,100\r",
                  ",-122.0,37.0,1,100,20,50,10,3.5,200000\r"],
        "b.csv": ["LATITUDE, LONGITUDE, housing_median_age,total_rooms,total_bedrooms,population,households,median_house_value,ocean_distance_km",
                  "35.5,-118.0,10,1,1,1,1,90000,abc"],
    }
    classified = classify_lines(lines_frame(spark, files))
    status = {(r.file_name, r.line_no): (r._status, r.reason) for r in classified.collect()}
    assert status[("a.csv", 1)] == ("skipped", None)
    assert status[("a.csv", 3)] == ("skipped", None)
    assert status[("a.csv", 4)] == ("skipped", None)
    assert status[("a.csv", 5)] == ("rejected", "bad_number")
    assert status[("a.csv", 7)] == ("rejected", "bad_id")
    assert status[("a.csv", 8)] == ("rejected", "field_count")
    rows = {(r.file_name, r.line_no): r for r in accepted_rows(classified).collect()}
    assert rows[("a.csv", 2)].id == 1 and rows[("a.csv", 2)].median_house_value == 100000.0
    r6 = rows[("a.csv", 6)]
    assert math.isnan(r6.housing_median_age) and r6.total_rooms == 100.0 and r6.total_bedrooms is None
    assert rows[("a.csv", 9)].id is None
    b = rows[("b.csv", 2)]
    assert (b.latitude, b.longitude, b.median_income, b.id) == (35.5, -118.0, None, None)
    assert rejected_lines(classified).count() == 3


def test_header_drift(spark):
    files = {"r.csv": ["id,latitude,longitude,housing_median_age,total_rooms,total_bedrooms,population,households,median_house_value,median_income,extra"],
             "s.csv": [" ID , Longitude,latitude,housing_median_age,total_rooms,total_bedrooms,population,households,median_income,median_house_value"]}
    got = {r.file_name: (r.missing, r.unknown, r.reordered) for r in header_drift(lines_frame(spark, files)).collect()}
    assert got["r.csv"] == ([], ["extra"], True)
    assert got["s.csv"] == ([], [], False)


def test_lines_partition_into_accepted_rejected_skipped(spark, small):
    lines = read_source(spark, small, "extract_lines")
    summary = file_validation_summary(classify_lines(lines))
    assert summary.where("total_lines != accepted + rejected + skipped").count() == 0
    assert summary.agg(F.sum("total_lines")).first()[0] == lines.count()


def test_stray_quotes_and_very_many_quotes(spark):
    # Invented lines with quotes where none belong.
    row = "1,-120.5,35.0,20,100,20,50,10,3.5,100000"
    files = {"a.csv": [HEADER + ",remark", row + ',6" pipe', row[:-6] + '"100000,x', row + "," + '"' * 12000]}
    reasons = {r.line_no: (r._status, r.reason) for r in classify_lines(lines_frame(spark, files)).collect()}
    assert reasons[2] == ("accepted", None)
    assert reasons[3][0] == "rejected"
    assert reasons[4] == ("accepted", None)
