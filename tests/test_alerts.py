from datetime import datetime, timedelta

from stratum.streaming.alerts import changes_with_followups, silent_districts, store_arrived

START = datetime(2024, 3, 1, 12)
LANDED = "id long, batch_id long, landed_at timestamp"
RESPONSES = "response_id long, received_at timestamp, http_status int, body string"
CHANGES = ("id long, _change_type string, _commit_timestamp timestamp, batch_id long, "
           "population double, median_house_value double")


def arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def incoming(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_silence_is_reported_once_also_after_a_restart(spark, workdir):
    def day(number, seconds=0):
        return START + timedelta(days=number, seconds=seconds)

    def alerts():
        stream = silent_districts(incoming(spark, LANDED, f"{workdir}/in"))
        found = store_arrived(stream, f"{workdir}/out", f"{workdir}/progress").collect()
        return sorted((row.id, (row.last_landed_at - START).days, row.last_batch_id) for row in found)

    arrive(spark, [(1, 1, day(0)), (1, 2, day(0)), (1, 2, day(0)), (2, 1, day(0)), (3, 1, day(0)), (None, 1, day(0))],
           LANDED, f"{workdir}/in")
    assert alerts() == []
    arrive(spark, [(2, 3, day(7))], LANDED, f"{workdir}/in")  # exactly seven days are no silence yet
    assert alerts() == []
    arrive(spark, [(None, 4, day(7, 1))], LANDED, f"{workdir}/in")  # a row without an id moves the time on
    assert alerts() == [(1, 0, 2), (3, 0, 1)]
    arrive(spark, [(1, 5, day(8))], LANDED, f"{workdir}/in")
    arrive(spark, [(3, 6, day(20))], LANDED, f"{workdir}/in")
    assert alerts() == [(1, 0, 2), (1, 8, 5), (2, 7, 3), (3, 0, 1)]
    assert alerts() == [(1, 0, 2), (1, 8, 5), (2, 7, 3), (3, 0, 1)]


def test_followups_wait_for_both_streams(spark, workdir):
    def hour(number, seconds=0):
        return START + timedelta(hours=number, seconds=seconds)

    def response(number, at, *districts):  # made-up API bodies
        records = ",".join('{"district_id":%d,"op":"upsert","attributes":{"population":5}}' % d for d in districts)
        return number, at, 200, '{"data":[%s]}' % records

    def report():
        stream = changes_with_followups(incoming(spark, RESPONSES, f"{workdir}/api"),
                                        incoming(spark, CHANGES, f"{workdir}/bronze"))
        found = store_arrived(stream, f"{workdir}/out", f"{workdir}/progress").collect()
        return sorted((row.response_id, row.district_id, row.batch_id or 0) for row in found)

    def commit(batch, at, *ids):
        arrive(spark, [(i, kind, at, batch, 1.0, 2.0) for i in ids for kind in ("update_preimage", "update_postimage")],
               CHANGES, f"{workdir}/bronze")

    arrive(spark, [response(1, hour(0), 1, 2, 3)], RESPONSES, f"{workdir}/api")
    commit(1, hour(0), 1, 9)
    assert report() == [(1, 1, 1)]
    commit(2, hour(24), 1, 2)  # 24 hours later is too late to match
    arrive(spark, [response(2, hour(23), 9), (3, hour(24), 429, "")], RESPONSES, f"{workdir}/api")
    assert report() == [(1, 1, 1)]
    commit(3, hour(24, 1), None)
    assert report() == [(1, 1, 1)]  # the API may still be behind
    arrive(spark, [(4, hour(24, 1), 429, "")], RESPONSES, f"{workdir}/api")  # a failed response moves the time on too
    commit(3, hour(24, 2), None)
    assert report() == [(1, 1, 1), (1, 2, 0), (1, 3, 0)]
    commit(4, hour(40), 9)
    assert report() == [(1, 1, 1), (1, 2, 0), (1, 3, 0), (2, 9, 4)]
