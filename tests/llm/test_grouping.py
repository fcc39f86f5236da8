import time

from pyspark.sql import functions as F

from stratum.llm.grouping import stored


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    before = shuffle_files()
    counts = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    for _ in range(50):
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert counts.count() == 10
