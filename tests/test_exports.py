import math
import statistics

import pytest
from pyspark.errors import AnalysisException

from stratum.functions.compare import MEASURES
from stratum.operators.joins import remove_sensitive
from stratum.sources.files import export_parquet, overwrite_parquet


def test_export_refuses_an_existing_path(spark, workdir):
    export_parquet(spark.range(3), workdir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_parquet(spark.range(5), workdir)
    assert spark.read.parquet(workdir).count() == 3
    overwrite_parquet(spark.range(5), workdir)
    assert spark.read.parquet(workdir).count() == 5


def test_sensitive_columns_go_and_unknown_names_raise(spark):
    frame = spark.createDataFrame([(1, "a", "b")], "id int, Phone string, city string")
    assert remove_sensitive(frame, ["phone"]).columns == ["id", "city"]
    with pytest.raises(ValueError, match="fone"):
        remove_sensitive(frame, ["phone", "fone"])
