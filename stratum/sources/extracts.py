"""Reading uploaded CSV extracts from their raw lines.

Each uploaded file arrives as rows ``(file_name, line_no, line)``.  Line 1 is
the header; it names the columns (trimmed, case ignored, byte-order mark and
trailing carriage return ignored).  Every later line is classified:

* **skipped** - blank, or equal to line 1;
* **rejected** - ``field_count`` when its number of fields (commas outside
  double quotes) differs from the header's, ``bad_id`` when the id field is
  neither empty nor an integer, ``bad_number`` when a known measure field is
  not empty, ``nan`` (any case) or a decimal number;
* **accepted** - everything else, parsed under one fixed schema: ``id`` and
  the nine measures as doubles; measures the header lacks are null and
  unknown columns are ignored.

All of it is built-in column expressions (regex split, ``transform``,
``array_position``), so parsing runs inside whole-stage codegen.  The header
of each file is attached with :func:`lookup_join`, which broadcasts the
headers only after checking their size and otherwise salts the join, so one
huge file never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.compare import MEASURES
from stratum.operators.joins import lookup_join

STANDARD_COLUMNS = ("id", *MEASURES)

# Stands for a comma that separates fields while a line is split.
FIELD_END = "\u0001"
# Optional sign, digits, optional point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"

LANDING_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)
LANDING_COLUMNS = tuple(f.name for f in LANDING_SCHEMA.fields)

ACCEPTED, REJECTED, SKIPPED = "accepted", "rejected", "skipped"


def _strip_line(c: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(c, "\r$", ""), "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """Split on commas outside double quotes, in one pass over the line.

    Text after an odd number of quotes is quoted; a quote that is never closed
    quotes the rest of the line.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.translate(piece, ",", FIELD_END)).otherwise(piece))
    return F.split(F.array_join(pieces, '"'), FIELD_END, -1)


def read_uploads(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Lines ``(file_name, line_no, line)`` of the CSV files in an upload folder.

    The folder has one sub-folder ``file_name=<name>`` per file; with ``names``
    only those files are read.  A large file is read in splits.  Each row knows
    its split and its place there, so the numbers of rows in earlier splits
    give its line number.  There is one such number per split, so the lines
    themselves stay where they were read.
    """
    files = spark.read.schema("line string, file_name string").option("lineSep", "\n").text(folder)
    if names is not None:  # before rows are numbered, else every file would be read
        files = files.where(F.col("file_name").isin(names))
    raw = files.select("file_name", "line", F.col("_metadata.file_block_start").alias("_split"),
                       F.monotonically_increasing_id().alias("_place"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (raw.groupBy("file_name", "_split").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    return raw.join(F.broadcast(splits), ["file_name", "_split"]).select(
        "file_name", (F.col("_before") + F.col("_place") - F.col("_first") + 1).alias("line_no"), "line")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header text and its normalised column names."""
    text = _strip_line(F.col("line"))
    names = F.transform(F.split(text, ","), lambda x: F.lower(F.trim(x)))
    return lines.where(F.col("line_no") == 1).select(
        "file_name", text.alias("_header"), names.alias("_names"))


def _unquote(c: Column) -> Column:
    """Trim a field and remove one pair of surrounding double quotes."""
    return F.regexp_replace(F.trim(c), r'^"(.*)"$', "$1")


def _measure_ok(raw: Column) -> Column:
    return (raw.isNull() | (raw == "") | (F.lower(raw) == "nan") | raw.rlike(DECIMAL_TEXT))


def _measure_value(raw: Column) -> Column:
    return (F.when(raw.isNull() | (raw == ""), F.lit(None).cast("double"))
             .when(F.lower(raw) == "nan", F.lit(float("nan")))
             .otherwise(raw.try_cast("double")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``_status``, ``reason`` and the parsed landing columns.

    The split runs once per line; the classification is produced by an
    ``inline`` generator, which keeps later filters on ``_status`` above it
    instead of letting the optimizer re-expand the parse inside each filter.
    """
    headers = file_headers(lines)
    joined = lookup_join(lines, headers, ["file_name"], ["line_no"], "left")
    body = _strip_line(F.col("line"))
    split = joined.select("file_name", "line_no", "line", "_header", "_names",
                          body.alias("_body"), split_fields(body).alias("_fields"))
    fields, names = F.col("_fields"), F.col("_names")
    raw = split.select(
        "file_name", "line_no", "line", "_header", "_body",
        (F.size(fields) == F.size(names)).alias("_count_ok"),
        *[_unquote(F.get(fields, F.array_position(names, F.lit(c)).cast("int") - 1)).alias(f"_raw_{c}")
          for c in STANDARD_COLUMNS])
    raw_id = F.col("_raw_id")
    id_value = raw_id.try_cast("bigint")
    id_ok = raw_id.isNull() | (raw_id == "") | (raw_id.rlike(INTEGER_TEXT) & id_value.isNotNull())
    measures_ok = F.lit(True)
    for m in MEASURES:
        measures_ok = measures_ok & _measure_ok(F.col(f"_raw_{m}"))
    skipped = ((F.col("line_no") == 1) | (F.trim(F.col("_body")) == "")
               | (F.col("_body") == F.col("_header")))
    reason = (F.when(skipped, F.lit(None).cast("string"))
               .when(~F.col("_count_ok"), F.lit("field_count"))
               .when(~id_ok, F.lit("bad_id"))
               .when(~measures_ok, F.lit("bad_number")))
    status = (F.when(skipped, F.lit(SKIPPED))
               .when(reason.isNotNull(), F.lit(REJECTED))
               .otherwise(F.lit(ACCEPTED)))
    parsed = F.struct(
        status.alias("_status"), reason.alias("reason"),
        F.when(raw_id != "", id_value).alias("id"),
        *[_measure_value(F.col(f"_raw_{m}")).alias(m) for m in MEASURES])
    return raw.select("file_name", "line_no", "line", F.inline(F.array(parsed)))


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Landing rows under the fixed schema: one per accepted line."""
    return classified.where(F.col("_status") == ACCEPTED).select(*LANDING_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: every rejected line as stored, with its reason."""
    return classified.where(F.col("_status") == REJECTED).select(
        "file_name", "line_no", "line", "reason")


def file_validation_summary(classified: DataFrame) -> DataFrame:
    """Per file: total, accepted, rejected and skipped line counts."""
    s = F.col("_status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(s == ACCEPTED).alias("accepted"),
        F.count_if(s == REJECTED).alias("rejected"),
        F.count_if(s == SKIPPED).alias("skipped"))


def header_drift(lines: DataFrame) -> DataFrame:
    """Per file: standard columns missing, unknown names, and whether the
    standard columns present are out of standard order."""
    std = F.array(*[F.lit(c) for c in STANDARD_COLUMNS])
    names = F.col("_names")
    present_in_header_order = F.filter(names, lambda n: F.array_contains(std, n))
    present_in_standard_order = F.filter(std, lambda c: F.array_contains(names, c))
    return file_headers(lines).select(
        "file_name",
        F.filter(std, lambda c: ~F.array_contains(names, c)).alias("missing"),
        F.filter(names, lambda n: ~F.array_contains(std, n)).alias("unknown"),
        (present_in_header_order != present_in_standard_order).alias("reordered"))
