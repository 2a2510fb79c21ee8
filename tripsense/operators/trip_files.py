"""Line-level parsing of landing trip files: header layouts, quarantine and type inference.

Works directly on the delivered lines (file_name, line_no, line). A file's
header (its line 1, without byte-order mark or trailing carriage return)
decides the separator and field order; data lines are parsed with Spark's CSV
line parser (``from_csv``), which honours double quotes, and checked field by
field. Only the headers are joined back to the lines (one row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsense.functions.trip_time import trip_day
from tripsense.sources.landing import PRODUCTION_HEADER, TEST_HEADER, TRIP_COLUMNS

BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"
BAD_DISTANCE = "bad_distance"

# Ten positions: enough to tell exactly seven fields from more.
_WIDE = ", ".join(f"c{i} string" for i in range(1, 11))
# Field order of each layout, as positions of the seven trip columns.
_PRODUCTION_ORDER = [1, 2, 3, 4, 5, 6, 7]
_TEST_ORDER = [1, 2, 3, 4, 5, 7, 6]
_INT_TEXT = r"^-?\d+\z"
_DECIMAL_TEXT = r"^-?\d+(\.\d+)?\z"


def _strip_line(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def header_of(lines: DataFrame) -> DataFrame:
    """(file_name, layout) where layout is 'production', 'test' or NULL (unknown header)."""
    text = _strip_line(F.regexp_replace(F.col("line"), "^\ufeff", ""))
    layout = F.when(text == F.lit(PRODUCTION_HEADER), "production").when(text == F.lit(TEST_HEADER), "test")
    return lines.where(F.col("line_no") == 1).select("file_name", layout.alias("layout"))


def _fields(text: Column, sep: str) -> Column:
    """The line's first fields, unquoted (a doubled quote inside quotes is one quote)."""
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    return F.from_csv(text, _WIDE, options)


def _field_count(text: Column, sep: str) -> Column:
    """Number of fields: separators outside quoted fields, plus one."""
    quoted = f'(^|{sep})"(?:[^"]|"")*"(?={sep}|$)'
    return F.size(F.split(F.regexp_replace(text, quoted, "$1"), sep, -1))


def _int32(text: Column) -> Column:
    """Integer value of an optional minus sign and digits within 32 bits, else NULL."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its reason (NULL when loaded) and its parsed fields."""
    headers = header_of(lines)
    data = (
        lines.where(F.col("line_no") > 1)
        .withColumn("text", _strip_line(F.col("line")))
        .where(F.col("text") != "")
        .join(headers, "file_name", "left")
    )
    parsed = data.withColumn(
        "f",
        F.when(F.col("layout") == "production", _fields(F.col("text"), ";")).when(
            F.col("layout") == "test", _fields(F.col("text"), ",")
        ),
    )
    n_fields = F.when(F.col("layout") == "production", _field_count(F.col("text"), ";")).when(
        F.col("layout") == "test", _field_count(F.col("text"), ",")
    )
    with_count = parsed.withColumn("n_fields", n_fields)

    def pick(order: list[int], i: int) -> Column:
        return F.col(f"f.c{order[i]}")

    values = {
        name: F.when(F.col("layout") == "production", pick(_PRODUCTION_ORDER, i)).otherwise(pick(_TEST_ORDER, i))
        for i, name in enumerate(TRIP_COLUMNS)
    }
    raw = with_count.withColumns({f"raw_{k}": v for k, v in values.items()})
    dist_text = F.col("raw_distance")
    bad_distance = dist_text.isNotNull() & (dist_text != "") & _int32(dist_text).isNull()
    reason = (
        F.when(F.col("layout").isNull(), F.lit(BAD_HEADER))
        .when(F.col("n_fields") != 7, F.lit(FIELD_COUNT))
        .when(bad_distance, F.lit(BAD_DISTANCE))
    )
    staged = raw.withColumn("reason", reason)
    parsed_ok = F.col("reason").isNull() | (F.col("reason") == BAD_DISTANCE)

    def text_col(name: str) -> Column:
        v = F.col(f"raw_{name}")
        return F.when(parsed_ok & (v != ""), v)

    return staged.select(
        "file_name",
        "line_no",
        "reason",
        *[
            (F.when(F.col("reason").isNull(), _int32(dist_text)) if c == "distance" else text_col(c)).alias(c)
            for c in TRIP_COLUMNS
        ],
    )


def inferred_schema(lines: DataFrame) -> DataFrame:
    """Column types of production-layout files inferred from their values, one row per column.

    int when every non-empty value is an optional minus and digits within 32
    bits; bigint within 64 bits; double when every value is a decimal number;
    string otherwise or when no value exists.
    """
    headers = header_of(lines).where(F.col("layout") == "production").select("file_name")
    data = (
        lines.where(F.col("line_no") > 1)
        .join(headers, "file_name", "left_semi")
        .select(_strip_line(F.col("line")).alias("text"))
        .where(F.col("text") != "")
    )
    cells = data.select(F.posexplode(F.split(F.col("text"), ";")).alias("pos", "value")).where(
        (F.col("pos") < 7) & (F.col("value") != "")
    )
    stats = cells.groupBy("pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_int32(F.col("value")).isNotNull()).alias("n_int"),
        F.count_if(F.col("value").rlike(_INT_TEXT) & F.col("value").try_cast("bigint").isNotNull()).alias(
            "n_bigint"
        ),
        F.count_if(F.col("value").rlike(_DECIMAL_TEXT)).alias("n_double"),
    )
    names = F.split(F.lit(PRODUCTION_HEADER), ";")
    positions = lines.sparkSession.range(7).select(F.col("id").cast("int").alias("pos"))
    joined = positions.join(stats, "pos", "left")
    data_type = (
        F.when(F.col("n").isNull(), "string")
        .when(F.col("n_int") == F.col("n"), "int")
        .when(F.col("n_bigint") == F.col("n"), "bigint")
        .when(F.col("n_double") == F.col("n"), "double")
        .otherwise("string")
    )
    return joined.select(
        (F.col("pos") + 1).cast("int").alias("position"),
        F.element_at(names, F.col("pos") + 1).alias("column_name"),
        data_type.alias("data_type"),
    )


def late_file_report(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per delivered file: loaded lines, span of trip days, and how late it arrived."""
    loaded = quarantine(lines).where(F.col("reason").isNull()).select(
        "file_name", trip_day("start_text").alias("trip_date")
    )
    per_file = loaded.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("trip_date").alias("first_day"),
        F.max("trip_date").alias("last_day"),
    )
    files = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    lag = F.datediff(F.to_date("arrived_at"), F.col("last_day"))
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        "arrived_at",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        "first_day",
        "last_day",
        lag.cast("int").alias("lag_days"),
        F.coalesce(lag > late_after_days, F.lit(False)).alias("late"),
    )
