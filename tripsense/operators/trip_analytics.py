"""Trip-log analytics: parsing views, quality checks, rollups and rankings.

Every operator is a DataFrame -> DataFrame function over the raw trip table.
Aggregations go through Spark's partial (map-side) aggregation before any
shuffle, so a hot origin or day costs one pre-aggregated row per task rather
than its raw rows. Rankings use ``row_number() <= k`` filters, which Spark
turns into a per-task group limit before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsense.functions.labels import BUSINESS, MEETING, PERSONAL, fold_text, label_flag, other_label_flag
from tripsense.functions.trip_time import month_start, parse_trip_time, trip_day
from tripsense.functions.zoneless import whole_minutes_between

TRIP_COLUMNS = ["start_text", "end_text", "category", "origin", "destination", "distance", "purpose"]


def with_times(trips: DataFrame) -> DataFrame:
    """Add start_at, end_at (timestamp_ntz) and trip_date parsed from the texts.

    The times come out of a generator, past which no filter moves; otherwise a filter would parse
    the texts anew for each mention of a time.
    """
    times = F.struct(parse_trip_time("start_text").alias("start_at"), parse_trip_time("end_text").alias("end_at"))
    return trips.select("*", F.inline(F.array(times))).withColumn("trip_date", F.to_date("start_at"))


def time_parse(trips: DataFrame) -> DataFrame:
    """Start and end texts with their parsed timestamps and the trip day."""
    return with_times(trips.select("start_text", "end_text")).select(
        "start_text", "end_text", "start_at", "end_at", "trip_date"
    )


def label_flags(trips: DataFrame) -> DataFrame:
    """0/1 flags for business, personal, meeting and other-purpose labels (exact match)."""
    return trips.select(
        "category",
        "purpose",
        label_flag("category", BUSINESS).alias("is_business"),
        label_flag("category", PERSONAL).alias("is_personal"),
        label_flag("purpose", MEETING).alias("is_meeting"),
        other_label_flag("purpose", MEETING).alias("is_other_purpose"),
    )


def _dated(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_date", trip_day("start_text")).where(F.col("trip_date").isNotNull())


def monthly_category_summary(trips: DataFrame) -> DataFrame:
    """Per (month, category as stored): rows, rows with distance, total and mean distance."""
    return (
        _dated(trips)
        .groupBy(month_start("trip_date").alias("month"), "category")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("distance").alias("n_with_distance"),
            F.sum("distance").cast("bigint").alias("total_distance"),
            F.avg("distance").alias("avg_distance"),
        )
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Per (origin, destination): rows, total distance and distinct trip days.

    Two-level aggregation (pair and day, then pair) replaces a distinct count,
    keeping both shuffles map-side combined.
    """
    per_day = (
        trips.withColumn("trip_date", trip_day("start_text"))
        .groupBy("origin", "destination", "trip_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("dist"))
    )
    return per_day.groupBy("origin", "destination").agg(
        F.sum("n").cast("bigint").alias("n_trips"),
        F.sum("dist").cast("bigint").alias("total_distance"),
        F.count("trip_date").cast("bigint").alias("n_days"),
    )


def top_routes_monthly(trips: DataFrame, k: int = 10) -> DataFrame:
    """For each month the ``k`` most frequent (origin, destination) pairs."""
    pairs = (
        _dated(trips)
        .where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy(month_start("trip_date").alias("month"), "origin", "destination")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("n_trips"), "origin", "destination")
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "origin", "destination", "n_trips")
    )


def _minutes(start: Column, end: Column) -> Column:
    return whole_minutes_between(start, end)


def duration_stats(trips: DataFrame) -> DataFrame:
    """Per category: rows, timed rows, mean and max duration in minutes, end-before-start rows."""
    t = with_times(trips.select("start_text", "end_text", "category"))
    both = F.col("start_at").isNotNull() & F.col("end_at").isNotNull()
    timed = both & (F.col("end_at") >= F.col("start_at"))
    minutes = F.when(timed, _minutes(F.col("start_at"), F.col("end_at")))
    return t.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(timed).alias("n_timed"),
        F.avg(minutes).alias("avg_minutes"),
        F.max(minutes).cast("bigint").alias("max_minutes"),
        F.count_if(both & (F.col("end_at") < F.col("start_at"))).alias("n_end_before_start"),
    )


def speed_outliers(trips: DataFrame, max_speed: float = 150.0) -> DataFrame:
    """Rows whose distance per hour exceeds ``max_speed`` or whose distance is negative."""
    t = with_times(trips)
    candidates = t.where(
        F.col("start_at").isNotNull()
        & F.col("end_at").isNotNull()
        & (F.col("end_at") > F.col("start_at"))
        & F.col("distance").isNotNull()
    ).withColumn("minutes", _minutes(F.col("start_at"), F.col("end_at")).cast("bigint"))
    speed = F.col("distance").cast("double") * 60.0 / F.col("minutes").cast("double")
    return (
        candidates.withColumn("speed", speed)
        .where((F.col("speed") > max_speed) | (F.col("distance") < 0))
        .select(*TRIP_COLUMNS, "start_at", "minutes", "speed")
    )


QUALITY_CHECKS = [
    "total_rows",
    "start_unparsed",
    "end_unparsed",
    "end_before_start",
    "category_unknown",
    "purpose_null",
    "distance_null",
    "distance_not_positive",
    "origin_null",
    "destination_null",
    "repeated_rows",
]


def quality_report(trips: DataFrame) -> DataFrame:
    """Rows failing each data-quality check, as (check_name, n_rows), all checks present.

    Rows are first collapsed to distinct rows with their multiplicity (one
    partially aggregated shuffle); every check is a function of the row, so it
    is weighted by the multiplicity, and ``repeated_rows`` is the excess.
    """
    distinct = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    t = with_times(distinct)
    n = F.col("n")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    cat = F.col("category")
    checks = {
        "total_rows": F.sum(n),
        "start_unparsed": weighted(F.col("start_at").isNull()),
        "end_unparsed": weighted(F.col("end_at").isNull()),
        "end_before_start": weighted(F.col("end_at") < F.col("start_at")),
        "category_unknown": weighted(cat.isNull() | ~cat.isin(BUSINESS, PERSONAL)),
        "purpose_null": weighted(F.col("purpose").isNull()),
        "distance_null": weighted(F.col("distance").isNull()),
        "distance_not_positive": weighted(F.col("distance") <= 0),
        "origin_null": weighted(F.col("origin").isNull()),
        "destination_null": weighted(F.col("destination").isNull()),
        "repeated_rows": F.sum(n - 1),
    }
    totals = t.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(k) for k, c in checks.items()])
    pairs = ", ".join(f"'{k}', `{k}`" for k in QUALITY_CHECKS)
    return totals.selectExpr(f"stack({len(QUALITY_CHECKS)}, {pairs}) as (check_name, n_rows)")


def duplicate_rows(trips: DataFrame) -> DataFrame:
    """Distinct full rows occurring at least twice, with their number of copies."""
    return (
        trips.groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def spelling_groups(values: DataFrame, value_col: str, key_col: str, group_cols: list[str]) -> DataFrame:
    """Group exact texts by their folded key.

    ``values`` holds one row per occurrence. Result: one row per distinct text
    with its folded key, occurrence count and the number of distinct texts
    sharing the key (within ``group_cols``).
    """
    counted = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = counted.withColumn(key_col, fold_text(value_col))
    variants = keyed.groupBy(*group_cols, key_col).agg(F.count(F.lit(1)).cast("int").alias("n_variants"))
    return keyed.join(variants, [*group_cols, key_col])


def label_spellings(trips: DataFrame) -> DataFrame:
    """Spellings of category and purpose labels grouped by their folded form."""
    values = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("category").alias("field"), F.col("category").alias("variant")),
                F.struct(F.lit("purpose").alias("field"), F.col("purpose").alias("variant")),
            )
        ).alias("v")
    ).select("v.field", "v.variant").where(F.col("variant").isNotNull())
    return spelling_groups(values, "variant", "canonical", ["field"]).select(
        "field", "variant", "canonical", F.col("n_rows").cast("bigint"), "n_variants"
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean distance by ISO weekday (1 = Monday) and hour of start."""
    t = trips.select(parse_trip_time("start_text").alias("start_at"), "distance").where(
        F.col("start_at").isNotNull()
    )
    return t.groupBy(
        (F.weekday(F.to_date("start_at")) + 1).cast("int").alias("weekday"),
        F.hour("start_at").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.avg("distance").alias("avg_distance"))


def daily_counts(trips: DataFrame) -> DataFrame:
    """Rows per non-NULL trip day."""
    return _dated(trips).groupBy("trip_date").agg(F.count(F.lit(1)).alias("n_trips"))


def daily_moving_average(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily trip counts over calendar days (gaps count 0).

    Each day's count is spread to the ``days`` days whose window contains it
    and summed there: a shuffle on the day key instead of one global window.
    """
    counts = daily_counts(trips)
    spread = counts.select(
        F.explode(F.sequence(F.col("trip_date"), F.date_add("trip_date", days - 1))).alias("trip_date"),
        "n_trips",
    )
    window_sums = spread.groupBy("trip_date").agg(F.sum("n_trips").alias("window_sum"))
    return counts.join(window_sums, "trip_date").select(
        "trip_date",
        F.col("n_trips").cast("bigint"),
        (F.col("window_sum") / F.lit(float(days))).alias("avg_7d"),
    )


def cumulative_distance(trips: DataFrame) -> DataFrame:
    """Daily distance with month-to-date and year-to-date running totals.

    The running sums run over the daily rows, partitioned by month and year: at
    most 366 rows per window partition whatever the data volume.
    """
    per_day = (
        _dated(trips)
        .where(F.col("distance").isNotNull())
        .groupBy("trip_date")
        .agg(F.sum("distance").cast("bigint").alias("day_distance"))
    )
    upto = Window.unboundedPreceding
    by_month = Window.partitionBy(month_start("trip_date")).orderBy("trip_date").rowsBetween(upto, 0)
    by_year = Window.partitionBy(F.year("trip_date")).orderBy("trip_date").rowsBetween(upto, 0)
    return per_day.select(
        "trip_date",
        "day_distance",
        F.sum("day_distance").over(by_month).cast("bigint").alias("month_to_date"),
        F.sum("day_distance").over(by_year).cast("bigint").alias("year_to_date"),
    )


def category_rollup(trips: DataFrame) -> DataFrame:
    """Counts and distance per (month, category), per month and in total (ROLLUP)."""
    t = _dated(trips).withColumn("month", month_start("trip_date"))
    rolled = t.rollup("month", "category").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("distance").cast("bigint").alias("total_distance"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "month_category").when(F.col("gid") == 1, "month").otherwise("total")
    )
    return rolled.select(level.alias("level"), "month", "category", "n_trips", "total_distance")


def origin_relative_distance(trips: DataFrame) -> DataFrame:
    """Each trip's distance against the mean distance of its origin.

    The per-origin means are a partial aggregate joined back on origin; at run
    time adaptive execution broadcasts them when they are small and otherwise
    splits a hot origin's partition (skew join), so no origin lands in one task.
    """
    rows = trips.select("origin", "distance").where(F.col("origin").isNotNull())
    means = rows.groupBy("origin").agg(F.avg("distance").alias("origin_avg"))
    return (
        rows.where(F.col("distance").isNotNull())
        .join(means, "origin")
        .select(
            "origin",
            "distance",
            "origin_avg",
            (F.col("distance") - F.col("origin_avg")).alias("delta"),
        )
    )


def distance_quantiles_approx(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: exact row count and approximate median and 90th percentile of distance."""
    t = _dated(trips).where(F.col("distance").isNotNull())
    q = F.percentile_approx("distance", [0.5, 0.9], accuracy)
    return (
        t.groupBy("trip_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "trip_date",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def distinct_origins_approx(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct origin texts."""
    return (
        _dated(trips)
        .groupBy(month_start("trip_date").alias("month"))
        .agg(F.approx_count_distinct("origin", rsd).cast("bigint").alias("n_origins_approx"))
    )
