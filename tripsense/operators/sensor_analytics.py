"""Sensor analytics over messages, stored readings and accepted readings.

Per-location sequences (gaps, sessions) are not computed with one window per
location, which would put a busy location's whole history in one task.
Instead readings are first reduced to fixed time buckets per location (min,
max, count per bucket, partially aggregated), and the window runs over the
buckets, whose number per location is bounded by the calendar span, not by
the data volume. A bucket as wide as the gap threshold cannot hide a gap or a
session break inside itself, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsense.functions import sensor_json as sj
from tripsense.functions.zoneless import epoch_micros, micros_between
from tripsense.operators.sensor_ingest import ARRIVAL
from tripsense.operators.trip_analytics import spelling_groups

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


def _micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp (no time zone involved)."""
    return epoch_micros(ts)


def _object_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is one JSON object with names unique ignoring case, decoded."""
    return sj.with_decoded_payload(messages).where(F.col("fields").isNotNull())


def uuid_normalize(messages: DataFrame) -> DataFrame:
    """Distinct raw sensor_id texts with their canonical spelling (or NULL) and message count."""
    ids = _object_messages(messages).select(sj.string_value(F.col("f_sensor_id")).alias("raw_id"))
    return (
        ids.where(F.col("raw_id").isNotNull())
        .groupBy("raw_id")
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .select("raw_id", sj.canonical_uuid(F.col("raw_id")).alias("canonical_id"), "n_messages")
    )


def time_parse(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reading time text of each message and its parsed zoneless timestamp (plus ``keep`` columns)."""
    d = _object_messages(messages).withColumn("data_hora", sj.string_value(F.col("f_observed")))
    return d.where(F.col("data_hora").isNotNull()).select(
        "topic_partition",
        "msg_offset",
        *keep,
        "data_hora",
        sj.parse_iso_time(F.col("data_hora")).alias("observed_at"),
    )


CONTRACT_RULES = [
    "keys",
    "sensor_id_type",
    "temperatura_type",
    "umidade_type",
    "data_hora_type",
    "localizacao_type",
    "temperature_range",
    "humidity_range",
]


def contract_report(
    messages: DataFrame,
    temperature_range: tuple[float, float] = (12.0, 40.0),
    humidity_range: tuple[float, float] = (20.0, 80.0),
) -> DataFrame:
    """Payloads breaking the reading contract, per rule (field set, types, ranges). Drops nothing.

    Names are exact here (case-sensitive), unlike ingestion.
    """
    keys = sj.payload_keys("payload")
    parsed = sj.exact_fields("payload")
    objs = messages.select(keys.alias("keys"), parsed.alias("v")).where(F.col("keys").isNotNull())

    def field(name: str) -> Column:
        return F.col("v")[name]

    def present(name: str) -> Column:
        return F.array_contains(F.col("keys"), F.lit(name))

    def not_string(name: str) -> Column:
        return present(name) & ~F.coalesce(sj.is_json_string(field(name)), F.lit(False))

    def not_number(name: str) -> Column:
        return present(name) & ~F.coalesce(sj.is_json_number(field(name)), F.lit(False))

    def out_of(name: str, lo: float, hi: float) -> Column:
        value = F.when(sj.is_json_number(field(name)), F.try_variant_get(field(name), "$", "double"))
        return present(name) & ~value.between(lo, hi)

    expected = F.array(*[F.lit(f) for f in sorted(sj.FIELDS)])
    rules = {
        "keys": F.array_sort(F.array_distinct(F.col("keys"))) != expected,
        "sensor_id_type": not_string(sj.SENSOR_ID),
        "temperatura_type": not_number(sj.TEMPERATURE),
        "umidade_type": not_number(sj.HUMIDITY),
        "data_hora_type": not_string(sj.OBSERVED),
        "localizacao_type": not_string(sj.LOCATION),
        "temperature_range": out_of(sj.TEMPERATURE, *temperature_range),
        "humidity_range": out_of(sj.HUMIDITY, *humidity_range),
    }
    totals = objs.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in rules.items()])
    pairs = ", ".join(f"'{k}', `{k}`" for k in CONTRACT_RULES)
    return totals.selectExpr(f"stack({len(CONTRACT_RULES)}, {pairs}) as (rule, n_messages)")


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, publish time range."""
    return (
        messages.groupBy("topic_partition")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
        )
        .select(
            "topic_partition",
            "n_messages",
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_messages")).alias("n_missing"),
            "first_published_at",
            "last_published_at",
        )
    )


def lateness_report(messages: DataFrame) -> DataFrame:
    """Per publish day: how far reading times trail or lead the broker's append time."""
    timed = time_parse(messages, keep=("published_at",)).where(F.col("observed_at").isNotNull())
    lag = micros_between(F.col("observed_at"), F.col("published_at"))
    return (
        timed.withColumn("lag", lag)
        .groupBy(F.to_date("published_at").alias("publish_date"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(F.col("lag") > _MICROS_PER_HOUR).alias("n_late"),
            F.count_if(F.col("lag") > 24 * _MICROS_PER_HOUR).alias("n_very_late"),
            F.count_if(F.col("lag") < 0).alias("n_future"),
            F.call_function("div", F.max("lag"), F.lit(_MICROS_PER_SECOND)).cast("bigint").alias(
                "max_lag_seconds"
            ),
        )
    )


def distinct_keys_approx(decoded: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per publish day: HyperLogLog++ estimate of distinct keys among valid messages.

    Validity gates the aggregated values (see ``first_write_wins``); days with
    no valid message are dropped on the aggregate's output.
    """
    valid = F.col("reason").isNull()
    return (
        decoded.groupBy(F.to_date("published_at").alias("publish_date"))
        .agg(
            F.approx_count_distinct(F.when(valid, F.col("sensor_id")), rsd).cast("bigint").alias("n_keys_approx"),
            F.count_if(valid).alias("n_valid"),
        )
        .where(F.col("n_valid") > 0)
        .select("publish_date", "n_keys_approx")
    )


def key_frequency(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys arriving in two or more valid messages, with spellings, time span and stored flag."""
    valid = F.col("reason").isNull()
    per_key = (
        decoded.groupBy("sensor_id")
        .agg(
            F.count_if(valid).alias("n_messages"),
            F.count_distinct(F.when(valid, F.col("raw_id"))).alias("n_spellings"),
            F.min(F.when(valid, F.col("published_at"))).alias("first_published_at"),
            F.max(F.when(valid, F.col("published_at"))).alias("last_published_at"),
        )
        .where(F.col("n_messages") >= 2)
    )
    known = stored.select("sensor_id", F.lit(True).alias("stored_before"))
    return per_key.join(known, "sensor_id", "left").select(
        "sensor_id",
        "n_messages",
        "n_spellings",
        "first_published_at",
        "last_published_at",
        F.coalesce("stored_before", F.lit(False)).alias("stored_before"),
    )


def resend_report(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once, byte for byte, with their first arrival."""
    return (
        messages.groupBy("payload")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min(F.struct(*ARRIVAL)).alias("first"),
            F.max("published_at").alias("last_published_at"),
        )
        .where(F.col("n_copies") >= 2)
        .select(
            "payload",
            "n_copies",
            F.col("first.topic_partition").alias("first_partition"),
            F.col("first.msg_offset").alias("first_offset"),
            "last_published_at",
        )
    )


def location_spellings(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Location texts of stored readings and messages grouped by their folded form."""
    from_store = stored.select(F.col("location")).where(F.col("location").isNotNull())
    from_messages = (
        messages.select(sj.payload_keys("payload").alias("keys"), sj.location_text("payload").alias("location"))
        .where(F.col("keys").isNotNull() & F.col("location").isNotNull())
        .select("location")
    )
    return spelling_groups(from_store.unionAll(from_messages), "location", "folded", []).select(
        "location", "folded", F.col("n_rows").cast("bigint"), "n_variants"
    )


def top_locations(accepted: DataFrame, k: int = 10) -> DataFrame:
    """For each month, the ``k`` locations with most accepted readings."""
    counts = (
        accepted.where(F.col("observed_at").isNotNull() & F.col("location").isNotNull())
        .groupBy(F.trunc(F.to_date("observed_at"), "month").alias("month"), "location")
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("n_readings"), "location")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "location", "n_readings")
    )


def location_daily_stats(stored: DataFrame) -> DataFrame:
    """Per (location, day): readings and temperature / humidity statistics."""
    return (
        stored.where(F.col("observed_at").isNotNull())
        .groupBy("location", F.to_date("observed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count("temperature").alias("n_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
        )
    )


def zscore_anomalies(stored: DataFrame, threshold: float = 3.0, min_readings: int = 10) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their location mean."""
    temps = stored.where(F.col("location").isNotNull() & F.col("temperature").isNotNull())
    stats = (
        temps.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("temperature").alias("m"),
            F.stddev_pop("temperature").alias("s"),
        )
        .where((F.col("n") >= min_readings) & (F.col("s") > 0))
    )
    z = (F.col("temperature") - F.col("m")) / F.col("s")
    return (
        temps.join(stats, "location")
        .where(F.abs(F.col("temperature") - F.col("m")) > threshold * F.col("s"))
        .select("sensor_id", "location", "temperature", z.alias("z"))
    )


def latest_by_location(stored: DataFrame) -> DataFrame:
    """Latest reading per location (ties: smallest sensor_id), in one partial aggregation.

    ``min`` over (minus reading time, sensor_id, ...) picks the latest time first
    and the smallest key among ties.
    """
    rows = stored.where(F.col("location").isNotNull() & F.col("observed_at").isNotNull())
    best = rows.groupBy("location").agg(
        F.min(
            F.struct(
                (-_micros(F.col("observed_at"))).alias("neg_time"),
                "sensor_id",
                "observed_at",
                "temperature",
                "humidity",
            )
        ).alias("b")
    )
    return best.select(
        "location",
        F.col("b.sensor_id").alias("sensor_id"),
        F.col("b.observed_at").alias("observed_at"),
        F.col("b.temperature").alias("temperature"),
        F.col("b.humidity").alias("humidity"),
    )


def temperature_quantiles_approx(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per location: exact count and approximate median and 95th percentile of temperature."""
    return (
        stored.where(F.col("location").isNotNull() & F.col("temperature").isNotNull())
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("temperature", [0.5, 0.95], accuracy).alias("q"),
        )
        .select("location", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def temp_humidity_correlation(stored: DataFrame, min_rows: int = 3) -> DataFrame:
    """Pearson correlation of temperature and humidity per location."""
    return (
        stored.where(
            F.col("location").isNotNull() & F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
        )
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.corr("temperature", "humidity").alias("correlation"),
            F.var_pop("temperature").alias("vt"),
            F.var_pop("humidity").alias("vh"),
        )
        .where((F.col("n") >= min_rows) & (F.col("vt") > 0) & (F.col("vh") > 0))
        .select("location", "n", "correlation")
    )


def _bucketed(rows: DataFrame, time_col: str, bucket_micros: int) -> DataFrame:
    """Per (location, time bucket): first and last time and count."""
    return rows.groupBy("location", F.floor(_micros(F.col(time_col)) / bucket_micros).alias("bucket")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count(F.lit(1)).alias("n"),
    )


def gap_detection(stored: DataFrame, hours: float = 6.0) -> DataFrame:
    """Gaps of more than ``hours`` between consecutive distinct reading times of a location."""
    limit = int(hours * _MICROS_PER_HOUR)
    rows = stored.where(F.col("location").isNotNull() & F.col("observed_at").isNotNull())
    buckets = _bucketed(rows, "observed_at", limit)
    w = Window.partitionBy("location").orderBy("bucket")
    pairs = buckets.select(
        "location",
        F.lag("last_at").over(w).alias("gap_start"),
        F.col("first_at").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    span = micros_between(F.col("gap_start"), F.col("gap_end"))
    return pairs.where(span > limit).select(
        "location", "gap_start", "gap_end", (span / F.lit(float(_MICROS_PER_HOUR))).alias("gap_hours")
    )


def activity_sessions(readings: DataFrame, minutes: int = 30) -> DataFrame:
    """Sessions per location: maximal runs with at most ``minutes`` between consecutive readings."""
    limit = minutes * 60 * _MICROS_PER_SECOND
    rows = readings.where(F.col("location").isNotNull() & F.col("observed_at").isNotNull())
    buckets = _bucketed(rows, "observed_at", limit)
    w = Window.partitionBy("location").orderBy("bucket")
    gap = micros_between(F.lag("last_at").over(w), F.col("first_at"))
    starts = buckets.withColumn("new_session", F.when(gap.isNull() | (gap > limit), 1).otherwise(0))
    numbered = starts.withColumn(
        "session", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("location", "session").agg(
        F.min("first_at").alias("session_start"),
        (F.max("last_at") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("session_end"),
        F.sum("n").cast("bigint").alias("n_readings"),
    ).select("location", "session_start", "session_end", "n_readings")
