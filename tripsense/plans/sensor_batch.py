"""Sensor jobs over the message topic and the stored readings table, as batch queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsense.operators import sensor_analytics as sa
from tripsense.operators import sensor_ingest as si
from tripsense.operators.series import daily_series
from tripsense.session import new_work_dir
from tripsense.sources.inputs import sensor_messages, sensor_readings
from tripsense.sources.tables import read_batches, write_batch

REJECT_SCHEMA = "topic_partition int, msg_offset bigint, published_at timestamp_ntz, payload string, reason string"


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.decode_messages(sensor_messages(spark, data_dir))


def sensor_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reading columns decoded from each payload."""
    return si.json_decode(sensor_messages(spark, data_dir))


def sensor_message_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """First reason each message cannot be stored, or NULL."""
    return si.validate(sensor_messages(spark, data_dir))


def sensor_uuid_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sensor key texts with their canonical spelling."""
    return sa.uuid_normalize(sensor_messages(spark, data_dir))


def sensor_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading time texts parsed to zoneless timestamps."""
    return sa.time_parse(sensor_messages(spark, data_dir))


def sensor_first_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that become stored readings when the whole topic is one batch."""
    return si.first_write_wins(_decoded(spark, data_dir), sensor_readings(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = _decoded(spark, data_dir)
    winners = si.first_write_wins(decoded, sensor_readings(spark, data_dir))
    return si.classify(decoded, winners)


def sensor_reject_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages set aside with their reason, written to a rejects table and read back.

    The rejects are written as batch 0 of a batch-partitioned table; writing
    the batch again (a replay) replaces the partition instead of adding rows.
    """
    rejects_path = new_work_dir(spark, "sensor-rejects")
    write_batch(si.rejects(_classified(spark, data_dir)), rejects_path, 0)
    return read_batches(spark, rejects_path, REJECT_SCHEMA).drop("batch_id")


def sensor_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per outcome: stored or each reject reason."""
    return si.outcome_counts(si.daily_outcomes(_decoded(spark, data_dir), sensor_readings(spark, data_dir)))


def sensor_reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per publish day and reason, to watch the feed's quality over time."""
    return si.reject_reasons_daily(si.daily_outcomes(_decoded(spark, data_dir), sensor_readings(spark, data_dir)))


def sensor_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads breaking the reading contract, per rule."""
    return sa.contract_report(sensor_messages(spark, data_dir))


def sensor_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range and completeness per topic partition."""
    return sa.partition_progress(sensor_messages(spark, data_dir))


def sensor_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of reading time behind broker time, per publish day."""
    return sa.lateness_report(sensor_messages(spark, data_dir))


def sensor_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct valid keys per publish day."""
    return sa.distinct_keys_approx(_decoded(spark, data_dir))


def sensor_key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in more than one valid message."""
    return sa.key_frequency(_decoded(spark, data_dir), sensor_readings(spark, data_dir))


def sensor_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return sa.resend_report(sensor_messages(spark, data_dir))


def sensor_location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location spellings grouped by folded form."""
    return sa.location_spellings(sensor_readings(spark, data_dir), sensor_messages(spark, data_dir))


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the ingestion stores from the whole topic."""
    return si.accepted_readings(sensor_messages(spark, data_dir), sensor_readings(spark, data_dir))


def sensor_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten locations with most accepted readings per month."""
    return sa.top_locations(accepted(spark, data_dir), 10)


def sensor_location_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per stored location."""
    return sa.location_daily_stats(sensor_readings(spark, data_dir))


def sensor_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings more than three standard deviations from their location's mean."""
    return sa.zscore_anomalies(sensor_readings(spark, data_dir))


def sensor_latest_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored reading per location."""
    return sa.latest_by_location(sensor_readings(spark, data_dir))


def sensor_temperature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of temperature per location."""
    return sa.temperature_quantiles_approx(sensor_readings(spark, data_dir))


def sensor_temp_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of temperature and humidity per location."""
    return sa.temp_humidity_correlation(sensor_readings(spark, data_dir))


def sensor_gap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than six hours between a location's stored readings."""
    return sa.gap_detection(sensor_readings(spark, data_dir), 6.0)


def sensor_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions of accepted readings per location (30-minute silence splits)."""
    return sa.activity_sessions(accepted(spark, data_dir), 30)


# --- DuckDB statements of the same results, over views named after the inputs ---

def sensor_discarded_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What keeping only the first reading per key loses: later valid readings, per sensor."""
    decoded = new_work_dir(spark, "decoded-messages")
    columns = ("reason", *si.ARRIVAL, *si.READING_COLUMNS)
    _decoded(spark, data_dir).select(*columns).write.parquet(decoded)
    return si.discarded_updates(spark.read.parquet(decoded), sensor_readings(spark, data_dir))


def sensor_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature per location without gaps."""
    return daily_series(sensor_readings(spark, data_dir))


SENSOR_PARTITION_PROGRESS_SQL = """
select topic_partition, count(*) n_messages, min(msg_offset) first_offset, max(msg_offset) last_offset,
  max(msg_offset) - min(msg_offset) + 1 - count(*) n_missing,
  min(published_at) first_published_at, max(published_at) last_published_at
from sensor_messages group by 1
"""

SENSOR_LOCATION_DAILY_STATS_SQL = """
select location, cast(observed_at as date) "day", count(*) n_readings, count(temperature) n_temperature,
  min(temperature) min_temperature, max(temperature) max_temperature,
  avg(temperature) avg_temperature, avg(humidity) avg_humidity
from sensor_readings where observed_at is not null group by all
"""

SENSOR_ZSCORE_ANOMALIES_SQL = """
with t as (select * from sensor_readings where location is not null and temperature is not null),
s as (select location, count(*) n, avg(temperature) m, stddev_pop(temperature) sd from t group by 1
      having count(*) >= 10 and stddev_pop(temperature) > 0)
select t.sensor_id, t.location, t.temperature, (t.temperature - s.m) / s.sd z
from t join s using (location) where abs(t.temperature - s.m) > 3 * s.sd
"""

SENSOR_LATEST_BY_LOCATION_SQL = """
with r as (select *, row_number() over (partition by location order by observed_at desc, sensor_id) rk
           from sensor_readings where location is not null and observed_at is not null)
select location, sensor_id, observed_at, temperature, humidity from r where rk = 1
"""

SENSOR_TEMP_HUMIDITY_CORRELATION_SQL = """
select location, count(*) n, corr(temperature, humidity) correlation
from sensor_readings
where location is not null and temperature is not null and humidity is not null
group by 1 having count(*) >= 3 and var_pop(temperature) > 0 and var_pop(humidity) > 0
"""

SENSOR_GAP_DETECTION_SQL = """
with d as (select distinct location, observed_at from sensor_readings
           where location is not null and observed_at is not null),
p as (select location, lag(observed_at) over (partition by location order by observed_at) gap_start,
             observed_at gap_end from d)
select location, gap_start, gap_end, epoch_us(gap_end - gap_start) / 3600e6 gap_hours
from p where gap_start is not null and gap_end - gap_start > interval 6 hours
"""

SENSOR_RESEND_REPORT_SQL = """
select payload, count(*) n_copies,
  arg_min(topic_partition, (published_at, topic_partition, msg_offset)) first_partition,
  arg_min(msg_offset, (published_at, topic_partition, msg_offset)) first_offset,
  max(published_at) last_published_at
from sensor_messages group by payload having count(*) >= 2
"""


def trip_start_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the latest stored reading at its origin at or before its start."""
    from pyspark.sql import functions as F

    from tripsense.functions.trip_time import parse_trip_time
    from tripsense.operators.asof import asof_latest
    from tripsense.sources.inputs import trip_log

    trips = (
        trip_log(spark, data_dir)
        .select("start_text", "origin", parse_trip_time("start_text").alias("start_at"))
        .where(F.col("origin").isNotNull() & F.col("start_at").isNotNull())
    )
    joined = asof_latest(
        trips,
        sensor_readings(spark, data_dir),
        left_key="origin",
        left_time="start_at",
        right_key="location",
        right_time="observed_at",
        right_tiebreak="sensor_id",
        right_values=["temperature", "humidity"],
        keep_unusable=False,
    )
    return joined.select(
        "start_text",
        "origin",
        "start_at",
        F.col("r_sensor_id").alias("sensor_id"),
        F.col("r_temperature").alias("temperature"),
        F.col("r_humidity").alias("humidity"),
        F.col("r_observed_at").alias("observed_at"),
    )


TRIP_START_CONDITIONS_SQL = """
with t as (
  select start_text, origin, try_strptime(
    lpad(regexp_extract(start_text, '^ *(\\d{1,2})-(\\d{1,2})-(\\d{4}) (\\d{1,2}):(\\d{1,2})', 1), 2, '0')
    || '-' || lpad(regexp_extract(start_text, '^ *(\\d{1,2})-(\\d{1,2})-(\\d{4}) (\\d{1,2}):(\\d{1,2})', 2), 2, '0')
    || '-' || regexp_extract(start_text, '^ *(\\d{1,2})-(\\d{1,2})-(\\d{4}) (\\d{1,2}):(\\d{1,2})', 3)
    || ' ' || lpad(regexp_extract(start_text, '^ *(\\d{1,2})-(\\d{1,2})-(\\d{4}) (\\d{1,2}):(\\d{1,2})', 4), 2, '0')
    || ':' || lpad(regexp_extract(start_text, '^ *(\\d{1,2})-(\\d{1,2})-(\\d{4}) (\\d{1,2}):(\\d{1,2})', 5), 2, '0'),
    '%m-%d-%Y %H:%M') start_at
  from trip_log where origin is not null),
r as (select * from sensor_readings where location is not null and observed_at is not null)
select t.start_text, t.origin, t.start_at,
  (select arg_min_null(sensor_id, (- epoch_us(observed_at), sensor_id)) from r
    where r.location = t.origin and r.observed_at <= t.start_at) sensor_id,
  (select arg_min_null(temperature, (- epoch_us(observed_at), sensor_id)) from r
    where r.location = t.origin and r.observed_at <= t.start_at) temperature,
  (select arg_min_null(humidity, (- epoch_us(observed_at), sensor_id)) from r
    where r.location = t.origin and r.observed_at <= t.start_at) humidity,
  (select max(observed_at) from r where r.location = t.origin and r.observed_at <= t.start_at) observed_at
from t where t.start_at is not null
"""

# Every day of the calendar, with the nearest measured days looked up on both sides.
SENSOR_DAILY_SERIES_SQL = """
with measured as (
  select location, cast(observed_at as date) d, count(*) n, avg(temperature) t from sensor_readings
  where location is not null and observed_at is not null and temperature is not null group by all),
calendar as (
  select location, cast(unnest(generate_series(min(d), max(d), interval 1 day)) as date) d from measured group by location),
sided as (
  select c.location, c.d, max(m.d) filter (m.d <= c.d) before, min(m.d) filter (m.d >= c.d) after
  from calendar c join measured m using (location) group by all)
select s.location, s.d, case when s.d = before then a.n else 0 end,
  case when s.d = before then a.t else a.t + (b.t - a.t) * ((s.d - before) / (after - before)) end
from sided s join measured a on a.location = s.location and a.d = before
join measured b on b.location = s.location and b.d = after
"""
