"""Daily trip summary jobs over the raw trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsense.operators import daily
from tripsense.sources.inputs import trip_log


def trip_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production daily table: distinct-grain counts and distances, raw-row meeting counts."""
    return daily.daily_summary(trip_log(spark, data_dir))


def trip_distinct_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (day, distance, category) combinations with category flags."""
    return daily.distinct_grain(trip_log(spark, data_dir))


def trip_daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day distinct-grain counts: total, business, personal."""
    return daily.daily_category_counts(daily.distinct_grain(trip_log(spark, data_dir)))


def trip_daily_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day max, min and mean distance over the distinct grain."""
    return daily.daily_distance_stats(daily.distinct_grain(trip_log(spark, data_dir)))


def trip_daily_purpose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day meeting and non-meeting counts over raw rows."""
    return daily.daily_purpose_counts(trip_log(spark, data_dir))


def trip_start_grain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct start text, category, distance and purpose."""
    return daily.start_grain_counts(trip_log(spark, data_dir))


def trip_daily_summary_by_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily table with row counts and a mean over distinct start groups; NULL day kept."""
    return daily.daily_summary_by_start(trip_log(spark, data_dir))


def trip_daily_summary_by_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily table with every row counted once; NULL day kept."""
    return daily.daily_summary_by_trip(trip_log(spark, data_dir))


def trip_daily_summary_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily table over de-duplicated rows with folded labels."""
    return daily.daily_summary_clean(trip_log(spark, data_dir))


# --- DuckDB statements of the same results, over views named after the inputs ---

# Month-first trip time text as a timestamp: 1-2 digit month, day, hour, minute; 4-digit year.
_P = r"^ *(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})"


def trip_time_sql(col: str) -> str:
    """DuckDB expression parsing a month-first trip time text column."""
    g = [f"regexp_extract({col}, '{_P}', {i})" for i in range(1, 6)]
    text = f"lpad({g[0]}, 2, '0') || '-' || lpad({g[1]}, 2, '0') || '-' || {g[2]} || ' ' || "
    text += f"lpad({g[3]}, 2, '0') || ':' || lpad({g[4]}, 2, '0')"
    return f"try_strptime({text}, '%m-%d-%Y %H:%M')"


TRIP_DAY_SQL = f"cast({trip_time_sql('start_text')} as date)"


def _mean_sql(s: str, n: str) -> str:
    return (
        f"case when {n} > 0 then cast(cast(sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})) "
        f"as decimal(38,0)) / 100 as decimal(10,2)) end"
    )


TRIP_DAILY_SUMMARY_SQL = f"""
with d as (select {TRIP_DAY_SQL} as trip_date, * from trip_log),
g as (
  select trip_date, distance, category,
         count(*) filter (where purpose = 'Reunião') as meet,
         count(*) filter (where purpose is not null and purpose <> 'Reunião') as other
  from d where trip_date is not null group by all)
select trip_date, cast(count(*) as int) n_trips,
  cast(count(*) filter (where category = 'Negocio') as int) n_business,
  cast(count(*) filter (where category = 'Pessoal') as int) n_personal,
  max(distance) max_distance, min(distance) min_distance,
  {_mean_sql('sum(distance)', 'count(distance)')} avg_distance,
  cast(sum(meet) as int) n_meeting, cast(sum(other) as int) n_non_meeting
from g group by trip_date
"""

TRIP_DAILY_SUMMARY_BY_TRIP_SQL = f"""
with d as (select {TRIP_DAY_SQL} as trip_date, * from trip_log)
select trip_date, cast(count(*) as int) n_trips,
  cast(count(*) filter (where category = 'Negocio') as int) n_business,
  cast(count(*) filter (where category = 'Pessoal') as int) n_personal,
  max(distance) max_distance, min(distance) min_distance,
  {_mean_sql('sum(distance)', 'count(distance)')} avg_distance,
  cast(count(*) filter (where purpose = 'Reunião') as int) n_meeting,
  cast(count(*) filter (where purpose is not null and purpose <> 'Reunião') as int) n_non_meeting
from d group by trip_date
"""

TRIP_DAILY_SUMMARY_BY_START_SQL = f"""
with g as (
  select start_text, category, distance, purpose, count(*) as n from trip_log group by all),
d as (select {TRIP_DAY_SQL} as trip_date, * from g)
select trip_date, cast(sum(n) as int) n_trips,
  cast(coalesce(sum(n) filter (where category = 'Negocio'), 0) as int) n_business,
  cast(coalesce(sum(n) filter (where category = 'Pessoal'), 0) as int) n_personal,
  max(distance) max_distance, min(distance) min_distance,
  {_mean_sql('sum(distance)', 'count(distance)')} avg_distance,
  cast(coalesce(sum(n) filter (where purpose = 'Reunião'), 0) as int) n_meeting,
  cast(coalesce(sum(n) filter (where purpose is not null and purpose <> 'Reunião'), 0) as int)
    n_non_meeting
from d group by trip_date
"""

TRIP_DAILY_SUMMARY_CLEAN_SQL = f"""
with r as (select distinct * from trip_log),
d as (select {TRIP_DAY_SQL} as trip_date, distance,
        lower(trim(strip_accents(category))) as category, lower(trim(strip_accents(purpose))) as purpose
      from r)
select trip_date, cast(count(*) as int) n_trips,
  cast(count(*) filter (where category in ('negocio', 'negocios')) as int) n_business,
  cast(count(*) filter (where category = 'pessoal') as int) n_personal,
  max(distance) max_distance, min(distance) min_distance,
  {_mean_sql('sum(distance)', 'count(distance)')} avg_distance,
  cast(count(*) filter (where purpose = 'reuniao') as int) n_meeting,
  cast(count(*) filter (where purpose <> 'reuniao') as int) n_non_meeting
from d where trip_date is not null group by trip_date
"""

TRIP_DISTINCT_GRAIN_SQL = f"""
select distinct {TRIP_DAY_SQL} as trip_date, distance, category, 1 as n_rows,
  case when category = 'Negocio' then 1 else 0 end is_business,
  case when category = 'Pessoal' then 1 else 0 end is_personal
from trip_log where {TRIP_DAY_SQL} is not null
"""

TRIP_DAILY_PURPOSE_COUNTS_SQL = f"""
with d as (select {TRIP_DAY_SQL} as trip_date, * from trip_log)
select trip_date,
  cast(count(*) filter (where purpose = 'Reunião') as int) n_meeting,
  cast(count(*) filter (where purpose is not null and purpose <> 'Reunião') as int) n_non_meeting
from d where trip_date is not null group by trip_date
"""
