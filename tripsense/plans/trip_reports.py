"""Trip-log report jobs: parsing views, quality, rankings, rollups and approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsense.operators import trip_analytics as ta
from tripsense.operators.fleet import fleet_peak
from tripsense.operators.forecast import demand_forecast
from tripsense.plans.trip_summaries import TRIP_DAY_SQL, trip_time_sql
from tripsense.sources.inputs import trip_log


def trip_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end texts parsed to timestamps, with the trip day."""
    return ta.time_parse(trip_log(spark, data_dir))


def trip_label_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 label flags per raw trip."""
    return ta.label_flags(trip_log(spark, data_dir))


def trip_monthly_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts and distances per category as stored."""
    return ta.monthly_category_summary(trip_log(spark, data_dir))


def trip_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, distance and active days per origin-destination pair."""
    return ta.route_counts(trip_log(spark, data_dir))


def trip_top_routes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent routes of each month."""
    return ta.top_routes_monthly(trip_log(spark, data_dir), 10)


def trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics per category."""
    return ta.duration_stats(trip_log(spark, data_dir))


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with an implausible speed or a negative distance."""
    return ta.speed_outliers(trip_log(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data-quality check."""
    return ta.quality_report(trip_log(spark, data_dir))


def trip_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once, with their copies."""
    return ta.duplicate_rows(trip_log(spark, data_dir))


def trip_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and purpose spellings grouped by folded form."""
    return ta.label_spellings(trip_log(spark, data_dir))


def trip_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance by weekday and hour."""
    return ta.weekday_hour_profile(trip_log(spark, data_dir))


def trip_daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily trips."""
    return ta.daily_moving_average(trip_log(spark, data_dir), 7)


def trip_cumulative_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distance with month- and year-to-date totals."""
    return ta.cumulative_distance(trip_log(spark, data_dir))


def trip_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and category rollup with subtotals and a grand total."""
    return ta.category_rollup(trip_log(spark, data_dir))


def trip_origin_relative_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's distance against its origin's mean."""
    return ta.origin_relative_distance(trip_log(spark, data_dir))


def trip_distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile of distance."""
    return ta.distance_quantiles_approx(trip_log(spark, data_dir))


def trip_distinct_origins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct origins per month."""
    return ta.distinct_origins_approx(trip_log(spark, data_dir))


# --- DuckDB statements of the same results, over views named after the inputs ---

def trip_fleet_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest number of trips under way per day, and when it was first reached."""
    return fleet_peak(trip_log(spark, data_dir))


def trip_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected trips per day for the four weeks after the last recorded day."""
    return demand_forecast(trip_log(spark, data_dir))


_START = trip_time_sql("start_text")
_END = trip_time_sql("end_text")
_MONTH = f"date_trunc('month', {TRIP_DAY_SQL})"

TRIP_TIME_PARSE_SQL = f"""
select start_text, end_text, {_START} start_at, {_END} end_at, cast({_START} as date) trip_date
from trip_log
"""

TRIP_LABEL_FLAGS_SQL = """
select category, purpose,
  case when category = 'Negocio' then 1 else 0 end is_business,
  case when category = 'Pessoal' then 1 else 0 end is_personal,
  case when purpose = 'Reunião' then 1 else 0 end is_meeting,
  case when purpose is not null and purpose <> 'Reunião' then 1 else 0 end is_other_purpose
from trip_log
"""

TRIP_MONTHLY_CATEGORY_SUMMARY_SQL = f"""
select cast({_MONTH} as date) "month", category, count(*) n_rows, count(distance) n_with_distance,
  cast(sum(distance) as bigint) total_distance, avg(distance) avg_distance
from trip_log where {TRIP_DAY_SQL} is not null group by all
"""

TRIP_ROUTE_COUNTS_SQL = f"""
select origin, destination, count(*) n_trips, cast(sum(distance) as bigint) total_distance,
  count(distinct {TRIP_DAY_SQL}) n_days
from trip_log group by all
"""

TRIP_TOP_ROUTES_MONTHLY_SQL = f"""
with p as (
  select cast({_MONTH} as date) "month", origin, destination, count(*) n_trips
  from trip_log
  where {TRIP_DAY_SQL} is not null and origin is not null and destination is not null
  group by all),
r as (select *, row_number() over (partition by "month" order by n_trips desc, origin, destination) rk
      from p)
select "month", cast(rk as int) "rank", origin, destination, n_trips from r where rk <= 10
"""

TRIP_DURATION_STATS_SQL = f"""
with t as (select category, {_START} s, {_END} e from trip_log),
m as (select *, case when s is not null and e is not null and e >= s
                     then datediff('minute', s, e) end mins from t)
select category, count(*) n_rows, count(mins) n_timed, avg(mins) avg_minutes,
  cast(max(mins) as bigint) max_minutes, count(*) filter (where e < s) n_end_before_start
from m group by all
"""

TRIP_SPEED_OUTLIERS_SQL = f"""
with t as (select *, {_START} start_at, {_END} end_at from trip_log),
c as (select *, datediff('minute', start_at, end_at) as mins from t
      where start_at is not null and end_at is not null and end_at > start_at
        and distance is not null)
select start_text, end_text, category, origin, destination, distance, purpose, start_at,
  cast(mins as bigint) as "minutes", distance * 60.0 / mins as speed
from c where distance * 60.0 / mins > 150 or distance < 0
"""

TRIP_DUPLICATE_ROWS_SQL = """
select start_text, end_text, category, origin, destination, distance, purpose, count(*) n_copies
from trip_log group by all having count(*) >= 2
"""

TRIP_WEEKDAY_HOUR_PROFILE_SQL = f"""
with t as (select {_START} s, distance from trip_log)
select cast(isodow(s) as int) as weekday, cast(hour(s) as int) as "hour", count(*) n_trips,
  avg(distance) avg_distance
from t where s is not null group by all
"""

TRIP_DAILY_MOVING_AVERAGE_SQL = f"""
with d as (select {TRIP_DAY_SQL} trip_date, count(*) n from trip_log
           where {TRIP_DAY_SQL} is not null group by 1)
select a.trip_date, a.n n_trips, sum(b.n) / 7.0 avg_7d
from d a join d b on b.trip_date between a.trip_date - 6 and a.trip_date
group by a.trip_date, a.n
"""

TRIP_CUMULATIVE_DISTANCE_SQL = f"""
with d as (select {TRIP_DAY_SQL} trip_date, cast(sum(distance) as bigint) day_distance
           from trip_log where {TRIP_DAY_SQL} is not null and distance is not null group by 1)
select trip_date, day_distance,
  cast(sum(day_distance) over (partition by date_trunc('month', trip_date) order by trip_date)
       as bigint) month_to_date,
  cast(sum(day_distance) over (partition by year(trip_date) order by trip_date)
       as bigint) year_to_date
from d
"""

TRIP_CATEGORY_ROLLUP_SQL = f"""
with t as (select cast({_MONTH} as date) m, category, distance from trip_log
           where {TRIP_DAY_SQL} is not null)
select case grouping(m, category) when 0 then 'month_category' when 1 then 'month'
            else 'total' end as level,
  m as "month", category, count(*) n_trips, cast(sum(distance) as bigint) total_distance
from t group by rollup (m, category)
"""

TRIP_ORIGIN_RELATIVE_DISTANCE_SQL = """
with m as (select origin, avg(distance) a from trip_log where origin is not null group by 1)
select t.origin, t.distance, m.a origin_avg, t.distance - m.a delta
from trip_log t join m on t.origin = m.origin where t.distance is not null
"""

TRIP_QUALITY_REPORT_SQL = f"""
with t as (select *, {_START} s, {_END} e from trip_log)
select * from (unpivot (
  select count(*) total_rows,
    count(*) filter (where s is null) start_unparsed,
    count(*) filter (where e is null) end_unparsed,
    count(*) filter (where e < s) end_before_start,
    count(*) filter (where category is null or category not in ('Negocio', 'Pessoal'))
      category_unknown,
    count(*) filter (where purpose is null) purpose_null,
    count(*) filter (where distance is null) distance_null,
    count(*) filter (where distance <= 0) distance_not_positive,
    count(*) filter (where origin is null) origin_null,
    count(*) filter (where destination is null) destination_null,
    count(*) - (select count(*) from (select distinct start_text, end_text, category, origin,
                                       destination, distance, purpose from trip_log))
      repeated_rows
  from t) on columns(*) into name check_name value n_rows)
"""

# A peak is reached when a trip starts or, with trips carried over, at midnight: all other trips are counted there.
TRIP_FLEET_PEAK_SQL = f"""
with used as (select * from (select {_START} s, {_END} e from trip_log) where e > s),
days as (select cast(s as date) d, count(*) n from used group by all),
moments as (select distinct s m from used union select cast(d as timestamp) from days),
counted as (select m, count(u.s) n from moments left join used u on u.s <= m and u.e > m group by m),
ranked as (select *, row_number() over (partition by cast(m as date) order by n desc, m) r from counted)
select d, days.n, ranked.n, m from days join ranked on cast(m as date) = d and r = 1
"""
