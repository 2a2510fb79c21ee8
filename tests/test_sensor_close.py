"""Weekly close and republished topic: lasting tables, repeated runs, and order within each sensor."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

from tests import sensor_rules
from tests.duck import assert_same_rows
from tripsense.operators.sensor_analytics import location_daily_stats
from tripsense.operators.sensor_ingest import assign_positions
from tripsense.plans import sensor_close, sensor_io
from tripsense.session import new_work_dir


def _monday(moment):
    return moment.date() - timedelta(days=moment.weekday())


def _expected_close(messages, stored):
    """The log, the stored rows and the rejects, from all messages held in memory."""
    outcomes, winners = sensor_rules.outcomes([tuple(m) for m in messages], [r.sensor_id for r in stored])
    published = {(m.topic_partition, m.msg_offset): m.published_at for m in messages}
    by_week, held, places, log = defaultdict(list), Counter(), defaultdict(set), []
    for r in stored:
        if r.observed_at:
            held[r.observed_at.date()] += 1
            places[r.observed_at.date()].add(r.location)
    for p, o, *_, observed_at, location in winners:
        if observed_at:
            by_week[_monday(published[p, o])].append((observed_at.date(), location))
    for week in sorted(by_week):
        new = Counter(day for day, _ in by_week[week])
        held.update(new)
        for day, location in by_week[week]:
            places[day].add(location)
        log += [(week, day, n, held[day], len(places[day])) for day, n in new.items()]
    return log, winners, {key: reason for key, reason in outcomes.items() if reason != "stored"}


def test_weekly_close(spark, data_root):
    folder = new_work_dir(spark, "test-close-source")  # the first weeks of the feed
    spark.read.parquet(f"{data_root}/sf0.001/sensor_messages.parquet").where("published_at < '2026-05-18'").write.parquet(
        f"{folder}/sensor_messages.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/sensor_readings.parquet").write.parquet(f"{folder}/sensor_readings.parquet")
    messages = spark.read.parquet(f"{folder}/sensor_messages.parquet").select(
        "topic_partition", "msg_offset", "published_at", "payload")
    stored = spark.read.parquet(f"{folder}/sensor_readings.parquet")
    expected, winners, rejected = _expected_close(messages.collect(), stored.collect())
    work = new_work_dir(spark, "test-close")
    assert_same_rows(sensor_close.sensor_weekly_close(spark, folder, work), expected)
    readings = sensor_close.readings_table(spark, work)
    assert_same_rows(readings.select(*stored.columns), [tuple(r) for r in stored.collect()] + [w[2:] for w in winners])
    statistics = sensor_close.statistics_table(spark, work)
    assert_same_rows(statistics, [tuple(r) for r in location_daily_stats(readings).select(*statistics.columns).collect()])
    rejects = spark.read.parquet(f"{work}/rejects").collect()
    assert {(r.topic_partition, r.msg_offset): r.reason for r in rejects} == rejected and len(rejects) == len(rejected)

    # A finished week is not taken again; one that broke off before its positions were written is repeated.
    last = max(row[0] for row in expected)
    week = sensor_close.land_messages(messages, new_work_dir(spark, "test-landing")).where(f"week = '{last}'")
    assert not sensor_close.close_week(spark, week, last, work)
    run = spark.read.parquet(f"{work}/positions").agg({"batch_id": "max"}).first()[0]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work}/positions/batch_id={run}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    assert sensor_close.close_log(spark, work).where(f"run_week = '{last}'").isEmpty()
    assert sensor_close.close_week(spark, week, last, work)
    assert_same_rows(sensor_close.close_log(spark, work), expected)
    assert sensor_close.readings_table(spark, work).count() == stored.count() + len(winners)


def test_close_of_an_empty_store(spark):
    stored = spark.createDataFrame([], "sensor_id string, temperature double, humidity double, observed_at timestamp_ntz, location string")
    work = new_work_dir(spark, "test-close-empty")
    sensor_close.open_tables(stored, work)
    key = "00000000-0000-0000-0000-00000000000a"  # made-up messages of one sensor
    rows = spark.sql(f"""select * from values
        (0, 0L, timestamp_ntz'2026-05-04 10:00:00', '{{"sensor_id": "{key}", "data_hora": "2026-05-01"}}'),
        (0, 1L, timestamp_ntz'2026-05-05 10:00:00', '{{"sensor_id": "{key}"}}')
        as t(topic_partition, msg_offset, published_at, payload)""")
    monday = sensor_close.date(2026, 5, 4)
    landed = sensor_close.land_messages(rows, new_work_dir(spark, "test-landing"))
    assert sensor_close.close_week(spark, landed, monday, work)
    assert_same_rows(sensor_close.close_log(spark, work), [(monday, sensor_close.date(2026, 5, 1), 1, 1, 1)])


def test_republished_topic(spark, sf_dir):
    old = {(r.topic_partition, r.msg_offset): r for r in spark.read.parquet(f"{sf_dir}/sensor_messages.parquet").collect()}
    new = sensor_io.sensor_topic_repartition(spark, sf_dir).collect()
    assert len(new) == len(old)
    offsets, keys = defaultdict(list), defaultdict(list)
    for r in new:
        source = old[r.topic_partition, r.msg_offset]
        pairs = sensor_rules.parse_object(r.payload)
        named = pairs is not None and sensor_rules.unique_ci(pairs)
        assert r.payload == source.payload
        assert r.msg_key == (sensor_rules.canonical(sensor_rules.field(pairs, "sensor_id")) if named else None)
        offsets[r.new_partition].append(r.new_offset)
        if r.msg_key:
            keys[r.msg_key].append((source.published_at, r.topic_partition, r.msg_offset, r.new_partition, r.new_offset))
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values()) and set(offsets) == set(range(12))
    for found in keys.values():
        found.sort()
        assert len({f[3] for f in found}) == 1 and [f[4] for f in found] == sorted(f[4] for f in found)
    shares = Counter(found[0][3] for found in keys.values())
    assert len(keys) < 1000 or max(shares.values()) * 12 <= 2 * len(keys)


def test_positions_of_no_messages(spark):
    none = spark.createDataFrame([], "topic_partition int, msg_offset long, published_at timestamp_ntz, payload string, msg_key string")
    assert assign_positions(none, 12).count() == 0
