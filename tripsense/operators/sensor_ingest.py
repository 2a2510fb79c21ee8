"""Batch form of sensor ingestion: decode, validate, first write wins, reject routing.

The same functions run inside the streaming job's ``foreachBatch``; the batch
form treats a whole table of messages as one batch. Arrival order is
(published_at, topic_partition, msg_offset).

Scale notes: the first message per key is found with one partially aggregated
``min(struct(arrival, values))`` per key, so a stuck device sending a tenth of
all messages costs one row per map task, not a tenth of the data in one task.
Stored keys are removed with a left-anti join after that reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsense.functions import sensor_json as sj
from tripsense.functions.bitmaps import with_membership
from tripsense.functions.zoneless import epoch_micros

ARRIVAL = ["published_at", "topic_partition", "msg_offset"]
READING_COLUMNS = ["sensor_id", "temperature", "humidity", "observed_at", "location"]
# Hash bits by which stored keys are looked up among those of a batch.
_KEY_BITS = (1 << 26) - 1


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded fields, typed values, canonical key and reject reason to each message.

    Built in stages so that each costly expression (JSON parse, VARIANT type
    name, time parse) is evaluated once per message; later stages reference
    the columns of earlier ones.
    """
    stage = sj.with_decoded_payload(messages)
    stage = stage.withColumns(
        {f"t_{name}": sj.variant_type(F.col(f"f_{name}")) for name in _FIELD_ALIASES}
    )
    stage = stage.withColumns(
        {
            "raw_id": sj.string_of(F.col("f_sensor_id"), F.col("t_sensor_id")),
            "temperature": sj.number_of(F.col("f_temperature"), F.col("t_temperature")),
            "humidity": sj.number_of(F.col("f_humidity"), F.col("t_humidity")),
            "data_hora": sj.string_of(F.col("f_observed"), F.col("t_observed")),
            "localizacao": sj.string_of(F.col("f_location"), F.col("t_location")),
        }
    )
    stage = stage.withColumn("observed_at", sj.parse_iso_time(F.col("data_hora")))
    return stage.withColumns(
        {
            "reason": sj.reject_reason(
                F.col("keys"),
                F.col("fields"),
                F.col("t_sensor_id"),
                F.col("raw_id"),
                F.col("t_temperature"),
                F.col("temperature"),
                F.col("t_humidity"),
                F.col("humidity"),
                F.col("t_observed"),
                F.col("observed_at"),
                F.col("localizacao"),
            ),
            "sensor_id": sj.canonical_uuid(F.col("raw_id")),
            "location": sj.stored_location(F.col("localizacao")),
        }
    )


_FIELD_ALIASES = ("sensor_id", "temperature", "humidity", "observed", "location")


def json_decode(messages: DataFrame) -> DataFrame:
    """Typed reading columns per message, keeping field names visible."""
    d = sj.with_decoded_payload(messages)
    ok = F.col("fields").isNotNull()

    def value(c):
        return F.when(ok, c)

    return d.select(
        "topic_partition",
        "msg_offset",
        F.col("keys").isNotNull().alias("is_object"),
        F.array_sort(F.transform("keys", F.lower)).alias("field_names"),
        value(sj.string_value(F.col("f_sensor_id"))).alias("sensor_id"),
        value(sj.number_value(F.col("f_temperature"))).alias("temperature"),
        value(sj.number_value(F.col("f_humidity"))).alias("humidity"),
        value(sj.string_value(F.col("f_observed"))).alias("data_hora"),
        value(sj.string_value(F.col("f_location"))).alias("localizacao"),
    )


def validate(messages: DataFrame) -> DataFrame:
    """(topic_partition, msg_offset, reason) with the first reject reason or NULL."""
    return decode_messages(messages).select("topic_partition", "msg_offset", "reason")


def first_valid_per_key(decoded: DataFrame) -> DataFrame:
    """The first valid message per canonical key, by arrival order, as (sensor_id, m).

    Validity gates the aggregated value instead of a filter before the
    aggregation: a filter on ``reason`` would be pushed below the decoding
    projections and evaluate the whole decoding twice.
    """
    candidate = F.when(
        F.col("reason").isNull(),
        F.struct(*ARRIVAL, *[c for c in READING_COLUMNS if c != "sensor_id"]),
    )
    return decoded.groupBy("sensor_id").agg(F.min(candidate).alias("m")).where(F.col("m").isNotNull())


def _as_readings(first: DataFrame) -> DataFrame:
    return first.select(
        "m.topic_partition",
        "m.msg_offset",
        "sensor_id",
        "m.temperature",
        "m.humidity",
        "m.observed_at",
        "m.location",
    )


def first_write_wins(decoded: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Messages that become stored readings: the first valid message per key not already stored.

    ``decoded`` comes from :func:`decode_messages`; ``stored_keys`` has a
    ``sensor_id`` column of keys already in the target table.
    """
    first = first_valid_per_key(decoded)
    return _as_readings(first.join(stored_keys.select("sensor_id"), "sensor_id", "left_anti"))


def first_write_wins_against_store(decoded: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """First write wins for one micro-batch against a large stored table.

    A bitmap of the batch's keys sorts out nearly all other stored keys before any of them moves; those left are
    anti-joined away. ``decoded`` is read twice, so it should be written or persisted.
    """
    key = F.xxhash64("sensor_id").bitwiseAND(_KEY_BITS)
    likely = with_membership(stored_keys.select("sensor_id"), decoded.select("sensor_id"), key, "likely").where("likely")
    return first_write_wins(decoded, likely)


def first_within(valid: DataFrame, earlier: DataFrame, seconds: int = 3600) -> DataFrame:
    """Messages of ``valid`` whose key had no message in the ``seconds`` before, by publish time.

    ``earlier`` (sensor_id, published_at) holds messages of earlier batches. The previous message is
    looked up in the same stretch of ``seconds`` or as the last one of the stretch before, so that a
    key in constant use is split over many tasks.
    """
    moment = epoch_micros(F.col("published_at"))
    columns = valid.columns
    known = valid.withColumn("new", F.lit(True)).unionByName(
        earlier.select("sensor_id", "published_at").withColumn("new", F.lit(False)), allowMissingColumns=True)
    rows = known.withColumn("moment", moment).withColumn("stretch", F.floor(F.col("moment") / (seconds * 1_000_000)))
    last = rows.groupBy("sensor_id", (F.col("stretch") + 1).alias("stretch")).agg(F.max("moment").alias("before"))
    order = Window.partitionBy("sensor_id", "stretch").orderBy("moment", "new", "topic_partition", "msg_offset")
    previous = F.coalesce(F.lag("moment").over(order), F.col("before"))
    return (
        rows.join(last, ["sensor_id", "stretch"], "left").withColumn("previous", previous)
        .where(F.col("new") & (F.col("previous").isNull() | (F.col("moment") - F.col("previous") > seconds * 1_000_000)))
        .select(*columns)
    )


def classify(decoded: DataFrame, winners: DataFrame) -> DataFrame:
    """Every message with its outcome: ``stored`` or its reject reason (duplicate_key included).

    The winners' offsets go to the messages as bitmaps, so that no payload is moved.
    """
    marked = with_membership(decoded, winners, F.col("msg_offset"), "won", "topic_partition")
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("won"), F.lit("stored"))
        .otherwise(F.lit(sj.DUPLICATE_KEY))
    )
    return marked.withColumn("outcome", outcome)


def rejects(classified: DataFrame) -> DataFrame:
    """Messages not stored, with partition, offset, publish time, payload and reason."""
    return classified.where(F.col("outcome") != "stored").select(
        "topic_partition", "msg_offset", "published_at", "payload", F.col("outcome").alias("reason")
    )


def daily_outcomes(decoded: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Messages per publish day and outcome: ``stored``, or the reject reason.

    Valid messages are counted per key and day, and all but the first of a key not stored yet are
    duplicates; no message is looked up again. Keys are told from their absence by an aggregate: a filter
    on the grouping key would move below the aggregation and repeat the decoding there.
    """
    key = F.when(F.col("reason").isNull(), F.col("sensor_id"))
    counted = decoded.groupBy(F.to_date("published_at").alias("publish_date"), "reason", key.alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.count(key).alias("n_valid"))
    winners = (
        counted.where("n_valid > 0").groupBy(F.col("key").alias("sensor_id"))
        .agg(F.min("publish_date").alias("publish_date"))
        .join(stored_keys.select("sensor_id"), "sensor_id", "left_anti")
    )
    moved = winners.groupBy("publish_date").agg(F.count(F.lit(1)).alias("n")).select(
        "publish_date", F.explode(F.array(
            F.struct(F.lit("stored").alias("outcome"), F.col("n")),
            F.struct(F.lit(sj.DUPLICATE_KEY).alias("outcome"), (-F.col("n")).alias("n")),
        )).alias("m"))
    return (
        counted.select("publish_date", F.coalesce("reason", F.lit(sj.DUPLICATE_KEY)).alias("outcome"), "n")
        .unionByName(moved.select("publish_date", "m.outcome", "m.n"))
        .groupBy("publish_date", "outcome").agg(F.sum("n").alias("n_messages")).where(F.col("n_messages") > 0)
    )


def reject_reasons_daily(outcomes: DataFrame) -> DataFrame:
    """Rejected messages per publish day and reason, with the day's share of all its messages."""
    share = F.col("n_messages") / F.sum("n_messages").over(Window.partitionBy("publish_date"))
    return outcomes.withColumn("share", share).where(F.col("outcome") != "stored").select(
        "publish_date", F.col("outcome").alias("reason"), "n_messages", "share")


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Messages per outcome."""
    return outcomes.groupBy("outcome").agg(F.sum("n_messages").alias("n_messages"))


def accepted_readings(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings the ingestion stores from ``messages`` given the ``stored`` table."""
    return first_write_wins(decode_messages(messages), stored)


def discarded_updates(decoded: DataFrame, stored: DataFrame, spread: int = 32) -> DataFrame:
    """Per key, the valid messages that came after the stored reading, and how they differ from it.

    ``decoded`` comes from :func:`decode_messages` and is read twice, so it should be a written table. Each
    key's stored row is copied to ``spread`` places, among which its messages are dealt: a device that sends
    a large part of all messages does not fill one task.
    """
    values = [c for c in READING_COLUMNS if c != "sensor_id"]
    valid = decoded.where(F.col("reason").isNull())
    keys = valid.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*ARRIVAL, *values)).alias("first"))
    held = stored.select("sensor_id", F.struct(*values).alias("held"))
    kept = (
        keys.join(held, "sensor_id", "left")
        .where((F.col("n") > 1) | F.col("held").isNotNull())
        .select(
            "sensor_id", F.coalesce("held", F.struct(*[F.col(f"first.{c}") for c in values])).alias("kept"),
            F.when(F.col("held").isNull(), F.struct("first.topic_partition", "first.msg_offset")).alias("winner"),
            F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("place"))
    )
    dealt = valid.withColumn("place", F.pmod(F.xxhash64("topic_partition", "msg_offset"), F.lit(spread)).cast("int"))
    later = dealt.join(kept, ["sensor_id", "place"]).where(
        ~F.struct("topic_partition", "msg_offset").eqNullSafe(F.col("winner")))
    return later.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_discarded"),
        F.count_if(~F.struct(*values).eqNullSafe(F.col("kept"))).alias("n_different"),
        F.count_if(F.col("observed_at") > F.col("kept.observed_at")).alias("n_newer"),
        F.max("kept.observed_at").alias("stored_at"),
        F.max("observed_at").alias("latest_at"),
    )


def message_keys(messages: DataFrame) -> DataFrame:
    """Messages with the canonical id of their sensor as ``msg_key``, NULL where the payload names none."""
    keyed = sj.with_decoded_payload(messages).withColumn("msg_key", sj.canonical_uuid(sj.string_value(F.col("f_sensor_id"))))
    return keyed.select(*messages.columns, "msg_key")


def assign_positions(keyed: DataFrame, partitions: int) -> DataFrame:
    """Deal keyed messages over ``partitions`` and number each partition's messages from 0 in arrival order.

    All messages of a key share a partition; those without key are spread over all. Messages are put in order
    within each minute of publishing, and the minutes before are counted, so that a partition's messages never
    meet in one task. ``keyed`` is read twice.
    """
    spot = F.when(F.col("msg_key").isNotNull(), F.xxhash64("msg_key")).otherwise(F.xxhash64("topic_partition", "msg_offset"))
    dealt = keyed.withColumns({
        "new_partition": F.pmod(spot, F.lit(partitions)).cast("int"), "minute": F.date_trunc("minute", "published_at")})
    minutes = dealt.groupBy("new_partition", "minute").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("new_partition").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    begins = minutes.select("new_partition", "minute", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    order = Window.partitionBy("new_partition", "minute").orderBy(*ARRIVAL)
    return dealt.withColumn("place", F.row_number().over(order)).join(begins, ["new_partition", "minute"]).select(
        *keyed.columns, "new_partition", (F.col("begin") + F.col("place") - 1).alias("new_offset"))
