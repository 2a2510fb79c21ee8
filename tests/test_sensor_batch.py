"""Sensor batch jobs against a row-at-a-time statement of the rules."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tests import sensor_rules as ref
from tests.duck import assert_same_rows, duck_rows
from tripsense.operators import sensor_ingest as si
from tripsense.plans import sensor_batch as sb

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _messages(data_dir):
    return duck_rows(data_dir, "select topic_partition, msg_offset, published_at, payload from sensor_messages")


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_validate_matches_rules(spark, data_dir):
    expected = [(p, o, ref.reason(pl)) for p, o, _, pl in _messages(data_dir)]
    assert_same_rows(sb.sensor_message_validate(spark, data_dir), expected)


def test_first_write_wins_and_outcomes(spark, data_dir):
    stored = [r[0] for r in duck_rows(data_dir, "select sensor_id from sensor_readings")]
    outcome, winners = ref.outcomes(_messages(data_dir), stored)
    assert_same_rows(sb.sensor_first_write_wins(spark, data_dir), winners)
    counts = Counter(outcome.values())
    assert_same_rows(sb.sensor_reject_counts(spark, data_dir), list(counts.items()))
    rejects = {(r.topic_partition, r.msg_offset): r.reason for r in sb.sensor_reject_routing(spark, data_dir).collect()}
    assert rejects == {k: v for k, v in outcome.items() if v != "stored"}


def test_json_decode_matches_rules(spark, data_dir):
    expected = []
    for p, o, _, payload in _messages(data_dir):
        pairs = ref.parse_object(payload)
        if pairs is None:
            expected.append((p, o, False, None, None, None, None, None, None))
            continue
        names = sorted(k.lower() for k, _ in pairs)
        if not ref.unique_ci(pairs):
            expected.append((p, o, True, names, None, None, None, None, None))
            continue

        def s(name):
            v = ref.field(pairs, name)
            return v if isinstance(v, str) else None

        def n(name):
            v = ref.field(pairs, name)
            return None if v is ref.MISSING else ref.number(v)

        expected.append((p, o, True, names, s("sensor_id"), n("temperatura"), n("umidade"),
                         s("data_hora"), s("localizacao")))
    assert_same_rows(sb.sensor_json_decode(spark, data_dir), expected)


def test_uuid_and_time_parse(spark, data_dir):
    ids, times = Counter(), []
    for p, o, _, payload in _messages(data_dir):
        pairs = ref.parse_object(payload)
        if pairs is None or not ref.unique_ci(pairs):
            continue
        sid = ref.field(pairs, "sensor_id")
        if isinstance(sid, str):
            ids[sid] += 1
        t = ref.field(pairs, "data_hora")
        if isinstance(t, str):
            times.append((p, o, t, ref.iso_time(t)))
    assert_same_rows(sb.sensor_uuid_normalize(spark, data_dir),
                     [(k, ref.canonical(k), n) for k, n in ids.items()])
    assert_same_rows(sb.sensor_time_parse(spark, data_dir), times)


def test_contract_report(spark, data_dir):
    counts = Counter()
    for _, _, _, payload in _messages(data_dir):
        pairs = ref.parse_object(payload)
        if pairs is None:
            continue
        d = dict(pairs)
        if set(d) != set(ref.FIELDS):
            counts["keys"] += 1
        if "sensor_id" in d and not isinstance(d["sensor_id"], str):
            counts["sensor_id_type"] += 1
        for name, rng, rule in (("temperatura", (12, 40), "temperature_range"), ("umidade", (20, 80), "humidity_range")):
            if name in d and not ref.is_number(d[name]):
                counts[f"{name}_type"] += 1
            if name in d and ref.is_number(d[name]) and not rng[0] <= d[name] <= rng[1]:
                counts[rule] += 1
        for name in ("data_hora", "localizacao"):
            if name in d and not isinstance(d[name], str):
                counts[f"{name}_type"] += 1
    rules = ["keys", "sensor_id_type", "temperatura_type", "umidade_type", "data_hora_type",
             "localizacao_type", "temperature_range", "humidity_range"]
    assert_same_rows(sb.sensor_contract_report(spark, data_dir), [(r, counts[r]) for r in rules])


def test_edge_messages(spark):
    """Made-up messages covering each outcome; keys K1..K3 are invented UUIDs."""
    import datetime

    k1, k2, k3 = ("0f0e0d0c-0b0a-4909-8807-060504030201", "11111111-2222-4333-8444-555555555555",
                  "aaaaaaaa-bbbb-4ccc-8ddd-eeeeeeeeeeee")
    t0 = datetime.datetime(2026, 5, 1, 12, 0, 0)

    def msg(o, payload):
        return (0, o, t0 + datetime.timedelta(seconds=o), payload)

    rows = [
        msg(0, json.dumps({"sensor_id": k1, "temperatura": 20.5, "umidade": 50, "data_hora": "2026-05-01T11:59:00",
                           "localizacao": "Vila"})),
        msg(1, json.dumps({"sensor_id": k1, "temperatura": 21})),
        msg(2, json.dumps({"sensor_id": k2, "localizacao": "x" * 101})),
        msg(3, '{"sensor_id": "' + k3),
        msg(4, "[1, 2]"),
        msg(5, json.dumps({"sensor_id": k3, "extra": 1})),
        msg(6, json.dumps({"temperatura": 1})),
        msg(7, json.dumps({"sensor_id": "bad-id"})),
        msg(8, json.dumps({"sensor_id": k3, "temperatura": "warm"})),
        msg(9, json.dumps({"sensor_id": k1.upper()})),
        msg(10, json.dumps({"sensor_id": k2, "localizacao": "y" * 100 + "   "})),
        msg(11, json.dumps({"SENSOR_ID": "{" + k3.replace("-", "") + "}", "temperatura": "99.5",
                            "data_hora": "1975-01-02"})),
        msg(12, json.dumps({"sensor_id": k3, "data_hora": "2026-02-30T10:00:00"})),
        msg(13, '{"sensor_id": "' + k3 + '", "Sensor_Id": "' + k3 + '"}'),
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    decoded = si.decode_messages(df)
    stored = spark.createDataFrame([], "sensor_id string")
    winners = si.first_write_wins(decoded, stored)
    outcome = {r.msg_offset: r.outcome for r in si.classify(decoded, winners).collect()}
    assert outcome == {
        0: "stored", 1: "duplicate_key", 2: "too_long", 3: "malformed", 4: "malformed", 5: "unknown_field",
        6: "null_key", 7: "bad_uuid", 8: "bad_value", 9: "duplicate_key", 10: "stored", 11: "stored",
        12: "bad_value", 13: "malformed",
    }
    stored_rows = {r.msg_offset: r for r in winners.collect()}
    assert stored_rows[0].humidity == 50.0
    assert stored_rows[10].location == "y" * 100
    assert stored_rows[11].sensor_id == k3 and stored_rows[11].temperature == 99.5
    assert stored_rows[11].observed_at == datetime.datetime(1975, 1, 2)


# Generated messages: made-up keys in several spellings, broken JSON, bad values and repeats.
_K = ["0f0e0d0c-0b0a-4909-8807-060504030201", "11111111-2222-4333-8444-555555555555"]
_payloads = st.sampled_from([
    json.dumps({"sensor_id": _K[0], "temperatura": 20.5}),
    json.dumps({"sensor_id": _K[0].upper(), "umidade": "55.5"}),
    json.dumps({"sensor_id": "{" + _K[1].replace("-", "") + "}", "data_hora": "2026-05-01 10:00:00"}),
    json.dumps({"sensor_id": _K[1], "temperatura": "hot"}),
    json.dumps({"sensor_id": _K[1], "localizacao": "z" * 101}),
    json.dumps({"Sensor_Id": _K[1], "sensor_id": _K[1]}),
    json.dumps({"sensor_id": None}),
    '{"sensor_id": "' + _K[0],
    "[]",
    "",
])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads=st.lists(_payloads, max_size=25), stored_first=st.booleans(), parts=st.integers(1, 4))
def test_outcomes_cover_every_message_for_any_partitioning(spark, payloads, stored_first, parts):
    import datetime

    t0 = datetime.datetime(2026, 5, 1)
    msgs = [(i % 2, i, t0 + datetime.timedelta(seconds=i // 3), p) for i, p in enumerate(payloads)]
    stored = [_K[0]] if stored_first else []
    outcome, winners = ref.outcomes(msgs, stored)
    df = spark.createDataFrame(msgs, MESSAGE_SCHEMA).repartition(parts)
    decoded = si.decode_messages(df)
    stored_df = spark.createDataFrame([(k,) for k in stored], "sensor_id string")
    got_winners = si.first_write_wins(decoded, stored_df)
    got = {(r.topic_partition, r.msg_offset): r.outcome for r in si.classify(decoded, got_winners).collect()}
    assert got == outcome
    assert len(got) == len(msgs)
    assert sorted(r.sensor_id for r in got_winners.collect()) == sorted(w[2] for w in winners)


def test_reject_reasons_daily(spark, data_dir):
    stored = [r[0] for r in duck_rows(data_dir, "select sensor_id from sensor_readings")]
    msgs = _messages(data_dir)
    outcome, _ = ref.outcomes(msgs, stored)
    per_day, totals = Counter(), Counter()
    for p, o, pub, _ in msgs:
        totals[pub.date()] += 1
        if outcome[(p, o)] != "stored":
            per_day[(pub.date(), outcome[(p, o)])] += 1
    expected = [(d, r, n, n / totals[d]) for (d, r), n in per_day.items()]
    assert_same_rows(sb.sensor_reject_reasons_daily(spark, data_dir), expected)
