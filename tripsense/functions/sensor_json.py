"""Decoding and validation of sensor-reading messages (UTF-8 JSON payloads).

A valid payload is one JSON object with the fields ``sensor_id`` (UUID text),
``temperatura`` and ``umidade`` (numbers), ``data_hora`` (ISO-8601 text) and
``localizacao`` (text). Field names match ignoring case. The decoding runs in
the JVM: ``json_object_keys`` checks the object and lists its names (repeats
kept), and ``try_parse_json`` turns it into a VARIANT map whose values keep
their JSON types, so a number, a numeric string and a null stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a reading message, lower case.
SENSOR_ID = "sensor_id"
TEMPERATURE = "temperatura"
HUMIDITY = "umidade"
OBSERVED = "data_hora"
LOCATION = "localizacao"
FIELDS = (SENSOR_ID, TEMPERATURE, HUMIDITY, OBSERVED, LOCATION)

# Longest location the readings table holds.
MAX_LOCATION = 100

# Reject reasons, in the order they are checked.
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
NULL_KEY = "null_key"
BAD_UUID = "bad_uuid"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"
REASONS = (MALFORMED, UNKNOWN_FIELD, NULL_KEY, BAD_UUID, BAD_VALUE, TOO_LONG, DUPLICATE_KEY)

_HEX = "[0-9a-fA-F]"
_GROUPED = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
_PLAIN = f"{_HEX}{{32}}"
# 32 hex digits, ungrouped or grouped 8-4-4-4-12, optionally in braces.
UUID_PATTERN = f"^(?:{_GROUPED}|{_PLAIN}|\\{{{_GROUPED}\\}}|\\{{{_PLAIN}\\}})\\z"

# yyyy-MM-dd, optionally with T or space, HH:mm:ss, a fraction and a zone suffix.
ISO_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)

# Text of a decimal number: optional minus, digits, optional point and digits.
DECIMAL_TEXT = r"^-?\d+(\.\d+)?\z"

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_uuid(raw: Column | str) -> Column:
    """Lower-case hyphenated 8-4-4-4-12 form of a valid UUID text, else NULL."""
    r = _as_col(raw)
    digits = F.lower(F.regexp_replace(r, r"[{}\-]", ""))
    grouped = F.regexp_replace(digits, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(r.rlike(UUID_PATTERN), grouped)


def parse_iso_time(text: Column | str) -> Column:
    """ISO-8601 text -> ``timestamp_ntz``; any zone suffix is ignored, a date alone is midnight.

    The shape is checked with one regular expression; the strict string cast
    then rejects impossible dates and times (30 February, hour 25, second 60).
    """
    t = _as_col(text)
    local = F.regexp_replace(t, r"(Z|[+-]\d{2}:\d{2})$", "")
    return F.when(t.rlike(ISO_TIME_PATTERN), local.try_cast("timestamp_ntz"))


def payload_keys(payload: Column | str) -> Column:
    """Names of the payload's fields in order, repeats kept; NULL when not one JSON object.

    Spark's JSON functions stop reading at the end of the first value. As the first of two array
    elements, the second a number that depends on the payload, the object must be all there is.
    """
    p = _as_col(payload)
    mark = F.xxhash64(p).cast("string")
    listed = F.concat(F.lit("["), p, F.lit(","), mark, F.lit("]"))
    alone = (F.json_array_length(listed) == 2) & (F.get_json_object(listed, "$[1]") == mark)
    return F.when(alone, F.json_object_keys(p))


def exact_fields(payload: Column | str) -> Column:
    """Struct of the reading fields by exact name as VARIANT values; of repeated names the last counts."""
    return F.from_json(_as_col(payload), ", ".join(f"{f} variant" for f in FIELDS))


def location_text(payload: Column | str) -> Column:
    """The location string of any JSON object, its name matched ignoring case; of several the last."""
    values = F.try_variant_get(F.try_parse_json(_as_col(payload)), "$", "map<string,variant>")
    texts = F.filter(F.map_entries(values), lambda e: (F.lower(e["key"]) == LOCATION) & is_json_string(e["value"]))
    last = F.try_variant_get(F.try_element_at(texts, F.lit(-1))["value"], "$", "string")
    # Exactly repeated names do not parse to a VARIANT object.
    return F.when(values.isNotNull(), last).otherwise(string_value(exact_fields(payload)[LOCATION]))


def payload_fields(payload: Column | str, keys: Column) -> Column:
    """Map from lower-cased field name to VARIANT value; NULL unless names are unique ignoring case."""
    lowered = F.transform(keys, F.lower)
    unique = F.size(F.array_distinct(lowered)) == F.size(lowered)
    parsed = F.try_variant_get(F.try_parse_json(_as_col(payload)), "$", "map<string,variant>")
    return F.when(keys.isNotNull() & unique, F.transform_keys(parsed, lambda k, _: F.lower(k)))


def variant_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID, ..."""
    return F.schema_of_variant(value)


def is_number_type(vtype: Column) -> Column:
    """Whether a VARIANT type name is a JSON number."""
    return vtype.isin(*_NUMBER_TYPES) | vtype.startswith("DECIMAL")


def is_json_number(value: Column) -> Column:
    return is_number_type(variant_type(value))


def is_json_string(value: Column) -> Column:
    return variant_type(value) == F.lit("STRING")


def is_null_type(vtype: Column) -> Column:
    """True for an absent field (NULL type name) or a JSON null (VOID)."""
    return vtype.isNull() | (vtype == F.lit("VOID"))


def string_of(value: Column, vtype: Column) -> Column:
    """The string of a JSON string value, else NULL."""
    return F.when(vtype == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def number_of(value: Column, vtype: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as double; else NULL."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(is_number_type(vtype), F.try_variant_get(value, "$", "double")).when(
        (vtype == F.lit("STRING")) & text.rlike(DECIMAL_TEXT), text.try_cast("double")
    )


def string_value(value: Column) -> Column:
    """The string of a JSON string value, else NULL."""
    return string_of(value, variant_type(value))


def number_value(value: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as double; else NULL."""
    return number_of(value, variant_type(value))


def with_decoded_payload(df, payload: str = "payload"):
    """Add ``keys``, ``fields`` and one VARIANT column ``f_<field>`` per reading field.

    Three projections: the parse and the lower-cased map are computed once per
    message and the field lookups read the materialised map column.
    """
    staged = df.withColumn("keys", payload_keys(payload))
    staged = staged.withColumn("fields", payload_fields(payload, F.col("keys")))

    def field(name: str) -> Column:
        return F.try_element_at(F.col("fields"), F.lit(name))

    return staged.withColumns(
        {
            "f_sensor_id": field(SENSOR_ID),
            "f_temperature": field(TEMPERATURE),
            "f_humidity": field(HUMIDITY),
            "f_observed": field(OBSERVED),
            "f_location": field(LOCATION),
        }
    )


def reject_reason(
    keys: Column,
    fields: Column,
    id_type: Column,
    raw_id: Column,
    temperature_type: Column,
    temperature: Column,
    humidity_type: Column,
    humidity: Column,
    observed_type: Column,
    observed_at: Column,
    location: Column,
) -> Column:
    """First reason a decoded message cannot be stored, or NULL; duplicates are judged later.

    Takes the per-field VARIANT type names and the typed values, computed once
    per message by the caller.
    """
    lowered = F.transform(keys, F.lower)
    unknown = F.exists(lowered, lambda k: ~k.isin(*FIELDS))

    def bad_number(vtype: Column, value: Column) -> Column:
        return ~is_null_type(vtype) & value.isNull()

    bad_time = ~is_null_type(observed_type) & observed_at.isNull()
    return (
        F.when(fields.isNull(), F.lit(MALFORMED))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(is_null_type(id_type), F.lit(NULL_KEY))
        .when(raw_id.isNull() | ~raw_id.rlike(UUID_PATTERN), F.lit(BAD_UUID))
        .when(
            bad_number(temperature_type, temperature) | bad_number(humidity_type, humidity) | bad_time,
            F.lit(BAD_VALUE),
        )
        .when(F.char_length(F.rtrim(location)) > MAX_LOCATION, F.lit(TOO_LONG))
    )


def stored_location(location: Column) -> Column:
    """Location as stored: cut to the limit when only spaces lie beyond it."""
    return F.when(
        F.char_length(location) > MAX_LOCATION, F.substring(location, 1, MAX_LOCATION)
    ).otherwise(location)
