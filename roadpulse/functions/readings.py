"""Column functions for one reading: decoding, cleaning, metrics and labels.

Every function maps columns to a column with built-in expressions only, so a
whole cleaning pipeline stays inside the JVM and in whole-stage code
generation, and serves batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.schemas import READING_FIELDS, READING_SCHEMA, UNKNOWN

# Condition labels. Downstream consumers match on this exact spelling.
CLOSED = "CLOSED"
STAND_STILL = "STAND STILL"
HEAVY = "HEAVY"
MODERATE = "MODERATE"
FREE_FLOW = "FREE_FLOW"
CONGESTED_LABELS = (HEAVY, STAND_STILL, CLOSED)


# The message and the mark after it, as items of one array.
_FRAMED = T.ArrayType(
    T.StructType(
        [
            T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
            for f in READING_SCHEMA
        ]
        + [T.StructField("_mark", T.StringType())]
    )
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(binary: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def framed_reading(json_text: Column | str) -> Column:
    """The parsed message as a struct, for ``whole_reading``."""
    text = _col(json_text)
    # The mark is the second item only if the message is one value; no text can hold its own hash.
    mark = F.xxhash64(text).cast("string")
    framed = F.concat(F.lit("["), text, F.lit(',{"_mark":"'), mark, F.lit('"}]'))
    return F.struct(
        F.from_json(framed, _FRAMED, {"allowSingleQuotes": "false"}).alias("items"),
        mark.alias("mark"),
        _has_bare_nan(text).alias("bare_nan"),
    )


def whole_reading(items: Column, mark: Column, bare_nan: Column) -> Column:
    """The reading in the fields of a ``framed_reading``; NULL unless the message is one object."""
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1))["_mark"] == mark) & ~bare_nan
    return F.when(whole, F.get(items, F.lit(0)))


def typed_field(value: Column, name: str) -> Column:
    """Field ``name`` of a ``whole_reading``; NULL if its value is of the wrong type or infinite."""
    return _typed(value, READING_SCHEMA[name].dataType).alias(name)


def parse_reading(json_text: Column | str) -> Column:
    """Permissive parse of a reading message into the reading struct.

    Only a text that is one JSON object yields fields; names are case-sensitive
    and other keys are ignored. A field that is absent, null or of the wrong type
    is NULL while the other fields survive; so is an infinite number. Any other
    text (empty, truncated, an array, an object with more text after it) gives
    a struct of NULL fields.
    """

    def checked(frame: Column) -> Column:
        reading = whole_reading(frame["items"], frame["mark"], frame["bare_nan"])
        return F.struct(*[typed_field(reading[name], name) for name in READING_FIELDS])

    # Within the array the parse runs once, however many fields are read from it.
    return F.get(F.transform(F.array(framed_reading(json_text)), checked), 0)


def _has_bare_nan(text: Column) -> Column:
    """Whether a text has ``NaN`` or an infinity without quotes, which isn't JSON.

    The parser must accept these words to read them from quoted values, and then does so
    without quotes too. The few texts that hold one are parsed again without them.
    """
    named = text.contains("NaN") | text.contains("INF") | text.contains("Infinity")
    strict = F.from_json(text, "map<string, string>", {"allowNonNumericNumbers": "false"})
    return F.coalesce(named & strict.isNull(), F.lit(False))


def _typed(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):  # parsed as a variant, which keeps the JSON type
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(kind, T.DoubleType):
        return F.when(F.abs(value) != float("inf"), value)
    return value


def normalize_point(point: Column | str) -> Column:
    """Strip surrounding spaces only (tabs and no-break spaces stay); NULL is 'UNKNOWN'."""
    return F.coalesce(F.trim(_col(point)), F.lit(UNKNOWN))


def normalize_frc(frc: Column | str) -> Column:
    """Road class trimmed and upper-cased; NULL is 'UNKNOWN'."""
    return F.coalesce(F.upper(F.trim(_col(frc))), F.lit(UNKNOWN))


def fill_double(value: Column | str) -> Column:
    """NULL or NaN becomes 0.0, as a missing measurement is read downstream."""
    c = _col(value)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def fill_int(value: Column | str) -> Column:
    return F.coalesce(_col(value), F.lit(0))


def fill_bool(value: Column | str) -> Column:
    return F.coalesce(_col(value), F.lit(False))


def congestion_ratio(current_speed: Column | str, free_flow_speed: Column | str) -> Column:
    """Observed over free-flow speed, unclamped; lower means more congested.

    ``try_divide`` keeps a zero free-flow speed from failing the job under ANSI
    arithmetic; the validity filters drop such rows anyway.
    """
    return F.try_divide(_col(current_speed), _col(free_flow_speed))


def delay_seconds(current_time: Column | str, free_flow_time: Column | str) -> Column:
    """Observed minus free-flow travel time in seconds; may be negative. Overflow gives NULL."""
    return F.try_subtract(_col(current_time), _col(free_flow_time))


def condition_by_thresholds(ratio: Column | str, closed: Column | str) -> Column:
    """Feature-profile label: closed, then ratio < 0.3, < 0.6, < 0.9, else free flow."""
    r = _col(ratio)
    return (
        F.when(_col(closed), F.lit(CLOSED))
        .when(r < 0.3, F.lit(STAND_STILL))
        .when(r < 0.6, F.lit(HEAVY))
        .when(r < 0.9, F.lit(MODERATE))
        .otherwise(F.lit(FREE_FLOW))
    )


def condition_by_bands(ratio: Column | str, closed: Column | str) -> Column:
    """Ingest-profile label, kept for parity with the clean-ingest stream.

    First match wins: closed; ratio in [0.20, 0.49] moderate; [0.50, 0.80]
    heavy; [0.81, 1.00] stand-still; anything else, including stopped traffic
    and the gaps between bands, free flow. The bands run the opposite way to
    the ratio's meaning; ``condition_by_thresholds`` is the consistent label.
    """
    r = _col(ratio)
    return (
        F.when(_col(closed), F.lit(CLOSED))
        .when(r.between(0.20, 0.49), F.lit(MODERATE))
        .when(r.between(0.50, 0.80), F.lit(HEAVY))
        .when(r.between(0.81, 1.00), F.lit(STAND_STILL))
        .otherwise(F.lit(FREE_FLOW))
    )


def is_congested(label: Column | str) -> Column:
    """Heavy, stand-still or closed."""
    return _col(label).isin(*CONGESTED_LABELS)
