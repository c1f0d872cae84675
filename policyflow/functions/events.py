"""Event expressions: shape a policy row into the published event, encode it
as JSON and decode JSON messages back into typed columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policyflow.functions.numbers import parse_number_or_zero
from policyflow.schemas import AMOUNT_COLUMNS, EVENT_COLUMNS, EVENT_SCHEMA, SOURCE_COLUMNS

# ISO-8601 local time without zone, always with microseconds.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def stamp_event_time(clock: Column | None = None) -> Column:
    """Publish time as zone-less ISO-8601 text; the clock defaults to now."""
    return F.date_format(clock if clock is not None else F.current_timestamp(), EVENT_TIME_FORMAT)


def normalize_event(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Project raw text rows to the twelve-field event: text kept as is with
    NULL as empty text, amounts read leniently with 0.0 as fallback."""
    cols = [stamp_event_time(clock).alias("timestamp")]
    for c in SOURCE_COLUMNS:
        if c in AMOUNT_COLUMNS:
            cols.append(parse_number_or_zero(F.col(c)).alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
    return df.select(cols)


def encode_event(df: DataFrame) -> Column:
    """UTF-8 JSON bytes of an event row with all twelve keys present.

    NaN and infinite amounts are written as bare numbers, as they are read.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"})
    bare = F.regexp_replace(body, f'("(?:{"|".join(AMOUNT_COLUMNS)})":)"(NaN|-?Infinity)"', "$1$2")
    return F.encode(bare, "UTF-8")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_object(value: Column, schema: StructType | str) -> Column:
    """A message parsed as ``schema`` if it is exactly one JSON object, else NULL.

    White space around the object is allowed; other text, further objects and
    single quotes are not. Each message is parsed once.
    """
    text = value.cast("string")
    kind = schema if isinstance(schema, str) else schema.simpleString()
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    whole = F.when(text.rlike(r"(?s)^\s*\{.*\}\s*$"), alone)
    return bound(whole, lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))


def is_json_number(value: Column) -> Column:
    """Whether a variant holds a number; NaN and the infinities are numbers, quoted ones are text."""
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def decode_event(value: Column) -> Column:
    """Struct of the twelve event fields parsed from message bytes.

    Keys bind by exact name; a number in a text field keeps its text, a
    non-number in an amount gives NULL in that field only, and anything that
    is not one JSON object gives NULL in every field.
    """
    def typed(event: Column) -> Column:
        def amount(c: str) -> Column:
            # The parser takes a quoted "NaN" or "Infinity" for a number; only such values are looked at again.
            special = F.isnan(event[c]) | (F.abs(event[c]) == float("inf"))
            return F.when(~special | is_json_number(json_object(value, f"struct<`{c}`: variant>")[c]), event[c])

        return F.struct(*[(amount(c) if c in AMOUNT_COLUMNS else event[c]).alias(c) for c in EVENT_COLUMNS])

    return bound(json_object(value, EVENT_SCHEMA), typed)


def parsed_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add a parsed message as a column that later steps only read.

    Spark copies a plain column's expression into every filter and aggregate
    that uses it, and would parse a message once for each; the only element of
    an exploded array is computed once.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def decoded_fields(alias: str = "event") -> list[Column]:
    return [F.col(f"{alias}.{c}").alias(c) for c in EVENT_COLUMNS]
