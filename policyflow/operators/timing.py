"""Arrival timing of topic messages against their own event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.functions.events import json_object, parsed_once
from policyflow.functions.dates import parse_event_time


def with_delay(messages: DataFrame) -> DataFrame:
    """Topic records with the decoded event time (hora_evento, UTC), whether
    the value is one JSON object, and Retraso_Segundos: arrival minus event
    time in seconds, to the microsecond."""
    # The key/value map gives both the event time text and whether the value is a JSON object at all.
    parsed = parsed_once(messages, json_object(F.col("value"), "map<string,string>"), "__f")
    hora = parse_event_time(F.col("__f")["timestamp"])
    delay = (F.unix_micros(F.col("timestamp")) - F.unix_micros(hora)) / F.lit(1_000_000.0)
    is_object = F.col("__f").isNotNull()
    return parsed.select("partition", "offset", "timestamp", hora.alias("hora_evento"),
                         is_object.alias("es_objeto"), delay.alias("Retraso_Segundos"))


def late_messages(messages: DataFrame, umbral_minutos: float = 60) -> DataFrame:
    """Messages that reached the topic more than ``umbral_minutos`` after
    their event time. Row-local: no shuffle, no dependence on order."""
    timed = with_delay(messages)
    return (timed.filter(F.col("hora_evento").isNotNull()
                         & (F.col("Retraso_Segundos") > F.lit(umbral_minutos * 60.0)))
            .select("partition", "offset", "hora_evento", "timestamp", "Retraso_Segundos"))


def message_delay_by_hour(messages: DataFrame) -> DataFrame:
    """Per hour of arrival: messages, malformed ones, readable event times and delay."""
    timed = with_delay(messages)
    d = F.col("Retraso_Segundos")
    # Whole UTC hours, whatever the session's time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 3600) * 3600)
    return (timed.groupBy(hour.alias("Hora")).agg(
        F.count(F.lit(1)).alias("Mensajes"),
        F.count(F.when(~F.col("es_objeto"), 1)).alias("Malformados"),
        F.count("hora_evento").alias("Con_Hora"),
        F.avg(d).alias("Retraso_Promedio"),
        F.max(d).alias("Retraso_Maximo"),
    ).orderBy("Hora"))


# ----- the same queries as DuckDB SQL over a view named policy_messages ------------------------

_EVENT_TIME = """
WITH m AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
               AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS j
  FROM policy_messages),
t AS (
  SELECT *, CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                                        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                 THEN CAST(replace(json_extract_string(j, '$.timestamp'), 'T', ' ') AS TIMESTAMP) END AS hora
  FROM m),
d AS (
  SELECT *, (epoch_us("timestamp") - epoch_us(hora)) / 1000000.0 AS retraso FROM t)
"""

LATE_MESSAGES_SQL = _EVENT_TIME + """
SELECT "partition", "offset", hora AS hora_evento, "timestamp", retraso AS Retraso_Segundos
FROM d WHERE hora IS NOT NULL AND retraso > 3600"""

MESSAGE_DELAY_BY_HOUR_SQL = _EVENT_TIME + """
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS Hora, count(*) AS Mensajes,
       count(*) FILTER (WHERE j IS NULL) AS Malformados, count(hora) AS Con_Hora,
       avg(retraso) AS Retraso_Promedio, max(retraso) AS Retraso_Maximo
FROM d GROUP BY 1"""
