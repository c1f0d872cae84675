"""Working sessions: runs of events with no long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.operators.reports import total_parts

SUMS = ["Mensajes", "m_dec", "m_wide", "m_dbl", "m_n", "m_nan", "m_pinf", "m_ninf"]


def session_parts(events: DataFrame, who: str, at: str) -> DataFrame:
    """Events put together by minute: whoever has most of them gets no more than a row per minute."""
    return events.groupBy(who, F.floor(F.unix_seconds(at) / 60).alias("minuto")).agg(
        F.min(at).alias("Inicio"), F.max(at).alias("Fin"), F.count("*").alias("Mensajes"), *total_parts("Monto_Poliza", "m")).drop("minuto")


def merge_sessions(parts: DataFrame, who: str, pause: Column) -> DataFrame:
    """Sessions from parts of sessions: two are one if the later begins at most ``pause`` after the earlier ends.

    Merging merged sessions with further parts gives what merging all parts at
    once would, so late events may close a gap at any time.
    """
    ordered = Window.partitionBy(who).orderBy("Inicio", "Fin")
    reached = F.max("Fin").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("Inicio") > reached + pause, F.lit(True))
    numbered = parts.withColumn("nueva", begins.cast("int")).withColumn("sesion", F.sum("nueva").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(who, "sesion").agg(F.min("Inicio").alias("Inicio"), F.max("Fin").alias("Fin"),
                                                 *[F.sum(x).cast(parts.schema[x].dataType).alias(x) for x in SUMS])
    return merged.drop("sesion")
