"""Monthly totals per insurer of a cleaned history and of events that came later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.operators.reports import total_from_parts, total_parts

MONTH = ["Nombre_Aseguradora", "Anio", "Mes"]


def month_parts(cleaned: DataFrame, *keys: str) -> DataFrame:
    """Rows (``Filas``) and the parts of an exact total per insurer and registration month, and per further ``keys``."""
    dated = cleaned.withColumns({"Anio": F.year("Fecha_Registro"), "Mes": F.month("Fecha_Registro")})
    return dated.groupBy(*MONTH, *keys).agg(F.count("*").alias("Filas"), *total_parts("Monto_Poliza", "m"))


def add_up(parts: DataFrame, *counts: str) -> DataFrame:
    """One row per insurer and month from any number of parts; ``counts`` are added beside the totals."""
    totals = [x for x in parts.columns if x.startswith("m_")]
    return parts.groupBy(*MONTH).agg(*[F.try_sum(x).cast(parts.schema[x].dataType).alias(x) for x in [*counts, *totals]])


def current_totals(history: DataFrame, live: DataFrame) -> DataFrame:
    """Rows of each side and their common total per insurer and month, from the ``month_parts`` of both.

    Names compare exactly; a NULL name, or no registration date, is a group of its own.
    """
    none = F.lit(0).cast("long")
    both = (history.withColumns({"Polizas_Historia": F.col("Filas"), "Polizas_Vivas": none})
            .unionByName(live.withColumns({"Polizas_Historia": none, "Polizas_Vivas": F.col("Filas")})))
    return add_up(both, "Polizas_Historia", "Polizas_Vivas").select(
        *MONTH, "Polizas_Historia", "Polizas_Vivas", total_from_parts("m").alias("Monto_Total"))
