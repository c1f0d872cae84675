"""Months whose totals a new export changes.

Merging an export replaces the earlier version of each entry it holds. To a
month's totals that is a signed change: the old version leaves its month, the
new one joins its own. Adding the changes up in the order of the exports gives
every month's figures after every export, without merging the table again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.operators.reports import EXACT, total_from_parts

ORDER = ["exported_at", "export_id"]
_INF = float("inf")


def _signed_parts() -> dict[str, Column]:
    """Parts of an exact total (see ``reports.total_parts``) that can also shrink; ``signo`` is 1 or -1."""
    sign, x = F.col("signo"), F.col("Monto_Poliza")
    finite = F.when(~F.isnan(x) & (F.abs(x) != _INF), x)
    exact = finite.try_cast(EXACT)

    def counted(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, sign)), F.lit(0))

    return {"m_dec": F.coalesce(F.try_sum(F.when(sign > 0, exact).otherwise(-exact)), F.lit(0).cast(EXACT)),
            "m_wide": counted(finite.isNotNull() & exact.isNull()), "m_dbl": F.coalesce(F.sum(finite * sign), F.lit(0.0)),
            "m_n": counted(finite.isNotNull()), "m_nan": counted(F.isnan(x)),
            "m_pinf": counted(x == _INF), "m_ninf": counted(x == -_INF)}


def restated_months(versions: DataFrame) -> DataFrame:
    """One row per export and calendar month whose figures the export's merge changes.

    ``versions`` are the cleaned export records with ``exported_at``,
    ``export_id`` and ``line_no``. Records without an id are not merged, and
    entries without a registration date belong to no month. A month without
    entries has 0 policies and a NULL amount.
    """
    merged = F.struct("Fecha_Registro", "Monto_Poliza")
    # An export's last record of an entry is what its merge leaves; an entry has at most one row per export from here on.
    kept = (versions.where(F.col("ID_Ingreso").isNotNull()).groupBy("ID_Ingreso", *ORDER)
            .agg(F.max_by(merged, F.col("line_no")).alias("nueva")))
    replaced = kept.withColumn("anterior", F.lag("nueva").over(Window.partitionBy("ID_Ingreso").orderBy(*ORDER)))
    changes = replaced.select(*ORDER, F.inline(F.array(
        F.struct(F.lit(1).alias("signo"), F.col("nueva").alias("v")), F.struct(F.lit(-1).alias("signo"), F.col("anterior").alias("v")))))
    monthly = (changes.select(*ORDER, "signo", "v.*").where(F.col("Fecha_Registro").isNotNull())
               .groupBy(*ORDER, F.year("Fecha_Registro").alias("Anio"), F.month("Fecha_Registro").alias("Mes"))
               .agg(F.sum("signo").alias("polizas"), *[part.alias(name) for name, part in _signed_parts().items()]))
    sofar = Window.partitionBy("Anio", "Mes").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    parts = ["polizas", *_signed_parts()]
    running = monthly.select(*ORDER, "Anio", "Mes", *[F.sum(x).over(sofar).cast(monthly.schema[x].dataType).alias(x) for x in parts])
    known = running.withColumn("m_dec", F.when(F.col("m_n") > 0, F.col("m_dec"))).withColumn("m_dbl", F.when(F.col("m_n") > 0, F.col("m_dbl")))
    after = known.select(*ORDER, "Anio", "Mes", F.col("polizas").alias("Polizas_Despues"),
                         F.round(total_from_parts("m"), 2).alias("Monto_Despues"))
    earlier = Window.partitionBy("Anio", "Mes").orderBy(*ORDER)
    both = after.withColumns({"Polizas_Antes": F.coalesce(F.lag("Polizas_Despues").over(earlier), F.lit(0).cast("long")),
                              "Monto_Antes": F.lag("Monto_Despues").over(earlier)})
    changed = (F.col("Polizas_Antes") != F.col("Polizas_Despues")) | ~F.col("Monto_Antes").eqNullSafe(F.col("Monto_Despues"))
    return both.where(changed).select("export_id", "Anio", "Mes", "Polizas_Antes", "Polizas_Despues", "Monto_Antes", "Monto_Despues")
