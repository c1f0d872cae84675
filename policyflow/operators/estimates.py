"""Estimates per insurer: distinct clients, amount quantiles, monthly
forecasts and unusual entries. All use Spark's built-in aggregates, which
merge partial states on the map side, so a hot insurer is never gathered
into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.operators.joins import join_checked, join_on_keys
from policyflow.operators.reports import product_line

# Relative standard deviation of the HyperLogLog++ sketch behind the
# distinct-client estimate: about 1%, well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group
# size, so 1000 keeps every estimate well inside a 1% rank error.
QUANTILE_ACCURACY = 1_000


def approx_distinct_clients_by_insurer(df: DataFrame) -> DataFrame:
    """Rows (exact) and an estimate of distinct client names per insurer."""
    return df.groupBy("Nombre_Aseguradora").agg(
        F.count(F.lit(1)).alias("Filas"),
        F.least(F.count(F.lit(1)), F.approx_count_distinct("Nombre_Cliente", DISTINCT_RSD)).alias("Clientes_Aprox"),
    )


def amount_quantiles_by_insurer(df: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite amounts per insurer."""
    m = F.col("Monto_Poliza")
    finite = df.filter(m.isNotNull() & ~F.isnan(m) & (F.abs(m) != F.lit(float("inf"))))
    q = F.percentile_approx(m, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = finite.groupBy("Nombre_Aseguradora").agg(F.count(m).alias("Valores"), q.alias("__q"))
    return agg.select("Nombre_Aseguradora", "Valores", F.col("__q")[0].alias("P50"),
                      F.col("__q")[1].alias("P90"), F.col("__q")[2].alias("P99"))


def monthly_amount_forecast(df: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` monthly totals per insurer.

    Each insurer's monthly totals from its first month to its last (months
    without rows count as 0) are fitted with a least-squares line
    (``regr_slope``/``regr_intercept``), which is extended past the last
    month. Months whose total is unknown, NaN or infinite are left out.
    """
    dated = df.filter(F.col("Fecha_Registro").isNotNull()).withColumn(
        "__m", F.year("Fecha_Registro") * 12 + F.month("Fecha_Registro") - 1)
    monthly = dated.groupBy("Nombre_Aseguradora", "__m").agg(F.sum("Monto_Poliza").alias("__total"))
    usable = F.col("__total").isNotNull() & ~F.isnan("__total") & (F.abs("__total") != F.lit(float("inf")))
    monthly = monthly.withColumn("__usable", usable)
    span = monthly.groupBy("Nombre_Aseguradora").agg(F.min("__m").alias("__first"), F.max("__m").alias("__last"))
    window = span.select("Nombre_Aseguradora", "__last",
                         F.explode(F.sequence("__first", "__last"))
                         .alias("__m"))
    filled = (join_on_keys(window, monthly, ["Nombre_Aseguradora", "__m"], "left")
              .where(F.coalesce("__usable", F.lit(True))).withColumn("__total", F.coalesce("__total", F.lit(0.0))))
    x = (F.col("__m") - F.col("__last")).cast("double")
    fit = filled.groupBy("Nombre_Aseguradora", "__last").agg(
        F.regr_slope("__total", x).alias("Pendiente"),
        F.regr_intercept("__total", x).alias("Intercepto"),
        F.count(F.lit(1)).alias("Meses_Historia"),
        F.avg("__total").alias("__mean"))
    steps = fit.withColumn("Paso", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    month_index = F.col("__last") + F.col("Paso")
    forecast = F.coalesce(F.col("Intercepto") + F.col("Pendiente") * F.col("Paso"), F.col("__mean"))
    return steps.select(
        "Nombre_Aseguradora",
        F.floor(month_index / 12).cast("int").alias("Anio"),
        (month_index % 12 + 1).cast("int").alias("Mes"),
        "Paso",
        F.greatest(forecast, F.lit(0.0)).alias("Monto_Pronosticado"),
        "Pendiente", "Meses_Historia")


def policy_amount_anomalies(df: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each entry's amount, premium, expenses and issue lag against its
    insurer and product line (the letters before the policy number's dash).

    Scores are robust z-scores: (value - median) / (1.4826 * MAD), where the
    median and the median absolute deviation come from Spark's quantile
    sketch per (insurer, product). The per-group statistics (one row per
    group) are joined to the entries. The entry's score is its largest
    absolute score, infinite for an infinite value; ``Atipico`` marks scores
    above ``threshold``.
    """
    measures = {"Monto_Poliza": "Monto", "Valor_Prima_Neta": "Prima", "Valor_Gastos": "Gastos",
                "Dias_Entre_Expedicion_Registro": "Desfase"}
    keyed = df.withColumn("Producto", product_line(F.col("Numero_Poliza")))
    group = ["Nombre_Aseguradora", "Producto"]
    finite = {c: F.when(~F.isnan(F.col(c).cast("double")) & (F.abs(F.col(c).cast("double")) != float("inf")),
                        F.col(c).cast("double")) for c in measures}
    medians = keyed.groupBy(*group).agg(
        *[F.percentile_approx(finite[c], 0.5, QUANTILE_ACCURACY).alias(f"__med_{c}") for c in measures])
    with_med = join_checked(keyed, medians, group, "left", null_safe=True)
    deviations = with_med.select(*group, *[F.abs(finite[c] - F.col(f"__med_{c}")).alias(f"__dev_{c}")
                                          for c in measures])
    mads = deviations.groupBy(*group).agg(
        *[F.percentile_approx(f"__dev_{c}", 0.5, QUANTILE_ACCURACY).alias(f"__mad_{c}") for c in measures])
    scored = join_checked(with_med, mads, group, "left", null_safe=True)
    cols = []
    for c, label in measures.items():
        scale = F.col(f"__mad_{c}") * 1.4826
        value = F.col(c).cast("double")
        cols.append(F.when(F.abs(value) == float("inf"), value)
                    .when(scale > 0, (finite[c] - F.col(f"__med_{c}")) / scale).alias(f"Z_{label}"))
    out = scored.select("ID_Ingreso", "Numero_Poliza", *group, *measures.keys(), *cols)
    zs = [F.abs(F.col(f"Z_{label}")) for label in measures.values()]
    worst = F.greatest(*[F.coalesce(z, F.lit(0.0)) for z in zs])
    return out.withColumn("Puntaje", worst).withColumn("Atipico", F.col("Puntaje") > threshold)
