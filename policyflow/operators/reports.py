"""Reports over cleaned policy rows and over decoded policy events.

Every report is a lazy DataFrame. Aggregations are partial on the map side,
so a hot insurer, advisor or client adds rows to one partial aggregate, not
to one task. Totals are double sums: NULLs are skipped, a NaN makes the total
NaN and infinities add as numbers do. Means divide a total by the number of
values summed, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.operators.cleaning import CLEAN_ADVANCED_SQL, CLEAN_BASIC_SQL
from policyflow.operators.ranking import top_k, top_k_per_group
from policyflow.schemas import AMOUNT_COLUMNS

AMOUNT = "Monto_Poliza"


def total(c: str = AMOUNT) -> Column:
    return F.sum(F.col(c))


def mean_of_known(c: str = AMOUNT) -> Column:
    return F.try_divide(F.sum(F.col(c)), F.count(F.col(c)))


# Exact totals. Double sums depend on the order rows are added, which moves a
# rounded mean across a half at times. Totals that get rounded are therefore
# kept as exact decimal sums of the finite amounts, with NaN and infinities
# counted apart (NaN, or both infinities, make the total NaN; one infinity
# wins), and a double sum as fallback for amounts too large for the decimal.
# Every part is a plain mergeable aggregate, so it also works as stream state.
EXACT = "decimal(38,10)"
_INF = float("inf")


def total_parts(c: str, prefix: str) -> list[Column]:
    x = F.col(c)
    finite = F.when(~F.isnan(x) & (F.abs(x) != F.lit(_INF)), x)
    dec = finite.try_cast(EXACT)
    return [
        F.try_sum(dec).alias(f"{prefix}_dec"),
        F.count(F.when(finite.isNotNull() & dec.isNull(), 1)).alias(f"{prefix}_wide"),
        F.sum(finite).alias(f"{prefix}_dbl"),
        F.count(finite).alias(f"{prefix}_n"),
        F.count(F.when(F.isnan(x), 1)).alias(f"{prefix}_nan"),
        F.count(F.when(x == F.lit(_INF), 1)).alias(f"{prefix}_pinf"),
        F.count(F.when(x == F.lit(-_INF), 1)).alias(f"{prefix}_ninf"),
    ]


def _part(prefix: str, name: str) -> Column:
    return F.col(f"{prefix}_{name}")


def _special_total(prefix: str) -> Column:
    nan, pinf, ninf = _part(prefix, "nan"), _part(prefix, "pinf"), _part(prefix, "ninf")
    return (F.when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
            .when(pinf > 0, F.lit(_INF)).when(ninf > 0, F.lit(-_INF)))


def _exact_ok(prefix: str) -> Column:
    return (_part(prefix, "wide") == 0) & (_part(prefix, "dec").isNotNull() | (_part(prefix, "n") == 0))


def total_from_parts(prefix: str) -> Column:
    """The total of the amounts; NULL when there are none."""
    finite = F.when(_exact_ok(prefix), _part(prefix, "dec").cast("double")).otherwise(_part(prefix, "dbl"))
    return F.coalesce(_special_total(prefix), finite)


def rounded_mean_from_parts(prefix: str, scale: int = 2) -> Column:
    """The total over the number of amounts, rounded half away from zero."""
    values = _part(prefix, "n") + _part(prefix, "nan") + _part(prefix, "pinf") + _part(prefix, "ninf")
    exact = F.round(F.try_divide(_part(prefix, "dec").cast("double"), _part(prefix, "n")), scale)
    approx = F.round(F.try_divide(_part(prefix, "dbl"), _part(prefix, "n")), scale)
    finite = F.when(_exact_ok(prefix), exact).otherwise(approx)
    return F.when(values > 0, F.coalesce(_special_total(prefix), finite))


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"Anio": F.year("Fecha_Registro"), "Mes": F.month("Fecha_Registro")})


def _month_index(anio: Column, mes: Column) -> Column:
    return anio * 12 + mes


# ----- basic profile reports ------------------------------------------------------------------

def describe_columns(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric and
    text column of basic-cleaned rows, computed in one aggregation pass.

    Numeric columns are summarised as doubles; NaN counts as a value and sorts
    above every number. Text columns report counts as text, mean and standard
    deviation over the values that read as numbers, and min/max by code point.
    """
    numeric = ["ID_Ingreso"] + AMOUNT_COLUMNS
    text = ["Nombre_Aseguradora", "Numero_Poliza", "Nombre_Asesor_Comercial", "Nombre_Cliente",
            "Metodo_Pago", "AnioMes_Registro"]
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"count_{c}"), F.avg(x).alias(f"mean_{c}"),
                 F.stddev_samp(x).alias(f"stddev_{c}"), F.min(x).alias(f"min_{c}"),
                 F.max(x).alias(f"max_{c}")]
    for c in text:
        # Only text that can start a number is cast; the rest skips the cast.
        x = F.when(F.col(c).rlike(r"(?i)^\s*[+-]?(\d|\.\d|nan|inf)"), F.col(c).try_cast("double"))
        aggs += [F.count(F.col(c)).alias(f"count_{c}"), F.avg(x).alias(f"mean_{c}"),
                 F.stddev_samp(x).alias(f"stddev_{c}"), F.min(F.col(c)).alias(f"min_{c}"),
                 F.max(F.col(c)).alias(f"max_{c}")]
    stats = df.agg(*aggs)
    # One aggregation pass; its single row is turned into five rows by stack.
    summaries = ["count", "mean", "stddev", "min", "max"]
    entries = []
    for summary in summaries:
        values = [f"CAST(`{summary}_{c}` AS DOUBLE)" for c in numeric]
        values += [f"CAST(`{summary}_{c}` AS STRING)" for c in text]
        entries.append(", ".join([f"'{summary}'"] + values))
    out_cols = ", ".join(["summary"] + numeric + text)
    return stats.selectExpr(f"stack({len(summaries)}, {', '.join(entries)}) AS ({out_cols})")


def policies_by_insurer(df: DataFrame) -> DataFrame:
    """Rows per insurer name as given, most first."""
    return (df.groupBy("Nombre_Aseguradora").count()
            .orderBy(F.col("count").desc(), F.col("Nombre_Aseguradora").asc_nulls_first()))


def amount_by_payment_method(df: DataFrame) -> DataFrame:
    """Total amount per payment method (after the card relabel)."""
    return df.groupBy("Metodo_Pago").agg(total().alias("Monto_Total"))


def policies_by_month(df: DataFrame) -> DataFrame:
    """Rows per year-month key, in calendar order, NULL first."""
    return (df.groupBy("AnioMes_Registro").count()
            .orderBy(F.col("AnioMes_Registro").asc_nulls_first()))


# ----- advanced profile reports ---------------------------------------------------------------

def monthly_summary(df: DataFrame) -> DataFrame:
    """Rows, total and mean amount per registration year and month."""
    return (_year_month(df).groupBy("Anio", "Mes")
            .agg(F.count(F.lit(1)).alias("Total_Polizas"), total().alias("Monto_Total"),
                 mean_of_known().alias("Promedio_Monto"))
            .orderBy(F.col("Anio").asc_nulls_first(), F.col("Mes").asc_nulls_first()))


def top_clients(df: DataFrame, k: int = 10) -> DataFrame:
    """The k cleaned client names with the largest total; ties by name."""
    per_client = df.groupBy("Nombre_Cliente").agg(total().alias("Monto_Total"))
    return top_k(per_client, k, F.col("Monto_Total").desc_nulls_last(),
                 F.col("Nombre_Cliente").asc_nulls_first())


def payment_method_share(df: DataFrame) -> DataFrame:
    """Rows, total and percentage of all rows per payment method.

    The grand row count is a window over the few grouped rows, so the input
    is scanned once and nothing is collected to the driver.
    """
    per_method = df.groupBy("Metodo_Pago").agg(F.count(F.lit(1)).alias("Cantidad"),
                                               total().alias("Monto_Total"))
    all_rows = F.sum("Cantidad").over(Window.partitionBy())
    return per_method.withColumn("Porcentaje", F.round(F.col("Cantidad") * 100 / all_rows, 2))


def insurer_monthly_summary(df: DataFrame) -> DataFrame:
    return (_year_month(df).groupBy("Nombre_Aseguradora", "Anio", "Mes")
            .agg(F.count(F.lit(1)).alias("Total_Polizas"), total().alias("Monto_Total"),
                 mean_of_known().alias("Promedio_Monto")))


def advisor_monthly_activity(df: DataFrame) -> DataFrame:
    return (_year_month(df).groupBy("Nombre_Asesor_Comercial", "Anio", "Mes")
            .agg(F.count(F.lit(1)).alias("Cantidad_Polizas"), total().alias("Monto_Total")))


def advisor_insurer_amounts(df: DataFrame) -> DataFrame:
    return (df.groupBy("Nombre_Asesor_Comercial", "Nombre_Aseguradora")
            .agg(F.count(F.lit(1)).alias("Cantidad_Polizas"), total().alias("Monto_Total")))


def payment_method_by_month(df: DataFrame) -> DataFrame:
    return (_year_month(df).groupBy("Anio", "Mes", "Metodo_Pago")
            .agg(F.count(F.lit(1)).alias("Cantidad"), total().alias("Monto_Total")))


def quarterly_summary_by_year(df: DataFrame) -> DataFrame:
    """Per year and quarter, so the same quarter of two years stays apart."""
    return (df.withColumns({"Anio": F.year("Fecha_Registro"), "Trimestre": F.quarter("Fecha_Registro")})
            .groupBy("Anio", "Trimestre")
            .agg(F.count(F.lit(1)).alias("Total_Polizas"), total().alias("Monto_Total"),
                 mean_of_known().alias("Promedio_Monto"))
            .orderBy(F.col("Anio").asc_nulls_first(), F.col("Trimestre").asc_nulls_first()))


def monthly_summary_rollup(df: DataFrame) -> DataFrame:
    """Month rows, a subtotal per year and a grand total, from one rollup.

    ``grouping_id`` tells a rollup subtotal from a month whose date is NULL.
    """
    agg = (_year_month(df).rollup("Anio", "Mes")
           .agg(F.grouping_id().alias("__level"), F.count(F.lit(1)).alias("Total_Polizas"),
                total().alias("Monto_Total")))
    nivel = (F.when(F.col("__level") == 0, "mes").when(F.col("__level") == 1, "anio")
             .otherwise("total"))
    return agg.select(nivel.alias("nivel"), "Anio", "Mes", "Total_Polizas", "Monto_Total")


def insurer_month_pivot(df: DataFrame) -> DataFrame:
    """Total amount per insurer and year with one column per calendar month.

    The twelve pivot values are given, so Spark needs no extra pass to find
    them.
    """
    dated = _year_month(df.filter(F.col("Fecha_Registro").isNotNull()))
    pivot = dated.groupBy("Nombre_Aseguradora", "Anio").pivot("Mes", list(range(1, 13))).agg(total())
    return pivot.select("Nombre_Aseguradora", "Anio",
                        *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def running_monthly_total(df: DataFrame) -> DataFrame:
    """Monthly totals with a running total since the start of each year."""
    monthly = (_year_month(df.filter(F.col("Fecha_Registro").isNotNull()))
               .groupBy("Anio", "Mes").agg(total().alias("Monto_Total")))
    w = Window.partitionBy("Anio").orderBy("Mes").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("Monto_Acumulado", F.sum("Monto_Total").over(w))
            .orderBy("Anio", "Mes"))


def month_over_month_change_by_insurer(df: DataFrame) -> DataFrame:
    """Each insurer's monthly total beside the previous calendar month's.

    The previous row of the insurer counts only when it is exactly one month
    earlier; a gap gives NULL.
    """
    monthly = (_year_month(df.filter(F.col("Fecha_Registro").isNotNull()))
               .groupBy("Nombre_Aseguradora", "Anio", "Mes").agg(total().alias("Monto_Total"))
               .withColumn("__m", _month_index(F.col("Anio"), F.col("Mes"))))
    w = Window.partitionBy("Nombre_Aseguradora").orderBy("__m")
    prev_m = F.lag("__m").over(w)
    prev_total = F.lag("Monto_Total").over(w)
    out = monthly.withColumn("Monto_Anterior",
                             F.when(prev_m == F.col("__m") - 1, prev_total))
    return out.select("Nombre_Aseguradora", "Anio", "Mes", "Monto_Total", "Monto_Anterior",
                      (F.col("Monto_Total") - F.col("Monto_Anterior")).alias("Variacion"))


def insurer_rank_by_month(df: DataFrame, k: int = 3) -> DataFrame:
    """Per month, the insurers placed 1..k by total amount, ties sharing a place."""
    monthly = (_year_month(df.filter(F.col("Fecha_Registro").isNotNull()))
               .groupBy("Anio", "Mes", "Nombre_Aseguradora").agg(total().alias("Monto_Total"))
               .filter(F.col("Monto_Total").isNotNull()))
    ranked = top_k_per_group(monthly, ["Anio", "Mes"], [F.col("Monto_Total").desc()], k,
                             "Posicion", ties=True)
    return ranked.select("Anio", "Mes", "Nombre_Aseguradora", "Monto_Total", "Posicion")


def top_clients_per_insurer(df: DataFrame, k: int = 5) -> DataFrame:
    """Per insurer, the k clients with the largest total, ties by name."""
    per_pair = (df.groupBy("Nombre_Aseguradora", "Nombre_Cliente")
                .agg(total().alias("Monto_Total")))
    ranked = top_k_per_group(per_pair, ["Nombre_Aseguradora"],
                             [F.col("Monto_Total").desc_nulls_last(),
                              F.col("Nombre_Cliente").asc_nulls_first()],
                             k, "Posicion")
    return ranked.select("Nombre_Aseguradora", "Nombre_Cliente", "Monto_Total", "Posicion")


def top_advisors_by_amount(df: DataFrame, k: int = 10) -> DataFrame:
    per_advisor = (df.groupBy("Nombre_Asesor_Comercial")
                   .agg(F.count(F.lit(1)).alias("Cantidad_Polizas"), total().alias("Monto_Total")))
    return top_k(per_advisor, k, F.col("Monto_Total").desc_nulls_last(),
                 F.col("Nombre_Asesor_Comercial").asc_nulls_first())


def issue_lag_distribution(df: DataFrame, bin_days: int = 30) -> DataFrame:
    """Histogram of issue-to-registration lag in fixed bins, floor division."""
    lag = F.col("Dias_Entre_Expedicion_Registro")
    binned = df.select(F.floor(lag / F.lit(bin_days)).cast("int").alias("Tramo"))
    return (binned.groupBy("Tramo").agg(F.count(F.lit(1)).alias("Filas"))
            .select("Tramo", (F.col("Tramo") * bin_days).alias("Desde"),
                    (F.col("Tramo") * bin_days + (bin_days - 1)).alias("Hasta"), "Filas"))


def negative_issue_lag_entries(df: DataFrame) -> DataFrame:
    """Entries registered before their policy's issue date."""
    return (df.filter(F.col("Dias_Entre_Expedicion_Registro") < 0)
            .select("ID_Ingreso", "Numero_Poliza", "Nombre_Aseguradora", "Fecha_Registro",
                    "Fecha_Expedicion_Poliza", "Dias_Entre_Expedicion_Registro"))


def issue_lag_by_insurer(df: DataFrame) -> DataFrame:
    lag = F.col("Dias_Entre_Expedicion_Registro")
    return df.groupBy("Nombre_Aseguradora").agg(
        F.count(lag).alias("Con_Desfase"),
        F.avg(lag).alias("Desfase_Promedio"),
        F.min(lag).alias("Desfase_Minimo"),
        F.max(lag).alias("Desfase_Maximo"),
        F.count(F.when(lag < 0, F.lit(1))).alias("Negativos"),
    )


def premium_expense_by_insurer(df: DataFrame) -> DataFrame:
    agg = df.groupBy("Nombre_Aseguradora").agg(F.sum("Valor_Prima_Neta").alias("Prima_Total"),
                                                F.sum("Valor_Gastos").alias("Gastos_Total"))
    return agg.withColumn("Proporcion_Gastos",
                          F.when(F.col("Prima_Total") != 0, F.col("Gastos_Total") / F.col("Prima_Total")))


def client_policy_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("Nombre_Cliente").agg(
        F.count_distinct("Numero_Poliza").alias("Polizas"),
        F.count(F.lit(1)).alias("Ingresos"),
        total().alias("Monto_Total"),
    )


def client_cohort_retention(df: DataFrame) -> DataFrame:
    """Clients by the year of their first entry (``Cohorte``) and the years since, with the share still active.

    Rows without a client or a registration date are left out. A client has at
    most one row per year before any window, however many entries it has.
    """
    known = df.filter(F.col("Nombre_Cliente").isNotNull() & F.col("Fecha_Registro").isNotNull())
    active = known.groupBy("Nombre_Cliente", F.year("Fecha_Registro").alias("Anio")).agg(total().alias("monto"))
    first = F.min("Anio").over(Window.partitionBy("Nombre_Cliente"))
    by_year = (active.withColumn("Cohorte", first).groupBy("Cohorte", (F.col("Anio") - F.col("Cohorte")).alias("Anios_Despues"))
               .agg(F.count("*").alias("Clientes"), total("monto").alias("Monto_Total")))
    # Every client is active in its first year, where the cohort is therefore largest.
    everyone = F.max("Clientes").over(Window.partitionBy("Cohorte"))
    return by_year.select("Cohorte", "Anios_Despues", "Clientes", (F.col("Clientes") / everyone).alias("Retencion"), "Monto_Total")


def policy_installments(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("Numero_Poliza").isNotNull()).groupBy("Numero_Poliza").agg(
        F.count(F.lit(1)).alias("Ingresos"),
        F.min("Fecha_Registro").alias("Primera_Fecha"),
        F.max("Fecha_Registro").alias("Ultima_Fecha"),
        total().alias("Monto_Total"),
        F.count_distinct("Nombre_Cliente").alias("Clientes"),
    ))


def policy_number_conflicts(df: DataFrame) -> DataFrame:
    """Policy numbers whose entries name more than one insurer or client.

    Distinct (policy, insurer, client) triples are formed first, so a policy
    with many installments contributes few rows to the final grouping.
    """
    triples = (df.filter(F.col("Numero_Poliza").isNotNull())
               .groupBy("Numero_Poliza", "Nombre_Aseguradora", "Nombre_Cliente")
               .agg(F.count(F.lit(1)).alias("__n")))
    per_policy = triples.groupBy("Numero_Poliza").agg(
        F.array_sort(F.collect_set("Nombre_Aseguradora")).alias("Aseguradoras"),
        F.array_sort(F.collect_set("Nombre_Cliente")).alias("Clientes"),
        F.sum("__n").alias("Ingresos"),
    )
    return per_policy.filter((F.size("Aseguradoras") > 1) | (F.size("Clientes") > 1))


def insurer_amount_share(df: DataFrame) -> DataFrame:
    """Each insurer's share of all rows and of the total known amount."""
    per = df.groupBy("Nombre_Aseguradora").agg(F.count(F.lit(1)).alias("Cantidad"),
                                              total().alias("Monto_Total"))
    everything = Window.partitionBy()
    return per.select(
        "Nombre_Aseguradora", "Cantidad", "Monto_Total",
        F.round(F.col("Cantidad") * 100 / F.sum("Cantidad").over(everything), 2).alias("Pct_Filas"),
        F.round(F.try_divide(F.col("Monto_Total") * 100, F.sum("Monto_Total").over(everything)), 2)
        .alias("Pct_Monto"),
    )


def product_line(numero_poliza: Column) -> Column:
    """Product line of a policy number: its leading letters before the dash,
    upper-cased, spaces ignored ("aut - 0000000376" is AUT); NULL when the
    number has no such prefix."""
    prefix = F.upper(F.regexp_extract(numero_poliza, r"^\s*([A-Za-z]+)\s*-", 1))
    return F.when(prefix != "", prefix)


def product_line_summary(df: DataFrame) -> DataFrame:
    """Per product line: entries, distinct policy numbers, total and mean
    amount, and expenses as a share of net premium."""
    keyed = df.withColumn("Producto", product_line(F.col("Numero_Poliza")))
    agg = keyed.groupBy("Producto").agg(
        F.count(F.lit(1)).alias("Ingresos"),
        F.count_distinct("Numero_Poliza").alias("Polizas"),
        total().alias("Monto_Total"),
        mean_of_known().alias("Promedio_Monto"),
        F.sum("Valor_Prima_Neta").alias("__prima"),
        F.sum("Valor_Gastos").alias("__gastos"),
    )
    return agg.select("Producto", "Ingresos", "Polizas", "Monto_Total", "Promedio_Monto",
                      F.when(F.col("__prima") != 0, F.col("__gastos") / F.col("__prima")).alias("Proporcion_Gastos"))


# ----- event reports (one micro-batch, or the whole topic as one batch) -------------------------

def payment_method_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy("Metodo_Pago").count()
            .orderBy(F.col("count").desc(), F.col("Metodo_Pago").asc_nulls_first()))


def insurer_amounts(events: DataFrame) -> DataFrame:
    """Rows, exact total and rounded mean amount per insurer, largest total first."""
    agg = events.groupBy("Nombre_Aseguradora").agg(F.count(F.lit(1)).alias("Cantidad_Polizas"),
                                                     *total_parts(AMOUNT, "m"))
    return (agg.select("Nombre_Aseguradora", "Cantidad_Polizas", total_from_parts("m").alias("Monto_Total"),
                       rounded_mean_from_parts("m").alias("Promedio_Monto"))
            .orderBy(F.col("Monto_Total").desc_nulls_last(), F.col("Nombre_Aseguradora").asc_nulls_first()))


def advisor_activity(events: DataFrame) -> DataFrame:
    return (events.groupBy("Nombre_Asesor_Comercial")
            .agg(F.count(F.lit(1)).alias("Cantidad_Polizas"))
            .orderBy(F.col("Cantidad_Polizas").desc(), F.col("Nombre_Asesor_Comercial").asc_nulls_first()))


def amount_statistics(events: DataFrame) -> DataFrame:
    """Count, exact sum and mean, least and greatest amount, rounded to 2 places."""
    m = F.col(AMOUNT)
    agg = events.agg(F.count(m).alias("Total_Polizas"), *total_parts(AMOUNT, "m"),
                     F.min(m).alias("__min"), F.max(m).alias("__max"))
    exact_sum = F.when(_exact_ok("m"), F.round(_part("m", "dec"), 2).cast("double")).otherwise(
        F.round(_part("m", "dbl"), 2))
    return agg.select(
        "Total_Polizas",
        F.when(F.col("Total_Polizas") > 0, F.coalesce(_special_total("m"), exact_sum)).alias("Suma_Total"),
        rounded_mean_from_parts("m").alias("Promedio"),
        F.round("__min", 2).alias("Minimo"),
        F.round("__max", 2).alias("Maximo"),
    )


# ----- the same reports as DuckDB SQL over views named by table -------------------------------
# Independent statements of what each report returns, used to check results.

_ADV = f"WITH clean AS ({CLEAN_ADVANCED_SQL}) "
_BASIC = f"WITH clean AS ({CLEAN_BASIC_SQL}) "
_YM = "CAST(year(Fecha_Registro) AS INTEGER) AS Anio, CAST(month(Fecha_Registro) AS INTEGER) AS Mes"

POLICIES_BY_INSURER_SQL = _BASIC + """
SELECT Nombre_Aseguradora, count(*) AS count FROM clean GROUP BY 1
ORDER BY count DESC, Nombre_Aseguradora ASC NULLS FIRST"""

AMOUNT_BY_PAYMENT_METHOD_SQL = _BASIC + """
SELECT Metodo_Pago, sum(Monto_Poliza) AS Monto_Total FROM clean GROUP BY 1"""

POLICIES_BY_MONTH_SQL = _BASIC + """
SELECT AnioMes_Registro, count(*) AS count FROM clean GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

MONTHLY_SUMMARY_SQL = _ADV + f"""
SELECT {_YM}, count(*) AS Total_Polizas, sum(Monto_Poliza) AS Monto_Total,
       sum(Monto_Poliza) / count(Monto_Poliza) AS Promedio_Monto
FROM clean GROUP BY ALL ORDER BY Anio ASC NULLS FIRST, Mes ASC NULLS FIRST"""

TOP_CLIENTS_SQL = _ADV + """
SELECT Nombre_Cliente, sum(Monto_Poliza) AS Monto_Total FROM clean GROUP BY 1
ORDER BY Monto_Total DESC NULLS LAST, Nombre_Cliente ASC NULLS FIRST LIMIT 10"""

PAYMENT_METHOD_SHARE_SQL = _ADV + """
SELECT Metodo_Pago, count(*) AS Cantidad, sum(Monto_Poliza) AS Monto_Total,
       round(CAST(count(*) * 100.0 / (SELECT count(*) FROM clean) AS DECIMAL(38, 10)), 2)::DOUBLE AS Porcentaje
FROM clean GROUP BY 1"""

INSURER_MONTHLY_SUMMARY_SQL = _ADV + f"""
SELECT Nombre_Aseguradora, {_YM}, count(*) AS Total_Polizas, sum(Monto_Poliza) AS Monto_Total,
       sum(Monto_Poliza) / count(Monto_Poliza) AS Promedio_Monto
FROM clean GROUP BY ALL"""

ADVISOR_MONTHLY_ACTIVITY_SQL = _ADV + f"""
SELECT Nombre_Asesor_Comercial, {_YM}, count(*) AS Cantidad_Polizas, sum(Monto_Poliza) AS Monto_Total
FROM clean GROUP BY ALL"""

ADVISOR_INSURER_AMOUNTS_SQL = _ADV + """
SELECT Nombre_Asesor_Comercial, Nombre_Aseguradora, count(*) AS Cantidad_Polizas,
       sum(Monto_Poliza) AS Monto_Total
FROM clean GROUP BY ALL"""

PAYMENT_METHOD_BY_MONTH_SQL = _ADV + f"""
SELECT {_YM}, Metodo_Pago, count(*) AS Cantidad, sum(Monto_Poliza) AS Monto_Total
FROM clean GROUP BY ALL"""

QUARTERLY_SUMMARY_BY_YEAR_SQL = _ADV + """
SELECT CAST(year(Fecha_Registro) AS INTEGER) AS Anio, CAST(quarter(Fecha_Registro) AS INTEGER) AS Trimestre,
       count(*) AS Total_Polizas, sum(Monto_Poliza) AS Monto_Total,
       sum(Monto_Poliza) / count(Monto_Poliza) AS Promedio_Monto
FROM clean GROUP BY ALL ORDER BY Anio ASC NULLS FIRST, Trimestre ASC NULLS FIRST"""

MONTHLY_SUMMARY_ROLLUP_SQL = _ADV + f"""
, ym AS (SELECT {_YM}, Monto_Poliza FROM clean)
SELECT CASE grouping(Anio, Mes) WHEN 0 THEN 'mes' WHEN 1 THEN 'anio' ELSE 'total' END AS nivel,
       Anio, Mes, count(*) AS Total_Polizas, sum(Monto_Poliza) AS Monto_Total
FROM ym GROUP BY ROLLUP (Anio, Mes)"""

INSURER_MONTH_PIVOT_SQL = _ADV + ", ym AS (SELECT Nombre_Aseguradora, " + _YM + """, Monto_Poliza
  FROM clean WHERE Fecha_Registro IS NOT NULL)
SELECT Nombre_Aseguradora, Anio, """ + ", ".join(
    f"sum(CASE WHEN Mes = {m} THEN Monto_Poliza END) AS m{m:02d}" for m in range(1, 13)) + """
FROM ym GROUP BY ALL"""

RUNNING_MONTHLY_TOTAL_SQL = _ADV + f"""
, m AS (SELECT {_YM}, sum(Monto_Poliza) AS Monto_Total FROM clean
        WHERE Fecha_Registro IS NOT NULL GROUP BY ALL)
SELECT Anio, Mes, Monto_Total,
       sum(Monto_Total) OVER (PARTITION BY Anio ORDER BY Mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS Monto_Acumulado
FROM m ORDER BY Anio, Mes"""

MONTH_OVER_MONTH_CHANGE_BY_INSURER_SQL = _ADV + f"""
, m AS (SELECT Nombre_Aseguradora, {_YM}, sum(Monto_Poliza) AS Monto_Total FROM clean
        WHERE Fecha_Registro IS NOT NULL GROUP BY ALL)
SELECT a.Nombre_Aseguradora, a.Anio, a.Mes, a.Monto_Total, b.Monto_Total AS Monto_Anterior,
       a.Monto_Total - b.Monto_Total AS Variacion
FROM m a LEFT JOIN m b
  ON a.Nombre_Aseguradora IS NOT DISTINCT FROM b.Nombre_Aseguradora
 AND b.Anio * 12 + b.Mes = a.Anio * 12 + a.Mes - 1"""

INSURER_RANK_BY_MONTH_SQL = _ADV + f"""
, m AS (SELECT {_YM}, Nombre_Aseguradora, sum(Monto_Poliza) AS Monto_Total FROM clean
        WHERE Fecha_Registro IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY Anio, Mes ORDER BY Monto_Total DESC) AS INTEGER) AS Posicion
      FROM m WHERE Monto_Total IS NOT NULL)
SELECT Anio, Mes, Nombre_Aseguradora, Monto_Total, Posicion FROM r WHERE Posicion <= 3"""

TOP_CLIENTS_PER_INSURER_SQL = _ADV + """
, m AS (SELECT Nombre_Aseguradora, Nombre_Cliente, sum(Monto_Poliza) AS Monto_Total FROM clean GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Nombre_Aseguradora
        ORDER BY Monto_Total DESC NULLS LAST, Nombre_Cliente ASC NULLS FIRST) AS INTEGER) AS Posicion FROM m)
SELECT * FROM r WHERE Posicion <= 5"""

TOP_ADVISORS_BY_AMOUNT_SQL = _ADV + """
SELECT Nombre_Asesor_Comercial, count(*) AS Cantidad_Polizas, sum(Monto_Poliza) AS Monto_Total
FROM clean GROUP BY 1 ORDER BY Monto_Total DESC NULLS LAST, Nombre_Asesor_Comercial ASC NULLS FIRST LIMIT 10"""

ISSUE_LAG_DISTRIBUTION_SQL = _ADV + """
, b AS (SELECT CAST(floor(Dias_Entre_Expedicion_Registro / 30.0) AS INTEGER) AS Tramo FROM clean)
SELECT Tramo, Tramo * 30 AS Desde, Tramo * 30 + 29 AS Hasta, count(*) AS Filas FROM b GROUP BY 1"""

NEGATIVE_ISSUE_LAG_ENTRIES_SQL = _ADV + """
SELECT ID_Ingreso, Numero_Poliza, Nombre_Aseguradora, Fecha_Registro, Fecha_Expedicion_Poliza,
       Dias_Entre_Expedicion_Registro
FROM clean WHERE Dias_Entre_Expedicion_Registro < 0"""

ISSUE_LAG_BY_INSURER_SQL = _ADV + """
SELECT Nombre_Aseguradora, count(Dias_Entre_Expedicion_Registro) AS Con_Desfase,
       avg(Dias_Entre_Expedicion_Registro) AS Desfase_Promedio,
       min(Dias_Entre_Expedicion_Registro) AS Desfase_Minimo, max(Dias_Entre_Expedicion_Registro) AS Desfase_Maximo,
       count(*) FILTER (WHERE Dias_Entre_Expedicion_Registro < 0) AS Negativos
FROM clean GROUP BY 1"""

PREMIUM_EXPENSE_BY_INSURER_SQL = _ADV + """
SELECT Nombre_Aseguradora, sum(Valor_Prima_Neta) AS Prima_Total, sum(Valor_Gastos) AS Gastos_Total,
       CASE WHEN sum(Valor_Prima_Neta) <> 0 THEN sum(Valor_Gastos) / sum(Valor_Prima_Neta) END AS Proporcion_Gastos
FROM clean GROUP BY 1"""

CLIENT_POLICY_COUNTS_SQL = _ADV + """
SELECT Nombre_Cliente, count(DISTINCT Numero_Poliza) AS Polizas, count(*) AS Ingresos,
       sum(Monto_Poliza) AS Monto_Total
FROM clean GROUP BY 1"""

CLIENT_COHORT_RETENTION_SQL = _ADV + """,
entries AS (SELECT Nombre_Cliente, year(Fecha_Registro) AS anio, Monto_Poliza,
                   min(year(Fecha_Registro)) OVER (PARTITION BY Nombre_Cliente) AS cohorte
            FROM clean WHERE Nombre_Cliente IS NOT NULL AND Fecha_Registro IS NOT NULL),
sizes AS (SELECT cohorte, count(DISTINCT Nombre_Cliente) AS todos FROM entries GROUP BY 1)
SELECT cohorte AS Cohorte, anio - cohorte AS Anios_Despues, count(DISTINCT Nombre_Cliente) AS Clientes,
       count(DISTINCT Nombre_Cliente) / any_value(todos) AS Retencion, sum(Monto_Poliza) AS Monto_Total
FROM entries JOIN sizes USING (cohorte) GROUP BY 1, 2"""

POLICY_INSTALLMENTS_SQL = _ADV + """
SELECT Numero_Poliza, count(*) AS Ingresos, min(Fecha_Registro) AS Primera_Fecha,
       max(Fecha_Registro) AS Ultima_Fecha, sum(Monto_Poliza) AS Monto_Total,
       count(DISTINCT Nombre_Cliente) AS Clientes
FROM clean WHERE Numero_Poliza IS NOT NULL GROUP BY 1"""

POLICY_NUMBER_CONFLICTS_SQL = _ADV + """
, p AS (SELECT Numero_Poliza,
          list_sort(list_distinct(list(Nombre_Aseguradora) FILTER (WHERE Nombre_Aseguradora IS NOT NULL)))
            AS Aseguradoras,
          list_sort(list_distinct(list(Nombre_Cliente) FILTER (WHERE Nombre_Cliente IS NOT NULL))) AS Clientes,
          count(*) AS Ingresos
        FROM clean WHERE Numero_Poliza IS NOT NULL GROUP BY 1)
SELECT Numero_Poliza, coalesce(Aseguradoras, []) AS Aseguradoras, coalesce(Clientes, []) AS Clientes, Ingresos
FROM p WHERE len(coalesce(Aseguradoras, [])) > 1 OR len(coalesce(Clientes, [])) > 1"""

INSURER_AMOUNT_SHARE_SQL = _ADV + """
, g AS (SELECT Nombre_Aseguradora, count(*) AS Cantidad, sum(Monto_Poliza) AS Monto_Total FROM clean GROUP BY 1)
SELECT Nombre_Aseguradora, Cantidad, Monto_Total,
       round(CAST(CAST(Cantidad * 100.0 / (SELECT count(*) FROM clean) AS DOUBLE) AS VARCHAR)::DECIMAL(38, 10), 2)::DOUBLE
         AS Pct_Filas,
       CASE WHEN isnan(Monto_Total / (SELECT sum(Monto_Poliza) FROM clean) * 100)
            THEN Monto_Total / (SELECT sum(Monto_Poliza) FROM clean) * 100
            ELSE round(CAST(CAST(Monto_Total / (SELECT sum(Monto_Poliza) FROM clean) * 100 AS VARCHAR)
                 AS DECIMAL(38, 10)), 2)::DOUBLE END AS Pct_Monto
FROM g"""

PRODUCT_LINE_SUMMARY_SQL = _ADV + """
, k AS (SELECT *, nullif(upper(regexp_extract(Numero_Poliza, '^\\s*([A-Za-z]+)\\s*-', 1)), '') AS Producto
        FROM clean)
SELECT Producto, count(*) AS Ingresos, count(DISTINCT Numero_Poliza) AS Polizas, sum(Monto_Poliza) AS Monto_Total,
       sum(Monto_Poliza) / count(Monto_Poliza) AS Promedio_Monto,
       CASE WHEN sum(Valor_Prima_Neta) <> 0 THEN sum(Valor_Gastos) / sum(Valor_Prima_Neta) END AS Proporcion_Gastos
FROM k GROUP BY 1"""


# ----- event reports as DuckDB SQL over a view named policy_messages ---------------------------

def _duck_event_text(key: str) -> str:
    path = f"'$.{key}'"
    return (f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
            f"WHEN json_type(j, {path}) IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN CAST(json_extract(j, {path}) AS VARCHAR) END")


def _duck_event_amount(key: str) -> str:
    path = f"'$.{key}'"
    return (f"CASE WHEN json_type(j, {path}) IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END")


EVENT_FIELDS_SQL = ", ".join(
    (_duck_event_amount(c) if c in AMOUNT_COLUMNS else _duck_event_text(c)) + f" AS {c}"
    for c in ["timestamp", "ID_Ingreso", "Fecha_Registro", "Nombre_Aseguradora", "Numero_Poliza",
              "Fecha_Expedicion_Poliza", "Nombre_Asesor_Comercial", "Nombre_Cliente", "Valor_Prima_Neta",
              "Valor_Gastos", "Monto_Poliza", "Metodo_Pago"])

EVENT_STREAM_DECODE_SQL = f"""
WITH m AS (
  SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value))
               AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS j
  FROM policy_messages)
SELECT {EVENT_FIELDS_SQL} FROM m"""

_EVENTS = f"WITH events AS ({EVENT_STREAM_DECODE_SQL}) "
_ROUND2 = ("CASE WHEN isnan({x}) OR isinf({x}) THEN {x} "
           "ELSE round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END")

PAYMENT_METHOD_COUNTS_SQL = _EVENTS + """
SELECT Metodo_Pago, count(*) AS count FROM events GROUP BY 1
ORDER BY count DESC, Metodo_Pago ASC NULLS FIRST"""

def duck_total_parts(x: str) -> str:
    """DuckDB aggregates matching ``total_parts``: exact sum of finite values and
    counts of finite, NaN and infinite values."""
    finite = f"CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END"
    return (f"sum(CAST({finite} AS DECIMAL(38, 10))) AS m_dec, count({finite}) AS m_n, "
            f"count(*) FILTER (WHERE isnan({x})) AS m_nan, "
            f"count(*) FILTER (WHERE {x} = 'inf'::DOUBLE) AS m_pinf, "
            f"count(*) FILTER (WHERE {x} = '-inf'::DOUBLE) AS m_ninf")


_DUCK_SPECIAL = ("CASE WHEN m_nan > 0 OR (m_pinf > 0 AND m_ninf > 0) THEN 'nan'::DOUBLE "
                 "WHEN m_pinf > 0 THEN 'inf'::DOUBLE WHEN m_ninf > 0 THEN '-inf'::DOUBLE END")
DUCK_EXACT_TOTAL = f"coalesce({_DUCK_SPECIAL}, CAST(m_dec AS DOUBLE))"
DUCK_ROUNDED_MEAN = (f"CASE WHEN m_n + m_nan + m_pinf + m_ninf > 0 THEN coalesce({_DUCK_SPECIAL}, "
                     + _ROUND2.format(x="(CAST(m_dec AS DOUBLE) / m_n)") + ") END")

INSURER_AMOUNTS_SQL = _EVENTS + f"""
, g AS (SELECT Nombre_Aseguradora, count(*) AS Cantidad_Polizas, {duck_total_parts('Monto_Poliza')}
        FROM events GROUP BY 1)
SELECT Nombre_Aseguradora, Cantidad_Polizas, {DUCK_EXACT_TOTAL} AS Monto_Total,
       {DUCK_ROUNDED_MEAN} AS Promedio_Monto
FROM g"""

ADVISOR_ACTIVITY_SQL = _EVENTS + """
SELECT Nombre_Asesor_Comercial, count(*) AS Cantidad_Polizas FROM events GROUP BY 1
ORDER BY Cantidad_Polizas DESC, Nombre_Asesor_Comercial ASC NULLS FIRST"""

AMOUNT_STATISTICS_SQL = _EVENTS + f"""
, g AS (SELECT count(Monto_Poliza) AS Total_Polizas, {duck_total_parts('Monto_Poliza')},
               min(Monto_Poliza) AS lo, max(Monto_Poliza) AS hi FROM events)
SELECT Total_Polizas,
       CASE WHEN Total_Polizas > 0 THEN coalesce({_DUCK_SPECIAL}, round(m_dec, 2)::DOUBLE) END AS Suma_Total,
       {DUCK_ROUNDED_MEAN} AS Promedio,
       {_ROUND2.format(x='lo')} AS Minimo,
       {_ROUND2.format(x='hi')} AS Maximo
FROM g"""

_DESCRIBE_NUMERIC = ["ID_Ingreso", "Valor_Prima_Neta", "Valor_Gastos", "Monto_Poliza"]
_DESCRIBE_TEXT = ["Nombre_Aseguradora", "Numero_Poliza", "Nombre_Asesor_Comercial", "Nombre_Cliente",
                  "Metodo_Pago", "AnioMes_Registro"]


def _describe_row(summary: str) -> str:
    cells = []
    for c in _DESCRIBE_NUMERIC:
        x = f"CAST({c} AS DOUBLE)"
        agg = {"count": f"count({x})", "mean": f"avg({x})", "stddev": f"stddev_samp({x})",
               "min": f"min({x})", "max": f"max({x})"}[summary]
        cells.append(f"CAST({agg} AS DOUBLE) AS {c}")
    for c in _DESCRIBE_TEXT:
        x = f"TRY_CAST({c} AS DOUBLE)"
        agg = {"count": f"CAST(count({c}) AS VARCHAR)", "mean": f"CAST(avg({x}) AS VARCHAR)",
               "stddev": f"CAST(stddev_samp({x}) AS VARCHAR)", "min": f"min({c})", "max": f"max({c})"}[summary]
        cells.append(f"{agg} AS {c}")
    return f"SELECT '{summary}' AS summary, " + ", ".join(cells) + " FROM clean"


DESCRIBE_COLUMNS_SQL = _BASIC + "\nUNION ALL\n".join(
    _describe_row(s) for s in ["count", "mean", "stddev", "min", "max"])
