"""Policies of one client that insure the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_policies(cleaned: DataFrame) -> DataFrame:
    """Policies whose period overlaps another one of the same client and product line, and how many they overlap.

    A policy lasts from its first issue date to its last registration, both
    days included. Those that overlap it are all that began by its last day,
    less those that ended before its first, so no pair of policies is formed:
    beginnings and endings are counted per day, and a client has at most one
    row per day of the calendar, however many policies it holds.
    """
    number = F.upper(F.regexp_replace("Numero_Poliza", r"(?U)\s", ""))
    policies = (cleaned.where(F.col("Nombre_Cliente").rlike(r"(?U)\S")).withColumn("Numero_Poliza", number)
                .where(F.col("Numero_Poliza").contains("-")).groupBy("Nombre_Cliente", "Numero_Poliza")
                .agg(F.min("Fecha_Expedicion_Poliza").alias("Desde"), F.max("Fecha_Registro").alias("Hasta"))
                .where("Hasta >= Desde").withColumn("Producto", F.substring_index("Numero_Poliza", "-", 1)))
    key = ["Nombre_Cliente", "Producto"]
    daily = (policies.select(*key, F.inline(F.array(
        F.struct(F.col("Desde").alias("dia"), F.lit(1).alias("inicia"), F.lit(0).alias("acaba")),
        F.struct(F.col("Hasta").alias("dia"), F.lit(0).alias("inicia"), F.lit(1).alias("acaba")))))
        .groupBy(*key, "dia").agg(F.sum("inicia").alias("inicia"), F.sum("acaba").alias("acaba")))
    days = Window.partitionBy(*key).orderBy("dia")
    counted = daily.select(*key, "dia", F.sum("inicia").over(days).alias("iniciadas"),
                           (F.sum("acaba").over(days) - F.col("acaba")).alias("acabadas"))
    begun = counted.select(*key, F.col("dia").alias("Hasta"), "iniciadas")
    ended = counted.select(*key, F.col("dia").alias("Desde"), "acabadas")
    found = policies.join(begun, [*key, "Hasta"]).join(ended, [*key, "Desde"]).withColumn(
        "Coincidentes", F.col("iniciadas") - F.col("acabadas") - 1)
    return found.where("Coincidentes > 0").select("Nombre_Cliente", "Numero_Poliza", "Producto", "Desde", "Hasta", "Coincidentes")
