"""One agreed spelling for every name that is written in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.text import repair_mojibake
from policyflow.operators.joins import join_checked

NAME_COLUMNS = ("Nombre_Aseguradora", "Nombre_Asesor_Comercial", "Nombre_Cliente")


def repaired(name: Column) -> Column:
    """The name with every mis-decoded Ñ put right, also one decoded wrongly only once."""
    return F.replace(repair_mojibake(name), F.lit("Ã‘"), F.lit("Ñ"))


def name_key(name: Column) -> Column:
    """What spellings of one name share: its letters and digits, in upper case and without Spanish accents."""
    return F.regexp_replace(F.translate(F.upper(name), "ÁÉÍÓÚÜÑ", "AEIOUUN"), r"[^\p{L}0-9]", "")


def agreed_spellings(rows: DataFrame, column: str) -> DataFrame:
    """Texts of ``column`` that should be written otherwise: ``escrito`` and ``acordado``.

    Of the spellings with equal keys the one that most rows carry is agreed
    on; of equally frequent ones, the least by code point.
    """
    written = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("escrito")).agg(F.count("*").alias("filas"))
    keyed = written.withColumn("grafia", repaired(F.col("escrito"))).withColumn("clave", name_key(F.col("grafia"))).where("clave != ''")
    spelled = keyed.groupBy("clave", "grafia").agg(F.sum("filas").alias("filas"))
    agreed = spelled.groupBy("clave").agg(F.min_by("grafia", F.struct(-F.col("filas"), "grafia")).alias("acordado"))
    return keyed.join(agreed, "clave").where("escrito != acordado").select("escrito", "acordado")


def standardize_names(rows: DataFrame, columns: tuple[str, ...] = NAME_COLUMNS) -> DataFrame:
    """All rows with the agreed spelling in each of ``columns``; NULL and texts without a letter or digit stay.

    Only texts that change are looked up. They are written first, so Spark
    knows their size: a small list is broadcast and no row travels; with a
    long one, adaptive execution splits the rows of a very frequent name.
    """
    for column in columns:
        changes = agreed_spellings(rows, column).withColumnRenamed("escrito", column)
        names = [F.coalesce("acordado", column).alias(column) if x == column else F.col(x) for x in rows.columns]
        rows = join_checked(rows, changes, column, "left").select(names)
    return rows
