"""Values that must come through exactly: white space in files, JSON messages, rounding, estimates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from policyflow.functions.events import decode_event, encode_event
from policyflow.operators import estimates, reports
from policyflow.schemas import EVENT_COLUMNS
from policyflow.sources import sinks
from policyflow.sources.topic import TopicConfig, publish, read_batch

EVENT = '{"timestamp": "2025-01-06T08:00:00", "Monto_Poliza": %s, "Nombre_Cliente": "ana"}'


def test_csv_keeps_white_space_at_the_edges(spark, scratch):
    rows = [(" a ", 1), ("b", 2), ("\tc", 3), ('say "x" ', 4)]
    for write in (sinks.write_csv_single_file, sinks.write_csv_report):
        write(spark.createDataFrame(rows, "name string, n int"), scratch)
        assert sorted(map(tuple, spark.read.csv(scratch, header=True, escape='"', schema="name string, n int").collect())) == sorted(rows)


@pytest.mark.parametrize(("value", "amount"), [
    (EVENT % "1.5", 1.5), ("\n " + EVENT % "2" + " \n", 2.0), (EVENT % "1" + " x", None), (EVENT % "1" + EVENT % "2", None),
    (f"[{EVENT % '1'}]", None), ((EVENT % "1").replace('"', "'"), None), (EVENT % '"NaN"', None), (EVENT % "NaN", math.nan)])
def test_only_one_json_object_decodes(spark, value, amount):
    got = spark.range(1).select(decode_event(F.lit(value).cast("binary"))["Monto_Poliza"].alias("x")).first()["x"]
    assert got == amount or amount is not None and math.isnan(amount) and math.isnan(got)


def test_nan_amounts_survive_publishing(spark):
    text = [F.lit("t").alias(c) for c in EVENT_COLUMNS if c not in ("Monto_Poliza", "Valor_Gastos", "Valor_Prima_Neta")]
    row = spark.range(1).select(*text, F.lit(float("nan")).alias("Monto_Poliza"), F.lit(float("-inf")).alias("Valor_Gastos"),
                                F.lit(1.0).alias("Valor_Prima_Neta"))
    back = row.select(decode_event(encode_event(row)).alias("e")).select("e.*").first()
    assert math.isnan(back["Monto_Poliza"])
    assert back["Valor_Gastos"] == float("-inf")


def test_percentages_round_halves_up(spark):
    rows = spark.range(800).select(F.when(F.col("id") < 29, "a").otherwise("b").alias("Metodo_Pago"), F.lit(1.0).alias("Monto_Poliza"))
    assert {r[0]: r["Porcentaje"] for r in reports.payment_method_share(rows).collect()} == {"a": 3.63, "b": 96.38}


def test_distinct_estimate_stays_within_the_rows(spark):
    rows = spark.range(50_000).selectExpr("id % 50 AS Nombre_Aseguradora", "string(id) AS Nombre_Cliente")
    assert estimates.approx_distinct_clients_by_insurer(rows).where("Clientes_Aprox > Filas").count() == 0


@pytest.mark.parametrize("odd", [None, float("nan")])
def test_constant_history_forecasts_the_constant(spark, odd):
    rows = [("a", m, 100.0) for m in range(1, 13)] + ([("a", 6, odd)] if odd is not None else [])
    dated = spark.createDataFrame(rows, "Nombre_Aseguradora string, m int, Monto_Poliza double") \
                 .withColumn("Fecha_Registro", F.make_date(F.lit(2023), "m", F.lit(1)))
    assert [round(r["Monto_Pronosticado"], 6) for r in estimates.monthly_amount_forecast(dated).collect()] == [100.0] * 3


def test_published_records_have_places(spark, scratch):
    topic = TopicConfig(path=scratch)
    for _ in range(2):
        publish(spark.range(5).selectExpr("CAST(NULL AS BINARY) AS key", "CAST(string(id) AS BINARY) AS value"), topic)
    records = read_batch(spark, topic)
    assert records.select("partition", "offset").distinct().count() == 10
    assert records.where("timestamp is null").count() == 0
