"""Edge cases of the column expressions, on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from policyflow.functions import (
    parse_amount,
    parse_amount_csv,
    parse_date_flexible,
    parse_date_padded,
    parse_event_time,
    parse_id,
    parse_number_or_zero,
    repair_mojibake,
    round_amount,
    strip_foreign_chars,
    zero_to_null,
)
from policyflow.functions.events import decode_event


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_repair_mojibake(spark):
    cp1252 = "MU" + "Ãƒâ€˜" + "OZ"
    latin1 = "MU" + "Ã\u0083â\u0080\u0098" + "OZ"
    assert _eval(spark, [cp1252, latin1, None], repair_mojibake) == ["MUÑOZ", "MUÑOZ", None]


def test_strip_foreign_chars(spark):
    values = ["MUÑOZ", "GÜIZA", "Jose\u0301", "a\u00a0b", None, "BOREAL\u00ae"]
    assert _eval(spark, values, strip_foreign_chars) == ["MUÑOZ", "GIZA", "Jose", "ab", None, "BOREAL"]


def test_dates(spark):
    flexible = _eval(spark, ["5/3/2024", "05/03/2024"], parse_date_flexible)
    assert [d.isoformat() for d in flexible] == ["2024-03-05", "2024-03-05"]
    padded = _eval(spark, ["5/3/2024", "05/03/2024"], parse_date_padded)
    assert padded[0] is None and padded[1].isoformat() == "2024-03-05"
    bad = ["31/02/2024", "5/3/24", "5/3/2024 10:00", "2024-03-05", " 05/03/2024", "", None]
    assert _eval(spark, bad, parse_date_flexible) == [None] * len(bad)
    assert _eval(spark, bad, parse_date_padded) == [None] * len(bad)


def test_round_half_away_from_zero(spark):
    got = _eval(spark, [1.005, 0.285, -0.125, 0.004], round_amount, "double")
    assert got == [1.01, 0.29, -0.13, 0.0]


def test_zero_to_null(spark):
    got = _eval(spark, [0.0, -0.0, float("nan"), 5.0, None], zero_to_null, "double")
    assert got[0] is None and got[1] is None and math.isnan(got[2]) and got[3] == 5.0 and got[4] is None


def test_parse_amount(spark):
    values = [" 12.5 ", "1e3", "1.698E+06", "nan", "-Inf", "INFINITY", "1_000", "1,234.5", "$5", "12d",
              "0x1p3", "", "n/a", None, "-", ".5", "3."]
    expected = [12.5, 1000.0, 1698000.0, float("nan"), float("-inf"), float("inf"), None, None, None, None,
                None, None, None, None, None, 0.5, 3.0]
    got = _eval(spark, values, parse_amount)
    assert all(_same(a, b) for a, b in zip(got, expected)), got


def test_parse_amount_csv(spark):
    got = _eval(spark, [" 1e3 ", "NaN", "nan", "Inf", "12d", "7"], parse_amount_csv)
    assert got[0] == 1000.0 and math.isnan(got[1]) and got[2:5] == [None, None, None] and got[5] == 7.0


def test_parse_number_or_zero(spark):
    values = [" 12.5 ", "1e3", "1_000", "nan", None, "", "abc", "1,234.5", "$5", "12d", "0x1p3", "1__0"]
    expected = [12.5, 1000.0, 1000.0, float("nan"), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    got = _eval(spark, values, parse_number_or_zero)
    assert all(_same(a, b) for a, b in zip(got, expected)), got


def test_parse_id(spark):
    assert _eval(spark, [" 12 ", "ING-5", "", None, "+7", "99999999999"], parse_id) == [12, None, None, None, 7, None]


def test_parse_event_time(spark):
    got = _eval(spark, ["2025-01-06T08:00:00.123456", "2025-01-06T08:00:00", "2025-01-06 08:00:00", "x"],
                parse_event_time)
    assert got[0] is not None and got[1] is not None and got[2] is None and got[3] is None


@pytest.mark.parametrize("text", ["garbage", "", "null", '[{"Monto_Poliza": 1}]', '{"Monto_Poliza": 1'])
def test_decode_malformed_gives_nulls(spark, text):
    df = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    row = df.select(decode_event(F.col("value")).alias("e")).select("e.*").first()
    assert all(v is None for v in row)


def test_decode_types(spark):
    text = '{"ID_Ingreso": 12, "Monto_Poliza": "5.0", "Valor_Gastos": NaN, "Metodo_Pago": "PSE", "metodo_pago": "x"}'
    df = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    row = df.select(decode_event(F.col("value")).alias("e")).select("e.*").first()
    assert row["ID_Ingreso"] == "12" and row["Monto_Poliza"] is None and math.isnan(row["Valor_Gastos"])
    assert row["Metodo_Pago"] == "PSE" and row["Fecha_Registro"] is None
