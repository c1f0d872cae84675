"""Profiles and reports over the six-row golden export."""

import math

import pytest
from pyspark.sql import functions as F

from policyflow.functions.events import normalize_event
from policyflow.operators import cleaning, reports
from policyflow.sources import csv_scans
from tests.golden import export_lines


@pytest.fixture(scope="module")
def lines(spark):
    return export_lines(spark)


@pytest.fixture(scope="module")
def basic(spark, lines):
    return cleaning.clean_basic(csv_scans.scan_doubled_quotes(lines)).cache()


@pytest.fixture(scope="module")
def advanced(spark, lines):
    return cleaning.clean_advanced(csv_scans.scan_doubled_quotes(lines)).cache()


@pytest.fixture(scope="module")
def events(spark, lines):
    return normalize_event(csv_scans.scan_by_header(lines)).cache()


def _by_id(df, col):
    return {r["ID_Ingreso"]: r[col] for r in df.select(F.col("ID_Ingreso").cast("int").alias("ID_Ingreso"), col).collect()}


def test_dates_by_profile(basic, advanced):
    b = {k: (v.isoformat() if v else None) for k, v in _by_id(basic, "Fecha_Registro").items()}
    a = {k: (v.isoformat() if v else None) for k, v in _by_id(advanced, "Fecha_Registro").items()}
    assert b == {1: "2024-01-15", 2: "2024-01-20", 3: "2024-04-05", 4: "2024-04-10", 5: None, 6: "2024-10-01"}
    assert a == {1: "2024-01-15", 2: "2024-01-20", 3: None, 4: "2024-04-10", 5: None, 6: "2024-10-01"}


def test_amounts_by_profile(basic, advanced, events):
    assert _by_id(basic, "Monto_Poliza") == {1: 100.0, 2: None, 3: 300.0, 4: None, 5: 1.005, 6: 50.0}
    assert _by_id(advanced, "Monto_Poliza") == {1: 100.0, 2: None, 3: 300.0, 4: None, 5: 1.01, 6: 50.0}
    assert _by_id(events, "Monto_Poliza") == {1: 100.0, 2: 0.0, 3: 300.0, 4: 0.0, 5: 1.005, 6: 50.0}


def test_lag_and_quarter(advanced):
    assert _by_id(advanced, "Dias_Entre_Expedicion_Registro") == {1: 5, 2: -5, 3: None, 4: None, 5: None, 6: 30}
    assert _by_id(advanced, "Trimestre") == {1: 1, 2: 1, 3: None, 4: 2, 5: None, 6: 4}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_basic_reports(basic):
    assert _rows(reports.policies_by_insurer(basic)) == [("ANDINA", 3), ("BOREAL", 1), ("BOREAL®", 1), ("CIMA", 1)]
    assert sorted(_rows(reports.amount_by_payment_method(basic)), key=str) == sorted(
        [("TARJETA_CREDITO", 400.0), ("EFECTIVO", 50.0), ("Crédito", 1.005), (None, None)], key=str)
    assert _rows(reports.policies_by_month(basic)) == [(None, 1), ("2024-01", 2), ("2024-04", 2), ("2024-10", 1)]


def test_advanced_reports(advanced):
    assert _rows(reports.monthly_summary(advanced)) == [
        (None, None, 2, 301.01, 150.505), (2024, 1, 2, 100.0, 100.0), (2024, 4, 1, None, None),
        (2024, 10, 1, 50.0, 50.0)]
    assert _rows(reports.top_clients(advanced)) == [
        ("MUÑOZ", 400.0), ("PEÑA", 50.0), ('EL "SOL"', 1.01), ("GIZA", None), ("RUIZ, S.A.", None)]
    share = {r[0]: tuple(r[1:]) for r in _rows(reports.payment_method_share(advanced))}
    assert share == {"EFECTIVO": (2, 50.0, 33.33), "TARJETA DE CREDITO": (1, 100.0, 16.67),
                     "CREDITO DIRECTO": (1, 300.0, 16.67), "Crédito": (1, 1.01, 16.67),
                     "NO_ESPECIFICADO": (1, None, 16.67)}


def test_event_reports(events):
    assert _rows(reports.payment_method_counts(events)) == [
        ("EFECTIVO", 2), ("", 1), ("CREDITO DIRECTO", 1), ("Crédito", 1), ("TARJETA DE CREDITO", 1)]
    assert _rows(reports.insurer_amounts(events)) == [
        ("BOREAL", 1, 300.0, 300.0), ("ANDINA", 3, 101.005, 33.67), ("CIMA", 1, 50.0, 50.0),
        ("BOREAL®", 1, 0.0, 0.0)]
    assert _rows(reports.advisor_activity(events)) == [("ANA", 3), ("LUIS", 2), ("EVA", 1)]
    stats = _rows(reports.amount_statistics(events))[0]
    assert stats == (6, 451.01, 75.17, 0.0, 300.0)


def test_basic_mean_excludes_unknown_amounts(basic):
    mean = basic.agg(F.avg("Monto_Poliza")).first()[0]
    assert math.isclose(mean, 112.75125)
