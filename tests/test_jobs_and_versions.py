"""Batch jobs (written output reads back), merges of exports and plan shapes."""

import os

import pytest
from pyspark.sql import functions as F

from policyflow.operators import cleaning, versions
from policyflow.plans import catalog
from policyflow.sources import csv_scans
from tests.golden import GOLDEN_CSV, export_lines, manifest


def _versions(spark, lines, exports):
    recs = cleaning.clean_advanced(csv_scans.scan_doubled_quotes(lines), keep=("export_id", "line_no"))
    return versions.with_export_info(recs, exports)


@pytest.fixture(scope="module")
def two_exports(spark):
    first = export_lines(spark, GOLDEN_CSV, export_id=1)
    changed = GOLDEN_CSV.replace("1,15/01/2024,ANDINA,P-001,10/01/2024,ANA,MUÑOZ,80,20,100,TARJETA DE CREDITO",
                                 "1,15/01/2024,ANDINA,P-001,10/01/2024,ANA,MUÑOZ,80,20,120,EFECTIVO")
    second = export_lines(spark, "\n".join(changed.split("\n")[:3]) + "\n", export_id=2)
    exports = manifest(spark, [(1, "2024-01-01T00:00:00", "ISO-8859-1"), (2, "2024-02-01T00:00:00", "UTF-8")])
    return first.unionByName(second), exports


def test_merge_latest_version_and_laws(spark, two_exports):
    lines, exports = two_exports
    all_at_once = versions.merge_exports(_versions(spark, lines, exports))
    rows = {r["ID_Ingreso"]: r for r in all_at_once.collect()}
    assert len(rows) == 6 and rows[1]["Monto_Poliza"] == 120.0 and rows[1]["export_id"] == 2
    assert rows[3]["export_id"] == 1
    one = versions.merge_exports(_versions(spark, lines.filter("export_id = 1"), exports))
    step = versions.merge_exports(_versions(spark, lines.filter("export_id = 2"), exports), one)
    again = versions.merge_exports(_versions(spark, lines.filter("export_id = 2"), exports), step)
    cols = ["ID_Ingreso", "Monto_Poliza", "Metodo_Pago", "export_id"]
    assert sorted(step.select(cols).collect()) == sorted(all_at_once.select(cols).collect())
    assert sorted(again.select(cols).collect()) == sorted(step.select(cols).collect())


def test_change_log(spark, two_exports):
    lines, exports = two_exports
    log = versions.change_log(_versions(spark, lines, exports)).collect()
    assert [(r["ID_Ingreso"], r["export_id_anterior"], r["export_id"], r["Monto_Anterior"], r["Monto_Nuevo"],
             r["Metodo_Anterior"], r["Metodo_Nuevo"]) for r in log] == [
        (1, 1, 2, 100.0, 120.0, "TARJETA DE CREDITO", "EFECTIVO")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, sf001):
    for name in ["monthly_summary", "clean_advanced_profile", "top_clients", "csv_scan_by_header",
                 "profile_reconciliation", "policy_number_conflicts"]:
        plan = _plan(getattr(catalog, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    assert "TakeOrderedAndProject" in _plan(catalog.top_clients(spark, sf001))
    per_group = _plan(catalog.top_clients_per_insurer(spark, sf001))
    assert "WindowGroupLimit" in per_group and "Partial" in per_group
    pruned = _plan(catalog.policies_by_insurer(spark, sf001))
    assert "ReadSchema: struct<Nombre_Aseguradora:string>" in pruned


def test_quarter_slice_prunes_partitions(spark, sf001):
    df = catalog.quarter_slice(spark, sf001, 2)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(Trimestre" in plan
    assert {r[0] for r in df.select("Trimestre").distinct().collect()} == {2}
    total = catalog.clean_advanced_profile(spark, sf001).filter(F.col("Fecha_Registro").isNotNull()).count()
    assert sum(catalog.quarter_slice(spark, sf001, q).count() for q in (1, 2, 3, 4)) == total


def test_merge_and_change_log_match_pandas(spark, data_root):
    import math

    from policyflow.operators import cleaning
    from policyflow.sources import tables

    d = os.path.join(data_root, "sf0.1")
    recs = cleaning.clean_advanced(csv_scans.scan_doubled_quotes(tables.policy_export_lines(spark, d)),
                                   keep=("export_id", "line_no"))
    vers = versions.with_export_info(recs, tables.policy_exports(spark, d))
    pdf = vers.select("ID_Ingreso", "Monto_Poliza", "Metodo_Pago", "export_id", "exported_at", "line_no").toPandas()
    pdf = pdf[pdf["ID_Ingreso"].notna()].sort_values(["ID_Ingreso", "exported_at", "export_id", "line_no"])
    latest = pdf.groupby("ID_Ingreso").tail(1)
    got = {r["ID_Ingreso"]: r["export_id"] for r in catalog.upsert_exports_by_entry_id(spark, d).collect()}
    assert got == dict(zip(latest["ID_Ingreso"].astype(int), latest["export_id"].astype(int)))

    def same(a, b):
        if a is None or (isinstance(a, float) and math.isnan(a)):
            return b is None or (isinstance(b, float) and math.isnan(b))
        return a == b

    want = set()
    for ident, g in pdf.groupby("ID_Ingreso"):
        rows = list(g.itertuples(index=False))
        for prev, cur in zip(rows, rows[1:]):
            prev_m = None if prev.Monto_Poliza != prev.Monto_Poliza else prev.Monto_Poliza
            cur_m = None if cur.Monto_Poliza != cur.Monto_Poliza else cur.Monto_Poliza
            if not same(prev_m, cur_m) or not same(prev.Metodo_Pago, cur.Metodo_Pago):
                want.add((int(ident), int(prev.export_id), int(cur.export_id)))
    log = {(r["ID_Ingreso"], r["export_id_anterior"], r["export_id"]) for r in catalog.export_change_log(spark, d).collect()}
    assert log == want
    small_blocks = {(r["ID_Ingreso"], r["export_id_anterior"], r["export_id"])
                    for r in versions.change_log(vers, block=3).collect()}
    assert small_blocks == want
