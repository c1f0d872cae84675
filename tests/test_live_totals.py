"""Monthly totals of history and live events against brute force, for any batches and after a restart."""

from __future__ import annotations

import collections
import json
import math
import os

import pytest
from policyflow.operators.cleaning import clean_advanced
from policyflow.plans import catalog
from policyflow.schemas import AMOUNT_COLUMNS, SOURCE_COLUMNS
from policyflow.sources import tables
from tests.compare import assert_same_rows

HISTORY = "ID_Ingreso int, Nombre_Aseguradora string, Fecha_Registro date, Monto_Poliza double"


def _expected(history, live):
    found = collections.defaultdict(lambda: [0, 0, None])
    for side, rows in enumerate((history, live)):
        for r in rows:
            date = r["Fecha_Registro"]
            group = found[r["Nombre_Aseguradora"], date and date.year, date and date.month]
            group[side] += 1
            if r["Monto_Poliza"] is not None:
                group[2] = (group[2] or 0.0) + r["Monto_Poliza"]
    return [(*key, *group) for key, group in found.items()]


def _text(column, value):
    """A field of an event as the history would hold it; a quoted amount is no number and thus unknown."""
    return None if value in (None, "") or column in AMOUNT_COLUMNS and isinstance(value, str) else str(value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    history = catalog.clean_advanced_profile(spark, path).collect()
    known = {r["ID_Ingreso"] for r in history} - {None}
    values = {bytes(r["value"]) for r in tables.policy_messages(spark, path).select("value").collect() if r["value"] is not None}
    rows = []
    for value in values:
        try:
            event = json.loads(value)
        except ValueError:
            continue
        if isinstance(event, dict):
            rows.append([_text(c, event.get(c)) for c in SOURCE_COLUMNS])
    events = clean_advanced(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SOURCE_COLUMNS))).collect()
    live = [r for r in events if r["ID_Ingreso"] not in known]
    assert live
    found = catalog.history_and_live_totals_job(spark, path).collect()
    assert_same_rows(found, _expected(history, live))
    assert sum(r["Polizas_Historia"] for r in found) == len(history)
