"""A NULL insurer is a group of its own in statistics that join back to rows."""

from policyflow.operators import cleaning, estimates
from policyflow.schemas import SOURCE_COLUMNS


def _rows(spark):
    # Made-up entries: half without insurer, amounts and months varying.
    rows = []
    for i in range(48):
        insurer = None if i % 2 else "ANDINA"
        rows.append((str(i), f"10/{1 + i % 12:02d}/2023", insurer, f"AUT-{i:010d}", f"01/{1 + i % 12:02d}/2023",
                     "ANA", f"CLIENTE {i}", "100", "10", str(1000 + 37 * i), "PSE"))
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SOURCE_COLUMNS))
    return cleaning.clean_advanced(raw)


def test_anomaly_scores_for_null_insurer(spark):
    scored = estimates.policy_amount_anomalies(_rows(spark))
    assert scored.count() == 48
    assert scored.filter("Nombre_Aseguradora IS NULL AND Z_Monto IS NOT NULL").count() == 24


def test_forecast_uses_null_insurer_history(spark):
    forecast = estimates.monthly_amount_forecast(_rows(spark))
    null_rows = forecast.filter("Nombre_Aseguradora IS NULL").collect()
    assert len(null_rows) == 3 and all(r["Pendiente"] is not None and r["Pendiente"] != 0 for r in null_rows)
