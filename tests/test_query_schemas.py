"""Every query returns its documented columns with their documented types."""

import os

import pytest

from policyflow.plans import catalog

SOURCE_TEXT = ", ".join(f"{c}:string" for c in [
    "ID_Ingreso", "Fecha_Registro", "Nombre_Aseguradora", "Numero_Poliza", "Fecha_Expedicion_Poliza",
    "Nombre_Asesor_Comercial", "Nombre_Cliente", "Valor_Prima_Neta", "Valor_Gastos", "Monto_Poliza",
    "Metodo_Pago"])
CLEANED = ("ID_Ingreso:int, Fecha_Registro:date, Nombre_Aseguradora:string, Numero_Poliza:string, "
           "Fecha_Expedicion_Poliza:date, Nombre_Asesor_Comercial:string, Nombre_Cliente:string, "
           "Valor_Prima_Neta:double, Valor_Gastos:double, Monto_Poliza:double, Metodo_Pago:string")
BASIC = CLEANED + ", AnioMes_Registro:string"
ADVANCED = CLEANED + ", Dias_Entre_Expedicion_Registro:int, Trimestre:int"
EVENT = ("timestamp:string, ID_Ingreso:string, Fecha_Registro:string, Nombre_Aseguradora:string, "
         "Numero_Poliza:string, Fecha_Expedicion_Poliza:string, Nombre_Asesor_Comercial:string, "
         "Nombre_Cliente:string, Valor_Prima_Neta:double, Valor_Gastos:double, Monto_Poliza:double, "
         "Metodo_Pago:string")
TYPED_SCAN = ("ID_Ingreso:int, Fecha_Registro:string, Nombre_Aseguradora:string, Numero_Poliza:string, "
              "Fecha_Expedicion_Poliza:string, Nombre_Asesor_Comercial:string, Nombre_Cliente:string, "
              "Valor_Prima_Neta:double, Valor_Gastos:double, Monto_Poliza:double, Metodo_Pago:string")
MONTHS = ", ".join(f"m{m:02d}:double" for m in range(1, 13))

SCHEMAS = {
    "clean_basic_profile": BASIC,
    "clean_advanced_profile": ADVANCED,
    "normalize_events": EVENT,
    "event_stream_decode": EVENT,
    "describe_columns": ("summary:string, ID_Ingreso:double, Valor_Prima_Neta:double, Valor_Gastos:double, "
                         "Monto_Poliza:double, Nombre_Aseguradora:string, Numero_Poliza:string, "
                         "Nombre_Asesor_Comercial:string, Nombre_Cliente:string, Metodo_Pago:string, "
                         "AnioMes_Registro:string"),
    "policies_by_insurer": "Nombre_Aseguradora:string, count:bigint",
    "amount_by_payment_method": "Metodo_Pago:string, Monto_Total:double",
    "policies_by_month": "AnioMes_Registro:string, count:bigint",
    "monthly_summary": "Anio:int, Mes:int, Total_Polizas:bigint, Monto_Total:double, Promedio_Monto:double",
    "top_clients": "Nombre_Cliente:string, Monto_Total:double",
    "payment_method_share": "Metodo_Pago:string, Cantidad:bigint, Monto_Total:double, Porcentaje:double",
    "insurer_monthly_summary": ("Nombre_Aseguradora:string, Anio:int, Mes:int, Total_Polizas:bigint, "
                                "Monto_Total:double, Promedio_Monto:double"),
    "advisor_monthly_activity": ("Nombre_Asesor_Comercial:string, Anio:int, Mes:int, Cantidad_Polizas:bigint, "
                                 "Monto_Total:double"),
    "advisor_insurer_amounts": ("Nombre_Asesor_Comercial:string, Nombre_Aseguradora:string, "
                                "Cantidad_Polizas:bigint, Monto_Total:double"),
    "payment_method_by_month": "Anio:int, Mes:int, Metodo_Pago:string, Cantidad:bigint, Monto_Total:double",
    "quarterly_summary_by_year": ("Anio:int, Trimestre:int, Total_Polizas:bigint, Monto_Total:double, "
                                  "Promedio_Monto:double"),
    "monthly_summary_rollup": "nivel:string, Anio:int, Mes:int, Total_Polizas:bigint, Monto_Total:double",
    "insurer_month_pivot": f"Nombre_Aseguradora:string, Anio:int, {MONTHS}",
    "running_monthly_total": "Anio:int, Mes:int, Monto_Total:double, Monto_Acumulado:double",
    "month_over_month_change_by_insurer": ("Nombre_Aseguradora:string, Anio:int, Mes:int, Monto_Total:double, "
                                           "Monto_Anterior:double, Variacion:double"),
    "insurer_rank_by_month": "Anio:int, Mes:int, Nombre_Aseguradora:string, Monto_Total:double, Posicion:int",
    "top_clients_per_insurer": ("Nombre_Aseguradora:string, Nombre_Cliente:string, Monto_Total:double, "
                                "Posicion:int"),
    "top_advisors_by_amount": "Nombre_Asesor_Comercial:string, Cantidad_Polizas:bigint, Monto_Total:double",
    "issue_lag_distribution": "Tramo:int, Desde:int, Hasta:int, Filas:bigint",
    "negative_issue_lag_entries": ("ID_Ingreso:int, Numero_Poliza:string, Nombre_Aseguradora:string, "
                                   "Fecha_Registro:date, Fecha_Expedicion_Poliza:date, "
                                   "Dias_Entre_Expedicion_Registro:int"),
    "issue_lag_by_insurer": ("Nombre_Aseguradora:string, Con_Desfase:bigint, Desfase_Promedio:double, "
                             "Desfase_Minimo:int, Desfase_Maximo:int, Negativos:bigint"),
    "premium_expense_by_insurer": ("Nombre_Aseguradora:string, Prima_Total:double, Gastos_Total:double, "
                                   "Proporcion_Gastos:double"),
    "client_policy_counts": "Nombre_Cliente:string, Polizas:bigint, Ingresos:bigint, Monto_Total:double",
    "client_cohort_retention": "Cohorte:int, Anios_Despues:int, Clientes:bigint, Retencion:double, Monto_Total:double",
    "policy_installments": ("Numero_Poliza:string, Ingresos:bigint, Primera_Fecha:date, Ultima_Fecha:date, "
                            "Monto_Total:double, Clientes:bigint"),
    "policy_number_conflicts": ("Numero_Poliza:string, Aseguradoras:array<string>, Clientes:array<string>, "
                                "Ingresos:bigint"),
    "insurer_amount_share": ("Nombre_Aseguradora:string, Cantidad:bigint, Monto_Total:double, Pct_Filas:double, "
                             "Pct_Monto:double"),
    "payment_method_counts": "Metodo_Pago:string, count:bigint",
    "insurer_amounts": ("Nombre_Aseguradora:string, Cantidad_Polizas:bigint, Monto_Total:double, "
                        "Promedio_Monto:double"),
    "advisor_activity": "Nombre_Asesor_Comercial:string, Cantidad_Polizas:bigint",
    "amount_statistics": "Total_Polizas:bigint, Suma_Total:double, Promedio:double, Minimo:double, Maximo:double",
    "csv_scan_typed": TYPED_SCAN,
    "csv_scan_doubled_quotes": TYPED_SCAN,
    "csv_scan_by_header": SOURCE_TEXT,
    "export_file_validation": ("export_id:bigint, file_name:string, Registros:bigint, Vacias:bigint, "
                               "Cortas:bigint, Largas:bigint, Id_Invalido:bigint, Cabecera_Valida:boolean"),
    "upsert_exports_by_entry_id": CLEANED + ", export_id:bigint",
    "export_change_log": ("ID_Ingreso:int, export_id_anterior:bigint, export_id:bigint, Monto_Anterior:double, "
                          "Monto_Nuevo:double, Metodo_Anterior:string, Metodo_Nuevo:string"),
    "duplicate_entries": SOURCE_TEXT + ", Veces:bigint",
    "conflicting_entry_versions": "ID_Ingreso:string, Filas:bigint, Versiones:bigint, Montos:array<string>",
    "insurer_name_variants": "Nombre_Limpio:string, Variantes:array<string>, Filas:bigint",
    "client_name_collisions": "Nombre_Limpio:string, Variantes:array<string>, Filas:bigint",
    "profile_reconciliation": "columna:string, Difieren:bigint, Filas:bigint",
    "invalid_field_counts": "columna:string, motivo:string, Filas:bigint",
    "quarantine_invalid_rows": SOURCE_TEXT + ", motivos:array<string>",
    "basic_batch_job": BASIC,
    "advanced_batch_job": ADVANCED,
    "publish_events_job": EVENT,
    "quarter_slice": ADVANCED,
    "stream_batch_counts": "batch_id:bigint, Registros:bigint",
    "stream_restart_from_checkpoint": "batch_id:bigint, Registros:bigint",
    "stream_batch_reports_job": "batch_id:bigint, report:string, grupo:string, Cantidad:bigint, Monto_Total:double",
    "stream_events_to_table": "partition:int, offset:bigint, " + EVENT,
    "stream_quarantine_bad_messages": "partition:int, offset:bigint, valor:string, motivo:string",
    "stream_dedupe_messages": "partition:int, offset:bigint, " + EVENT,
    "stream_cumulative_payment_counts": "Metodo_Pago:string, count:bigint",
    "stream_cumulative_insurer_amounts": ("Nombre_Aseguradora:string, Cantidad_Polizas:bigint, "
                                          "Monto_Total:double, Promedio_Monto:double"),
    "stream_batch_sql": "batch_id:bigint, Nombre_Aseguradora:string, Metodo_Pago:string, Cantidad:bigint, Monto_Total:double",
    "stream_amount_alerts": "partition:int, offset:bigint, Nombre_Aseguradora:string, Monto_Poliza:double, Limite:double",
    "stream_advisor_sessions": "Nombre_Asesor_Comercial:string, Inicio:timestamp, Fin:timestamp, Mensajes:bigint, Monto_Total:double",
    "exports_to_topic_reports_job": "report:string, grupo:string, Cantidad:bigint, Monto_Total:double",
    "history_and_live_totals_job": ("Nombre_Aseguradora:string, Anio:int, Mes:int, Polizas_Historia:bigint, Polizas_Vivas:bigint, "
                                    "Monto_Total:double"),
    "restated_months_by_export": ("export_id:bigint, Anio:int, Mes:int, Polizas_Antes:bigint, Polizas_Despues:bigint, "
                                  "Monto_Antes:double, Monto_Despues:double"),
    "archived_event_versions": ("partition:int, offset:bigint, ID_Ingreso:int, Monto_Evento:double, export_id:bigint, "
                                "Monto_Vigente:double, Estado:string"),
    "standardize_names_job": SOURCE_TEXT,
    "client_overlapping_policies": ("Nombre_Cliente:string, Numero_Poliza:string, Producto:string, Desde:date, Hasta:date, "
                                    "Coincidentes:bigint"),
    "late_messages": ("partition:int, offset:bigint, hora_evento:timestamp, timestamp:timestamp, "
                      "Retraso_Segundos:double"),
    "message_delay_by_hour": ("Hora:timestamp, Mensajes:bigint, Malformados:bigint, Con_Hora:bigint, "
                              "Retraso_Promedio:double, Retraso_Maximo:double"),
    "approx_distinct_clients_by_insurer": "Nombre_Aseguradora:string, Filas:bigint, Clientes_Aprox:bigint",
    "amount_quantiles_by_insurer": ("Nombre_Aseguradora:string, Valores:bigint, P50:double, P90:double, "
                                    "P99:double"),
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_schema(spark, data_root, name):
    df = getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001"))
    got = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name].replace(": ", ":")
