"""A six-row export file with known answers for every profile and report.

The names, policies and amounts are made up for the tests.
"""

GOLDEN_CSV = '''ID_Ingreso,Fecha_Registro,Nombre_Aseguradora,Numero_Poliza,Fecha_Expedicion_Poliza,Nombre_Asesor_Comercial,Nombre_Cliente,Valor_Prima_Neta,Valor_Gastos,Monto_Poliza,Metodo_Pago
1,15/01/2024,ANDINA,P-001,10/01/2024,ANA,MUÑOZ,80,20,100,TARJETA DE CREDITO
2,20/01/2024,ANDINA,P-002,25/01/2024,ANA,GÜIZA,,,0,EFECTIVO
3,5/4/2024,BOREAL,P-003,01/04/2024,LUIS,MUÑOZ,250,50,300,CREDITO DIRECTO
4,10/04/2024,BOREAL®,P-004,,LUIS,"RUIZ, S.A.",n/a,5,,
5,31/02/2024,ANDINA,P-005,01/02/2024,ANA,"EL ""SOL""",1,0,1.005,Crédito
6,01/10/2024,CIMA,P-006,01/09/2024,EVA,PEÑA,40,10,50,EFECTIVO
'''


def export_lines(spark, text: str = GOLDEN_CSV, export_id: int = 1, encoding: str = "latin-1",
                 line_end: str = "\r\n"):
    """The lines of one export file as (export_id, line_no, line bytes)."""
    rows = []
    parts = text.split("\n")
    if parts and parts[-1] == "":
        parts = parts[:-1]
    for i, part in enumerate(parts, start=1):
        rows.append((export_id, i, bytearray((part + line_end).encode(encoding))))
    return spark.createDataFrame(rows, "export_id long, line_no int, line binary")


def manifest(spark, export_ids_times):
    """Export manifest rows: (export_id, file_name, exported_at, encoding)."""
    import datetime
    rows = [(eid, f"export_{eid}.csv", datetime.datetime.fromisoformat(ts), enc)
            for eid, ts, enc in export_ids_times]
    return spark.createDataFrame(rows, "export_id long, file_name string, exported_at timestamp, encoding string")
