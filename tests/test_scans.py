"""CSV scans of export files kept as lines, on small files built here."""
from policyflow.sources import csv_scans
from tests.golden import export_lines, manifest

HEADER = ("ID_Ingreso,Fecha_Registro,Nombre_Aseguradora,Numero_Poliza,Fecha_Expedicion_Poliza,"
          "Nombre_Asesor_Comercial,Nombre_Cliente,Valor_Prima_Neta,Valor_Gastos,Monto_Poliza,Metodo_Pago")

# Made-up records with the defects exports are known to carry.
DIRTY = "\n".join([
    HEADER,
    '1,01/01/2024,A,P1,01/01/2024,ANA,"A ""B"" C",1,2,3,PSE',
    "x2,01/01/2024,A,P2,01/01/2024,ANA,C,1,2,\"1,5\",PSE",
    "3,01/01/2024,A",
    "",
    "4,01/01/2024,A,P4,01/01/2024,ANA,D,1,2,3,PSE,EXTRA,MORE",
    '5,01/01/2024,A,P5,01/01/2024,ANA,"LINE ONE',
    'LINE TWO",1,2,3,PSE',
    " 6 ,01/01/2024,A,P6,01/01/2024,ANA,E, 7 ,NaN,12d,",
]) + "\n"


def test_typed_and_doubled_quote_scans(spark):
    lines = export_lines(spark, DIRTY)
    typed = [r.asDict() for r in csv_scans.scan_typed(lines).orderBy("line_no").collect()]
    doubled = [r.asDict() for r in csv_scans.scan_doubled_quotes(lines).orderBy("line_no").collect()]
    assert len(typed) == len(doubled) == 7
    assert typed[0]["Nombre_Cliente"] == '"A ""B"" C"'
    assert doubled[0]["Nombre_Cliente"] == 'A "B" C'
    assert typed[1]["ID_Ingreso"] is None and typed[1]["Monto_Poliza"] is None
    assert typed[2]["ID_Ingreso"] == 3 and typed[2]["Numero_Poliza"] is None
    assert typed[3]["Metodo_Pago"] == "PSE"
    assert doubled[4]["ID_Ingreso"] == 5 and doubled[4]["Nombre_Cliente"] == "LINE ONE"
    assert doubled[4]["Valor_Prima_Neta"] is None
    last = typed[6]
    assert last["ID_Ingreso"] is None and last["Valor_Prima_Neta"] == 7.0
    assert last["Valor_Gastos"] != last["Valor_Gastos"] and last["Monto_Poliza"] is None
    assert last["Metodo_Pago"] is None


def test_header_scan_spans_lines_and_binds_by_name(spark):
    lines = export_lines(spark, DIRTY)
    rows = [r.asDict() for r in csv_scans.scan_by_header(lines).orderBy("line_no").collect()]
    assert len(rows) == 6
    assert rows[0]["Nombre_Cliente"] == 'A "B" C'
    assert rows[2]["Nombre_Aseguradora"] == "A" and rows[2]["Numero_Poliza"] is None
    assert rows[4]["Nombre_Cliente"] == "LINE ONE\nLINE TWO"
    assert rows[5]["ID_Ingreso"] == " 6 " and rows[5]["Metodo_Pago"] == ""


def test_header_scan_other_column_order(spark):
    text = "Metodo_Pago,Extra,ID_Ingreso\nPSE,zz,7\nEFECTIVO\n"
    rows = sorted([r.asDict() for r in csv_scans.scan_by_header(export_lines(spark, text)).collect()],
                  key=lambda r: r["Metodo_Pago"])
    assert [(r["Metodo_Pago"], r["ID_Ingreso"], r["Monto_Poliza"]) for r in rows] == [
        ("EFECTIVO", None, None), ("PSE", "7", None)]


def test_rank_within_file_across_blocks(spark):
    from policyflow.sources.exports import rank_within_file

    rows = [(1, n) for n in (2, 3, 7, 8, 9, 15, 40)] + [(2, n) for n in (1, 5, 6)]
    df = spark.createDataFrame(rows, "export_id long, line_no int")
    got = {(r["export_id"], r["line_no"]): (r["__k"], r["__next"]) for r in rank_within_file(df, block=3).collect()}
    want = {}
    for eid in (1, 2):
        nums = sorted(n for e, n in rows if e == eid)
        for i, n in enumerate(nums):
            want[(eid, n)] = (i + 1, nums[i + 1] if i + 1 < len(nums) else None)
    assert got == want


def test_multi_line_records_spanning_blocks(spark):
    from policyflow.sources import exports

    # Made-up file whose quoted line breaks cross several small blocks.
    text = "\n".join([HEADER, '1,"A', 'B",x', "2,C,y", '3,"D', "", 'E', 'F",z', '4,"open']) + "\n"
    decoded = exports.decode_lines(export_lines(spark, text))
    recs = {r["line_no"]: r["record"] for r in exports.assemble_records(decoded, block=2).collect()}
    assert recs[2] == '1,"A\nB",x'
    assert recs[4] == "2,C,y"
    assert recs[5] == '3,"D\n\nE\nF",z'
    assert recs[9] == '4,"open\n'
