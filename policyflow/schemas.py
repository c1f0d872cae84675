"""Column names and schemas of policy rows and policy events.

The Spanish column names are the names the exports and the
event topic use, so they are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_COLUMNS = [
    "ID_Ingreso",
    "Fecha_Registro",
    "Nombre_Aseguradora",
    "Numero_Poliza",
    "Fecha_Expedicion_Poliza",
    "Nombre_Asesor_Comercial",
    "Nombre_Cliente",
    "Valor_Prima_Neta",
    "Valor_Gastos",
    "Monto_Poliza",
    "Metodo_Pago",
]

AMOUNT_COLUMNS = ["Valor_Prima_Neta", "Valor_Gastos", "Monto_Poliza"]
EVENT_COLUMNS = ["timestamp"] + SOURCE_COLUMNS

# Every source field as text: the shape of policy_income and of a header scan.
RAW_POLICY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS])

# One message of the event topic: the publish time, then the eleven fields,
# with the id as text and the three amounts as numbers.
EVENT_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.StringType(), True)]
    + [T.StructField(c, T.DoubleType() if c in AMOUNT_COLUMNS else T.StringType(), True)
       for c in SOURCE_COLUMNS]
)

# Records of a Kafka topic as Spark's Kafka source returns them.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
