"""The three cleaning profiles of policy rows.

* basic: typed values, repaired client names, flexible day-first dates,
  zero amounts as unknown, the card payment label and a year-month key.
* advanced: allow-listed names, padded day-first dates, rounded amounts,
  defaults, issue lag and quarter.
* event: the twelve-field event the publisher sends (see ``sources.topic``).

Each profile is one projection over its input, so Catalyst collapses it into
a single codegen stage with the scan and prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions import (
    calendar_quarter,
    issue_lag_days,
    normalize_payment_method,
    parse_amount,
    parse_date_flexible,
    parse_date_padded,
    parse_id,
    repair_mojibake,
    round_amount,
    strip_foreign_chars,
    year_month_key,
    zero_to_null,
)
from policyflow.schemas import AMOUNT_COLUMNS, SOURCE_COLUMNS

NOT_SPECIFIED = "NO_ESPECIFICADO"

BASIC_COLUMNS = SOURCE_COLUMNS + ["AnioMes_Registro"]
ADVANCED_COLUMNS = SOURCE_COLUMNS + ["Dias_Entre_Expedicion_Registro", "Trimestre"]


def _is_typed(df: DataFrame) -> bool:
    return dict(df.dtypes).get("Monto_Poliza") == "double"


def fill_zero(c: Column) -> Column:
    """NULL or NaN becomes 0.0."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def type_policy_columns(df: DataFrame) -> DataFrame:
    """Type an all-text policy table: id to int, amounts to double."""
    typed = {"ID_Ingreso": parse_id(F.col("ID_Ingreso"))}
    for c in AMOUNT_COLUMNS:
        typed[c] = parse_amount(F.col(c))
    return df.withColumns(typed)


def basic_columns() -> dict[str, Column]:
    """The basic profile as column expressions over typed policy columns."""
    reg = parse_date_flexible(F.col("Fecha_Registro"))
    return {
        "ID_Ingreso": F.col("ID_Ingreso"),
        "Fecha_Registro": reg,
        "Nombre_Aseguradora": F.col("Nombre_Aseguradora"),
        "Numero_Poliza": F.col("Numero_Poliza"),
        "Fecha_Expedicion_Poliza": parse_date_flexible(F.col("Fecha_Expedicion_Poliza")),
        "Nombre_Asesor_Comercial": F.col("Nombre_Asesor_Comercial"),
        "Nombre_Cliente": repair_mojibake(F.col("Nombre_Cliente")),
        "Valor_Prima_Neta": fill_zero(F.col("Valor_Prima_Neta")),
        "Valor_Gastos": fill_zero(F.col("Valor_Gastos")),
        "Monto_Poliza": zero_to_null(F.col("Monto_Poliza")),
        "Metodo_Pago": normalize_payment_method(F.col("Metodo_Pago")),
        "AnioMes_Registro": year_month_key(reg),
    }


def advanced_columns() -> dict[str, Column]:
    """The advanced profile as column expressions over typed policy columns.

    The amount is rounded before zeros become NULL, so 0.004 is unknown too.
    """
    reg = parse_date_padded(F.col("Fecha_Registro"))
    issued = parse_date_padded(F.col("Fecha_Expedicion_Poliza"))
    return {
        "ID_Ingreso": F.col("ID_Ingreso"),
        "Fecha_Registro": reg,
        "Nombre_Aseguradora": strip_foreign_chars(F.col("Nombre_Aseguradora")),
        "Numero_Poliza": F.col("Numero_Poliza"),
        "Fecha_Expedicion_Poliza": issued,
        "Nombre_Asesor_Comercial": F.col("Nombre_Asesor_Comercial"),
        "Nombre_Cliente": strip_foreign_chars(F.col("Nombre_Cliente")),
        "Valor_Prima_Neta": fill_zero(F.col("Valor_Prima_Neta")),
        "Valor_Gastos": fill_zero(F.col("Valor_Gastos")),
        "Monto_Poliza": zero_to_null(round_amount(F.col("Monto_Poliza"))),
        "Metodo_Pago": F.coalesce(F.col("Metodo_Pago"), F.lit(NOT_SPECIFIED)),
        "Dias_Entre_Expedicion_Registro": issue_lag_days(reg, issued),
        "Trimestre": calendar_quarter(reg),
    }


def clean_basic(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Basic profile over policy rows, typed or all text. ``keep`` names
    extra input columns (such as export_id) carried through unchanged."""
    if not _is_typed(df):
        df = type_policy_columns(df)
    return df.select([v.alias(k) for k, v in basic_columns().items()] + [F.col(c) for c in keep])


def clean_advanced(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Advanced profile over policy rows, typed or all text."""
    if not _is_typed(df):
        df = type_policy_columns(df)
    return df.select([v.alias(k) for k, v in advanced_columns().items()] + [F.col(c) for c in keep])


# ----- the same profiles as DuckDB SQL over a view named policy_income ------------------------
# Used as an independent statement of each profile when checking results.

def _duck_trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _duck_id(c: str) -> str:
    t = _duck_trim(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def duck_amount(c: str) -> str:
    """DuckDB expression reading an amount as the basic profile does."""
    t = _duck_trim(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN 'nan'::DOUBLE "
            f"WHEN regexp_full_match(lower({t}), '-inf(inity)?') THEN '-inf'::DOUBLE "
            f"WHEN regexp_full_match(lower({t}), '[+]?inf(inity)?') THEN 'inf'::DOUBLE END")


def duck_date(c: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{pattern}') THEN try_strptime({c}, '%d/%m/%Y')::DATE END"


def _duck_fill_zero(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"


def duck_round2(c: str) -> str:
    return (f"CASE WHEN isnan({c}) OR isinf({c}) THEN {c} "
            f"ELSE round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE END")


DUCK_TYPED_SQL = f"""
SELECT {_duck_id('ID_Ingreso')} AS ID_Ingreso, Fecha_Registro, Nombre_Aseguradora, Numero_Poliza,
       Fecha_Expedicion_Poliza, Nombre_Asesor_Comercial, Nombre_Cliente,
       {duck_amount('Valor_Prima_Neta')} AS Valor_Prima_Neta,
       {duck_amount('Valor_Gastos')} AS Valor_Gastos,
       {duck_amount('Monto_Poliza')} AS Monto_Poliza, Metodo_Pago
FROM policy_income"""

CLEAN_BASIC_SQL = f"""
WITH typed AS ({DUCK_TYPED_SQL}),
dated AS (
  SELECT *, {duck_date('Fecha_Registro', '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')} AS reg
  FROM typed
)
SELECT ID_Ingreso, reg AS Fecha_Registro, Nombre_Aseguradora, Numero_Poliza,
       {duck_date('Fecha_Expedicion_Poliza', '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')} AS Fecha_Expedicion_Poliza,
       Nombre_Asesor_Comercial,
       replace(replace(Nombre_Cliente, 'Ãƒâ€˜', 'Ñ'), chr(195) || chr(131) || chr(226) || chr(128) || chr(152), 'Ñ')
         AS Nombre_Cliente,
       {_duck_fill_zero('Valor_Prima_Neta')} AS Valor_Prima_Neta,
       {_duck_fill_zero('Valor_Gastos')} AS Valor_Gastos,
       CASE WHEN Monto_Poliza = 0 THEN NULL ELSE Monto_Poliza END AS Monto_Poliza,
       CASE WHEN contains(Metodo_Pago, 'CREDITO') THEN 'TARJETA_CREDITO' ELSE Metodo_Pago END AS Metodo_Pago,
       strftime(reg, '%Y-%m') AS AnioMes_Registro
FROM dated"""

CLEAN_ADVANCED_SQL = f"""
WITH typed AS ({DUCK_TYPED_SQL}),
dated AS (
  SELECT *, {duck_date('Fecha_Registro', '[0-9]{2}/[0-9]{2}/[0-9]{4}')} AS reg,
         {duck_date('Fecha_Expedicion_Poliza', '[0-9]{2}/[0-9]{2}/[0-9]{4}')} AS iss,
         {duck_round2('Monto_Poliza')} AS monto
  FROM typed
)
SELECT ID_Ingreso, reg AS Fecha_Registro,
       regexp_replace(Nombre_Aseguradora, '[^\\x00-\\x7FñÑáéíóúÁÉÍÓÚ]', '', 'g') AS Nombre_Aseguradora,
       Numero_Poliza, iss AS Fecha_Expedicion_Poliza, Nombre_Asesor_Comercial,
       regexp_replace(Nombre_Cliente, '[^\\x00-\\x7FñÑáéíóúÁÉÍÓÚ]', '', 'g') AS Nombre_Cliente,
       {_duck_fill_zero('Valor_Prima_Neta')} AS Valor_Prima_Neta,
       {_duck_fill_zero('Valor_Gastos')} AS Valor_Gastos,
       CASE WHEN monto = 0 THEN NULL ELSE monto END AS Monto_Poliza,
       coalesce(Metodo_Pago, 'NO_ESPECIFICADO') AS Metodo_Pago,
       CAST(date_diff('day', iss, reg) AS INTEGER) AS Dias_Entre_Expedicion_Registro,
       CAST(quarter(reg) AS INTEGER) AS Trimestre
FROM dated"""


# Both profiles of the five columns they treat differently, side by side per row.
PROFILES_SIDE_BY_SIDE_SQL = f"""
WITH typed AS ({DUCK_TYPED_SQL})
SELECT
  {duck_date('Fecha_Registro', '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')} AS b_Fecha_Registro,
  {duck_date('Fecha_Registro', '[0-9]{2}/[0-9]{2}/[0-9]{4}')} AS a_Fecha_Registro,
  {duck_date('Fecha_Expedicion_Poliza', '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')} AS b_Fecha_Expedicion_Poliza,
  {duck_date('Fecha_Expedicion_Poliza', '[0-9]{2}/[0-9]{2}/[0-9]{4}')} AS a_Fecha_Expedicion_Poliza,
  replace(replace(Nombre_Cliente, 'Ãƒâ€˜', 'Ñ'), chr(195) || chr(131) || chr(226) || chr(128) || chr(152), 'Ñ')
    AS b_Nombre_Cliente,
  regexp_replace(Nombre_Cliente, '[^\\x00-\\x7FñÑáéíóúÁÉÍÓÚ]', '', 'g') AS a_Nombre_Cliente,
  CASE WHEN Monto_Poliza = 0 THEN NULL ELSE Monto_Poliza END AS b_Monto_Poliza,
  CASE WHEN {duck_round2('Monto_Poliza')} = 0 THEN NULL ELSE {duck_round2('Monto_Poliza')} END AS a_Monto_Poliza,
  CASE WHEN contains(Metodo_Pago, 'CREDITO') THEN 'TARJETA_CREDITO' ELSE Metodo_Pago END AS b_Metodo_Pago,
  coalesce(Metodo_Pago, 'NO_ESPECIFICADO') AS a_Metodo_Pago
FROM typed"""
