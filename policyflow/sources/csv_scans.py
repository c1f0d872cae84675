"""CSV scans of export files: positional typed scans and a header-bound text scan.

The positional scans parse each line with Spark's own CSV parser
(``from_csv``), so quoting and escaping follow Spark's CSV reader, while the
typing rules of ids and amounts are stated explicitly. A line break always
ends a record in these scans, as in a line-by-line CSV read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.functions import parse_amount_csv, parse_id_csv
from policyflow.functions.events import parsed_once
from policyflow.operators.joins import join_checked
from policyflow.schemas import AMOUNT_COLUMNS, RAW_POLICY_SCHEMA, SOURCE_COLUMNS
from policyflow.sources.exports import (
    assemble_records,
    decode_lines,
    file_headers,
    split_fields,
)

BACKSLASH_ESCAPE = {"escape": "\\"}
DOUBLED_QUOTE_ESCAPE = {"escape": '"'}


def _positional_scan(lines: DataFrame, options: dict) -> DataFrame:
    decoded = decode_lines(lines)
    body = decoded.filter((F.col("line_no") > 1) & ~F.col("text").rlike(r"^[\x00-\x20]*$"))
    parsed = body.select("export_id", "line_no",
                         F.from_csv(F.col("text"), RAW_POLICY_SCHEMA.simpleString(), options).alias("r"))
    cols = [F.col("export_id"), F.col("line_no")]
    for c in SOURCE_COLUMNS:
        v = F.col(f"r.{c}")
        if c == "ID_Ingreso":
            v = parse_id_csv(v)
        elif c in AMOUNT_COLUMNS:
            v = parse_amount_csv(v)
        cols.append(v.alias(c))
    return parsed.select(cols)


def scan_typed(lines: DataFrame) -> DataFrame:
    """Positional typed scan with backslash quote escaping: a quoted field
    holding doubled quotes reads verbatim. Keeps export_id and line_no."""
    return _positional_scan(lines, BACKSLASH_ESCAPE)


def scan_doubled_quotes(lines: DataFrame) -> DataFrame:
    """Positional typed scan where a doubled quote inside quotes is one quote."""
    return _positional_scan(lines, DOUBLED_QUOTE_ESCAPE)


def scan_by_header(lines: DataFrame) -> DataFrame:
    """Every field as text, bound by exact header name per file.

    Quoted fields may span lines; a header column of another name is dropped
    and a source column the header lacks is NULL. Keeps export_id and line_no.
    Each file's header is its first record that is not blank; the headers (one
    row per file) join the records through a size-checked broadcast.
    """
    records = assemble_records(decode_lines(lines))
    body = join_checked(records.filter(~F.col("blank")), file_headers(records), "export_id").filter(F.col("line_no") > F.col("header_line"))
    body = parsed_once(body, split_fields(F.col("record")), "fields")
    cols = [F.col("export_id"), F.col("line_no")]
    for c in SOURCE_COLUMNS:
        pos = F.array_position(F.col("header"), F.lit(c)).cast("int")
        # A missing name gives position NULL, and element NULL is NULL.
        cols.append(F.try_element_at(F.col("fields"), F.when(pos > 0, pos)).alias(c))
    return body.select(cols)


__all__ = ["scan_by_header", "scan_doubled_quotes", "scan_typed"]
