"""Versions of income entries across exports: the current table and its change log.

A version of an entry is one cleaned record of one export. Versions order by
the export's time, then its id, then the record's place in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.operators.joins import join_on_keys
from policyflow.schemas import SOURCE_COLUMNS

VERSION_ORDER = ["exported_at", "export_id", "line_no"]


def with_export_info(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Attach each record's export time. The manifest has one row per file;
    adaptive execution broadcasts it when its measured size allows."""
    return records.join(exports.select("export_id", "exported_at"), "export_id", "left")


def merge_exports(incoming: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge versioned records into the current table by ID_Ingreso.

    The latest version of each id wins; ids an export lacks keep their row.
    Both inputs carry the eleven columns plus export_id, exported_at and
    line_no. ``max_by`` is a plain aggregate: partial on the map side, no
    sort, and merging the same export twice changes nothing.
    """
    kept = SOURCE_COLUMNS + VERSION_ORDER
    rows = incoming.filter(F.col("ID_Ingreso").isNotNull()).select(*kept)
    if current is not None:
        rows = rows.unionByName(current.select(*kept))
    payload = F.struct(*[F.col(c) for c in SOURCE_COLUMNS + VERSION_ORDER])
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    latest = rows.groupBy("ID_Ingreso").agg(F.max_by(payload, order).alias("v"))
    return latest.select(*[F.col(f"v.{c}").alias(c) for c in SOURCE_COLUMNS + VERSION_ORDER])


# Lines per block when ordering an entry's versions inside one export.
VERSION_BLOCK = 100_000


def change_log(versions: DataFrame, block: int = VERSION_BLOCK) -> DataFrame:
    """Each change of amount or payment method between consecutive versions.

    A window over all versions of an id would put a hot id in one task. So
    versions are ordered within blocks (id, export, block of line numbers);
    each block's first version is linked to the previous block's last one
    through a window over one row per block, and the rest to the version
    before them in the same block.
    """
    rows = (versions.filter(F.col("ID_Ingreso").isNotNull())
            .withColumn("__blk", F.floor(F.col("line_no") / F.lit(block))))
    block_key = ["ID_Ingreso", "exported_at", "export_id", "__blk"]
    w_local = Window.partitionBy(*block_key).orderBy("line_no")
    local = rows.select(
        *block_key, "line_no", "export_id",
        F.col("Monto_Poliza").alias("Monto_Nuevo"), F.col("Metodo_Pago").alias("Metodo_Nuevo"),
        F.lag("Monto_Poliza").over(w_local).alias("__m_prev"),
        F.lag("Metodo_Pago").over(w_local).alias("__p_prev"),
        F.row_number().over(w_local).alias("__k"))
    last = F.struct(F.col("Monto_Poliza").alias("m"), F.col("Metodo_Pago").alias("p"))
    blocks = rows.groupBy(*block_key).agg(F.max_by(last, F.col("line_no")).alias("__last"))
    w_blocks = Window.partitionBy("ID_Ingreso").orderBy("exported_at", "export_id", "__blk")
    linked = blocks.select(*block_key,
                           F.lag("__last").over(w_blocks).alias("__prev_block"),
                           F.lag("export_id").over(w_blocks).alias("__prev_export"))
    paired = join_on_keys(local, linked, block_key).select(
        "ID_Ingreso",
        F.when(F.col("__k") == 1, F.col("__prev_export")).otherwise(F.col("export_id"))
        .alias("export_id_anterior"),
        "export_id",
        F.when(F.col("__k") == 1, F.col("__prev_block.m")).otherwise(F.col("__m_prev")).alias("Monto_Anterior"),
        "Monto_Nuevo",
        F.when(F.col("__k") == 1, F.col("__prev_block.p")).otherwise(F.col("__p_prev")).alias("Metodo_Anterior"),
        "Metodo_Nuevo",
        ((F.col("__k") > 1) | F.col("__prev_block").isNotNull()).alias("__has_prev"))
    changed = ~F.col("Monto_Anterior").eqNullSafe(F.col("Monto_Nuevo")) | \
        ~F.col("Metodo_Anterior").eqNullSafe(F.col("Metodo_Nuevo"))
    return paired.filter(F.col("__has_prev") & changed).drop("__has_prev")
