"""CSV export files stored one physical line per row.

A file is its lines in ``line_no`` order. Reading the lines as a table keeps
every stage splittable: a file is never read by a single task, unlike a
multi-line CSV scan of a file on disk. Records that span lines (a line break
inside quotes) are the only ones that need their lines brought together, and
only those lines are shuffled to do it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.operators.joins import join_checked
from policyflow.session import materialize

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"


def _strip_line_end(text: Column, ends: tuple[str, ...] = ("\r\n", "\n")) -> Column:
    """Text without the first of ``ends`` that it ends with; cheaper than a search by pattern."""
    size = F.lit(0)
    for end in reversed(ends):
        size = F.when(text.endswith(end), len(end)).otherwise(size)
    return F.left(text, F.length(text) - size)


def decode_lines(lines: DataFrame, exports: DataFrame | None = None,
                 by_declared_encoding: bool = False) -> DataFrame:
    """Decode line bytes to text: (export_id, line_no, text, raw).

    ``raw`` keeps the line ending, ``text`` drops a final LF or CRLF. Latin-1
    maps each byte to one character, so decoding never fails; with
    ``by_declared_encoding`` a UTF-8 file is decoded as UTF-8 and invalid
    bytes become U+FFFD.
    """
    if by_declared_encoding:
        if exports is None:
            raise ValueError("the export manifest is needed to decode by declared encoding")
        lines = lines.join(exports.select("export_id", "encoding"), "export_id", "left")
        raw = F.when(F.upper(F.col("encoding")).isin("UTF-8", "UTF8"),
                     F.make_valid_utf8(F.col("line").cast("string"))
                     ).otherwise(F.decode(F.col("line"), LATIN1))
    else:
        raw = F.decode(F.col("line"), LATIN1)
    return lines.select("export_id", "line_no", raw.alias("raw")).withColumn("text", _strip_line_end(F.col("raw")))


# Fields as Python's csv module reads them: a quote opens a quoted section only at
# the start of a field; after the closing quote, and elsewhere, it is a character.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_INSIDE}"[^,]*+|[^,"][^,]*+|)'
_REST_OPENS = rf'(?:{_FIELD},)*+"{_INSIDE}\z'


def quoted_lines(decoded: DataFrame) -> DataFrame:
    """A written table of lines with what each does to quoting: (export_id, line_no, text, ended, opens, stays).

    ``ended`` tells whether a line has a line break, ``opens`` whether quotes are open after a line that begins outside
    them, ``stays`` after one that begins inside. CRLF, LF and a lone CR each
    end a line hold lone CRs, lines are numbered anew in order.
    """
    raw = F.col("raw")
    body = _strip_line_end(raw, ("\r\n", "\n", "\r"))
    parts = F.when(body.contains("\r"), F.split(body, r"\r\n|\r|\n")).otherwise(F.array(body))
    quoted = F.col("text").contains('"')
    ended = (F.col("part") + 1 < F.size("parts")) | raw.endswith("\n") | raw.endswith("\r")
    split = decoded.select("export_id", "line_no", "raw", parts.alias("parts")).select("*", F.posexplode("parts").alias("part", "text"))
    lines = materialize(split.select("export_id", "line_no", "part", "text", ended.alias("ended")).withColumns({
        "opens": quoted & F.col("text").rlike(rf"\A{_REST_OPENS}"),
        "stays": ~quoted | F.col("text").rlike(rf'\A{_INSIDE}(?:\z|"[^,]*+,{_REST_OPENS})')}), "lines")
    last = lines.agg(F.max("part")).first()[0]
    number = F.col("line_no") * F.lit(last + 1).cast("long") + F.col("part") if last else F.col("line_no")
    return lines.select("export_id", number.alias("line_no"), "text", "ended", "opens", "stays")


def _state_before(keys: list[str], order: str, first: Column) -> Column:
    """State (0 or 1) before each row, from the rows before it: ``sets`` gives a new state, or else ``flips`` changes it if 1."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flipped = F.coalesce(F.sum("flips").over(before), F.lit(0))
    # A state that was set counts as if set at the start, with the flips up to there undone.
    return (F.coalesce(F.last(F.col("undone"), ignorenulls=True).over(before), first) + flipped) % 2


def _undone(keys: list[str], order: str) -> Column:
    flips = F.sum("flips").over(Window.partitionBy(*keys).orderBy(order))
    return (F.col("sets") + flips) % 2


def quote_changes(lines: DataFrame, block: int) -> DataFrame:
    """The lines (export_id, line_no) after which quotes are open or closed unlike before: opening and closing in turn.

    Every line maps the state before it to one after it, and such maps can be
    put together in any grouping. So lines are scanned in blocks of line
    numbers, and then the blocks of each file.
    """
    constant = F.col("opens") == F.col("stays")
    acting = lines.where(F.col("opens") | ~F.col("stays")).select(
        "export_id", "line_no", F.floor(F.col("line_no") / F.lit(block)).alias("blk"),
        F.when(constant, F.col("opens").cast("int")).alias("sets"), F.when(constant, 0).otherwise(1).alias("flips"))
    in_block = ["export_id", "blk"]
    marked = acting.withColumn("undone", _undone(in_block, "line_no"))
    ends = marked.groupBy(*in_block).agg(F.max_by("undone", F.when(F.col("undone").isNotNull(), F.col("line_no"))).alias("last"),
                                         (F.sum("flips") % 2).alias("odd"))
    blocks = (ends.select(*in_block, ((F.col("last") + F.col("odd")) % 2).alias("sets"), F.when(F.col("last").isNull(), F.col("odd")).otherwise(0).alias("flips"))
              .withColumn("undone", _undone(["export_id"], "blk")).select(*in_block, _state_before(["export_id"], "blk", F.lit(0)).alias("entry")))
    state = marked.join(blocks, in_block).withColumn("state", _state_before(in_block, "line_no", F.col("entry")))
    after = F.coalesce(F.col("sets"), (F.col("state") + F.col("flips")) % 2)
    return state.where(F.col("state") != after).select("export_id", "line_no")


# Lines per block when ranking lines inside a file: a window never holds more
# than one block of one file, however large the file.
LINE_BLOCK = 1_000_000


def rank_within_file(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Rank lines (export_id, line_no) by line number within their file, and
    give each the line number of the next one: (export_id, line_no, __k, __next).

    A window over a whole file would put the file in one task, and one file
    may hold a third of all lines. So lines are ranked within fixed blocks
    of line numbers, and each block is offset by the count of lines in the
    file's earlier blocks, from a window over one row per block.
    """
    keyed = lines.withColumn("__blk", F.floor(F.col("line_no") / F.lit(block)))
    w_local = Window.partitionBy("export_id", "__blk").orderBy("line_no")
    local = (keyed.withColumn("__r", F.row_number().over(w_local))
             .withColumn("__next_local", F.lead("line_no").over(w_local)))
    per_block = keyed.groupBy("export_id", "__blk").agg(F.count(F.lit(1)).alias("__n"),
                                                        F.min("line_no").alias("__first"))
    w_blocks = Window.partitionBy("export_id").orderBy("__blk")
    offsets = per_block.select("export_id", "__blk",
                               (F.sum("__n").over(w_blocks) - F.col("__n")).alias("__before"),
                               F.lead("__first").over(w_blocks).alias("__next_block"))
    return (local.join(offsets, ["export_id", "__blk"])
            .select("export_id", "line_no", (F.col("__before") + F.col("__r")).alias("__k"),
                    F.coalesce(F.col("__next_local"), F.col("__next_block")).alias("__next")))


def assemble_records(decoded: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Group decoded lines into CSV records that may span lines.

    A record whose quotes are open at the end of a line goes on with the next
    one; the break stays in its field as LF. Lines that open and close such
    records are few: they are ranked within their file and paired into spans,
    and the lines of each span are joined. A span left open runs to the end of
    its file. Every other line is a record on its own and passes through
    without a shuffle.

    Returns (export_id, line_no, record, blank) where line_no is the record's
    first line and ``blank`` marks an empty line outside quotes.
    """
    lines = quoted_lines(decoded)
    ranked = rank_within_file(materialize(quote_changes(lines, block), "quotes"), block)
    spans = ranked.filter(F.col("__k") % 2 == 1)
    open_spans = spans.filter(F.col("__next").isNull()).select("export_id").distinct()
    last_line = (lines.join(open_spans, "export_id", "left_semi")
                 .groupBy("export_id").agg(F.max("line_no").alias("__last")))
    spans = (spans.join(last_line, "export_id", "left")
             .select("export_id", F.col("line_no").alias("__start"),
                     F.coalesce(F.col("__next"), F.col("__last")).alias("__end"), F.col("__next").isNull().alias("__open")))
    members = spans.select("export_id", "__start", "__end", "__open",
                           F.explode(F.sequence("__start", "__end")).alias("line_no"))
    tagged = join_checked(lines, members, ["export_id", "line_no"], "left")
    single = (tagged.filter(F.col("__start").isNull())
              .select("export_id", "line_no", F.col("text").alias("record")))
    multi = (tagged.filter(F.col("__start").isNotNull())
             # A break belongs to the record unless it ends it: all but the last one, or that too if quotes are still open.
             .withColumn("text", F.when(F.col("ended") & (F.col("__open") | (F.col("line_no") < F.col("__end"))), F.concat("text", F.lit("\n")))
                         .otherwise(F.col("text")))
             .groupBy("export_id", "__start")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("__parts"))
             .select("export_id", F.col("__start").alias("line_no"),
                     F.array_join(F.transform("__parts", lambda p: p["text"]), "").alias("record")))
    return single.unionByName(multi).withColumn("blank", F.col("record") == F.lit(""))


def split_fields(record: Column | str) -> Column:
    """All fields of a CSV record as an array of text: outer quotes gone, doubled ones single."""
    quoted = rf'\A"({_INSIDE})"?+([\s\S]*)\z'

    def plain(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, quoted, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, quoted, 2))).otherwise(field)

    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf',("{_INSIDE}"?+[^,]*+|[^,]*+)'), 1)
    return F.transform(fields, plain)


def file_headers(records: DataFrame) -> DataFrame:
    """Each file's header, its first record that is not blank: (export_id, header_line, header)."""
    firsts = (records.filter(~F.col("blank")).groupBy("export_id")
              .agg(F.min_by(F.struct("line_no", "record"), F.col("line_no")).alias("__h")))
    return firsts.select("export_id", F.col("__h.line_no").alias("header_line"), split_fields(F.col("__h.record")).alias("header"))
