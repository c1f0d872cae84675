"""Packing of documents into training sequences of several lengths.

Documents are routed to context-size tiers: whole windows of the largest tier
are cut off a long document, and what remains goes to the smallest tier that
holds it. Each tier is packed from its longest pieces; the gap that a piece
leaves is filled from shorter tiers, and the last filler is cut where the
sequence ends. So every sequence is full but the last one of a task. Sequences
of one tier form step groups with equal numbers of tokens.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.token_ids import TokenIds, read_ranks

#: Sequence lengths, longest first; each is half of the one before.
TIERS = (1024, 512, 256, 128)
#: Tokens of a step group.
STEP_TOKENS = 65_536
#: Tokens held at once while packing.
GROUP_TOKENS = 2_000_000
#: Written after each document.
END_ID = 0

_FIELDS = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
           "sequence_length long, step_group long")
_ARROW = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                    for name, kind in (x.split() for x in _FIELDS.split(", "))])

#: A piece: document id, its tokens, start and end of the piece in them.
Piece = tuple[int | None, array, int, int]


class Packer:
    """Packs one task's documents; ``add`` and ``finish`` give finished rows."""

    def __init__(self, task: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> None:
        self.tiers, self.step_tokens = tiers, step_tokens
        self.first = task << 40
        self.sequences = self.steps = 0
        self.open_steps: dict[int, tuple[int, int]] = {}
        self.shelf: list[list[Piece]] = [[] for _ in range(tiers[0] + 1)]  # pieces by length
        self.lengths = 0  # bit n is set when there is a piece of n tokens

    def _put(self, piece: Piece) -> None:
        n = piece[3] - piece[2]
        self.shelf[n].append(piece)
        self.lengths |= 1 << n

    def _take(self, n: int) -> Piece:
        piece = self.shelf[n].pop()
        if not self.shelf[n]:
            self.lengths ^= 1 << n
        return piece

    def _rows(self, pieces: list[Piece], tier: int) -> Iterator[tuple]:
        """Rows of one finished sequence."""
        step, filled = self.open_steps.get(tier, (-1, self.step_tokens))
        if filled + tier > self.step_tokens:
            step, filled = self.first + self.steps, 0
            self.steps += 1
        self.open_steps[tier] = (step, filled + tier)
        sequence, offset = self.first + self.sequences, 0
        self.sequences += 1
        for doc_id, tokens, start, end in pieces:
            yield doc_id, start, end - start, tokens[start:end].tobytes(), len(tokens), sequence, offset, tier, step
            offset += end - start

    def add(self, documents: Iterable[tuple[int | None, array]]) -> Iterator[tuple]:
        """Pack a group of documents; what fills no sequence waits for the next group."""
        longest = self.tiers[0]
        for doc_id, tokens in documents:
            whole = len(tokens) - len(tokens) % longest
            for start in range(0, whole, longest):
                yield from self._rows([(doc_id, tokens, start, start + longest)], longest)
            if whole < len(tokens):
                self._put((doc_id, tokens, whole, len(tokens)))
        for tier in self.tiers:
            shorter = tier // 2 if tier != self.tiers[-1] else 0
            while self.lengths >> (shorter + 1):
                pieces = [self._take(self.lengths.bit_length() - 1)]
                gap = tier - (pieces[0][3] - pieces[0][2])
                while gap and self.lengths:
                    fitting = self.lengths & ((1 << (gap + 1)) - 1)
                    if fitting:
                        piece = self._take(fitting.bit_length() - 1)
                    else:  # cut the shortest piece that is left
                        doc_id, tokens, start, end = self._take((self.lengths & -self.lengths).bit_length() - 1)
                        piece = (doc_id, tokens, start, start + gap)
                        self._put((doc_id, tokens, start + gap, end))
                    pieces.append(piece)
                    gap -= piece[3] - piece[2]
                if gap:
                    for piece in pieces:
                        self._put(piece)
                    return
                yield from self._rows(pieces, tier)

    def finish(self) -> Iterator[tuple]:
        """The last sequence, which may have a gap: less than a longest sequence is left."""
        pieces = [piece for shelf in self.shelf for piece in shelf]
        if pieces:
            total = sum(end - start for _, _, start, end in pieces)
            yield from self._rows(pieces, min(tier for tier in self.tiers if tier >= total))


def pack_documents(documents: DataFrame, ranks: bytes, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pieces of tokenised documents in packed sequences, one row per piece.

    ``ids`` holds the piece's token ids (32 bits, little-endian), ``start`` its
    place in the document, ``offset`` its place in the sequence, and
    ``doc_tokens`` the document's tokens, the end id included. A sequence has
    ``sequence_length`` tokens; only a task's last one may need padding.

    Needs ``doc_id`` and ``text`` and ignores other columns. NULL and empty
    texts are a lone end id; NULL and repeated ids are documents of their own.
    Each task packs what it reads, without a shuffle, so the input should be
    a stored table, which a repeated task reads in the same order.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = TokenIds(ranks), Packer(TaskContext.get().partitionId(), tiers)
        group, size = [], 0

        def table(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            rows = list(rows)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, field.type) for x, field in zip(zip(*rows, strict=True), _ARROW, strict=True)], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                tokens = array("I", encode(text.as_py() or ""))
                tokens.append(END_ID)
                group.append((doc_id, tokens))
                size += len(tokens)
                if size >= GROUP_TOKENS:
                    yield from table(packer.add(group))
                    group, size = [], 0
        yield from table(packer.add(group))
        yield from table(packer.finish())

    return documents.select("doc_id", "text").mapInArrow(pack, _FIELDS)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every row of ``documents`` lies in the packed sequences.

    ``ids_crc32`` is the checksum of a piece's ids.
    """
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    packed = pack_documents(documents, read_ranks())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length", "step_group")
