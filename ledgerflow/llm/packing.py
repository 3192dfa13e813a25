"""Packs tokenized documents into sequences of a fixed length.

Documents become pieces of at most ``capacity`` tokens. Each task then packs its
pieces by bounded-space online best fit: a fixed number of sequences stay open,
a bitset says which amounts of free space exist among them, and a piece goes
where it leaves the least. When one more would have to be opened, the fullest
open sequence closes first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.tokens import default_tokenizer, word_tokens
from ledgerflow.llm.words import slices

END_OF_DOCUMENT = 1
OPEN_SEQUENCES = 1024
#: Pieces that a task packs at a time, longest first; the open sequences stay open between runs.
RUN = 4096

PIECES = "piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences by free space; bit ``f`` of ``spaces`` is set if one has ``f`` tokens free."""

    def __init__(self, capacity: int, limit: int = OPEN_SEQUENCES):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.count, self.made = 0, 0, 0
        self.by_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        found = self.by_space[space]
        sequence = found.pop()
        if not found:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def _keep(self, sequence: int, space: int) -> None:
        if space:
            self.by_space[space].append(sequence)
            self.spaces |= 1 << space
            self.count += 1

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens and the piece's place in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count >= self.limit and length < self.capacity:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            sequence, space = self.made, self.capacity
            self.made += 1
        self._keep(sequence, space - length)
        return sequence, self.capacity - space


def _cutter(tokenizer: str, capacity: int, end: int, with_ids: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer)
        for batch in batches:
            for part in slices(batch.column(1), 1 << 18):
                ids, rows = encoder.encode(part)
                row, piece, start, length, crc, kept = [], [], [], [], [], []
                for i, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end)).astype("<u4")
                    for n, at in enumerate(range(0, len(own), capacity)):
                        tokens = own[at:at + capacity]
                        row.append(part.first + i)
                        piece.append(n)
                        start.append(at)
                        length.append(len(tokens))
                        crc.append(zlib.crc32(tokens))
                        if with_ids:
                            kept.append(tokens.astype(np.int32))
                columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(kept))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return cut


def _packer(capacity: int, open_sequences: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, RUN):
                run = batch.slice(at, RUN)
                lengths = run.column(run.schema.get_field_index("length")).to_numpy()
                sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
                for i in np.argsort(-lengths, kind="stable").tolist():
                    sequence[i], offset[i] = bins.place(int(lengths[i]))
                yield pa.RecordBatch.from_arrays([*run.columns, pa.array(sequence + first), pa.array(offset)],
                                                 [*run.schema.names, "sequence_id", "offset"])
    return pack


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end: int = END_OF_DOCUMENT,
                   open_sequences: int = OPEN_SEQUENCES, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document (``doc_id``, ``text``) goes.

    One row for each piece: ``doc_id``, ``piece``, its ``start`` in the document's
    ids, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; with
    ``with_ids`` also its token ``ids``. A document is its token ids and then
    ``end``, so an empty or NULL text is one piece of one token. Repeated rows are
    packed as often as they occur, rows without an id too; other columns are ignored.

    Pieces are dealt to the tasks by hash and sorted there, so a task that runs
    again packs alike. Each task leaves at most its open sequences part empty.
    """
    id_type = docs.schema["doc_id"].dataType
    cut = StructType().add("doc_id", id_type)
    for field in StructType.fromDDL(PIECES + (", ids array<int>" if with_ids else "")):
        cut.add(field)
    pieces = docs.select("doc_id", "text").mapInArrow(
        _cutter(tokenizer or default_tokenizer(), capacity, end, with_ids), cut)
    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = pieces.repartition(key).sortWithinPartitions(key, "doc_id", "piece", "ids_crc32", "length")
    packed = StructType([*cut.fields]).add("sequence_id", "long").add("offset", "long")
    return dealt.mapInArrow(_packer(capacity, open_sequences), packed)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id`` and its ``ids``, from pieces packed ``with_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
