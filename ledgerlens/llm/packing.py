"""Packing tokenised documents into training sequences of a fixed length.

Each partition packs its documents as they come, in bounded space: it keeps a
fixed number of open windows and puts each piece where it fits best.  When it
fits nowhere, the fullest window is closed; if that would leave more than a
little padding, the head of the document fills the gap first.  The windows
still open at the end of the partitions are merged at last.
"""

from __future__ import annotations

from itertools import repeat

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored
from .token_ids import word_tokenizer

LENGTH = 4096
OPEN_WINDOWS = 32
MOST_PADDING = 40  # tokens of a closed window; more are filled with the head of the next document
END = (2).to_bytes(4, "little")
MERGED_TOKENS = 16 << 20  # of leftovers that one task merges
_COLUMNS = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "open"]


class _Packer:
    """The open windows of one partition.  A piece is (doc_id, start, ids, doc_tokens), ids being bytes."""

    def __init__(self, first_id: int):
        self.next_id, self.windows, self.closed, self.id_type = first_id, [], [], pa.int64()

    def close(self, pieces: list, open_: bool = False) -> None:
        at = 0
        for doc_id, start, ids, total in pieces:
            self.closed.append((doc_id, start, ids, total, self.next_id, at, open_))
            at += len(ids) // 4
        self.next_id += 1

    def place(self, doc_id, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= LENGTH:
            self.close([(doc_id, start, ids[4 * start: 4 * (start + LENGTH)], total)])
            start += LENGTH
        while start < total:
            size = total - start
            fitting = [w for w in self.windows if w[0] >= size]
            if fitting:
                window = min(fitting, key=lambda w: w[0])
            elif len(self.windows) < OPEN_WINDOWS:
                window = [LENGTH, []]
                self.windows.append(window)
            else:
                window = min(self.windows, key=lambda w: w[0])
                if window[0] <= MOST_PADDING:
                    self.windows.remove(window)
                    self.close(window[1])
                    continue
                size = window[0]
            window[1].append((doc_id, start, ids[4 * start: 4 * (start + size)], total))
            window[0] -= size
            start += size
            if not window[0]:
                self.windows.remove(window)
                self.close(window[1])

    def batches(self, least: int = 1):
        """The pieces of closed windows as a batch, once there are ``least``."""
        if len(self.closed) >= least:
            types = [self.id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
            columns, self.closed = zip(*self.closed), []
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _COLUMNS)


def _packed(folder: str | None):
    def pack(batches):
        tokenizer, packer = word_tokenizer(folder), _Packer(TaskContext.get().partitionId() << 40)
        for batch in batches:
            packer.id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.place(doc_id, tokenizer.ids(text.as_py()) + END)
                yield from packer.batches(least=1000)
        for window in packer.windows:
            packer.close(window[1], open_=True)
        yield from packer.batches()
    return pack


def _merged(batches):
    """Fill one window after the other; the last is cut into powers of two, which need no padding."""
    packer = _Packer((1 << 62) + (TaskContext.get().partitionId() << 40))

    def pieces():
        for batch in batches:
            packer.id_type = batch.schema.field("doc_id").type
            yield from zip(*(batch.column(c).to_pylist() for c in _COLUMNS[:4]))

    for window in _cut(pieces(), repeat(LENGTH)):
        size = sum(len(ids) for _, _, ids, _ in window) // 4
        for part in _cut(window, (1 << b for b in range(size.bit_length() - 1, -1, -1) if size >> b & 1)):
            packer.close(part)
        yield from packer.batches(least=1000)
    yield from packer.batches()


def _cut(pieces, sizes):
    """The pieces in lists of the given sizes in tokens, cut where one ends; the last list may be shorter."""
    own, room = [], next(sizes)
    for doc_id, start, ids, total in pieces:
        while ids:
            own.append((doc_id, start, ids[: 4 * room], total))
            taken = len(own[-1][2]) // 4
            start, ids, room = start + taken, ids[4 * taken:], room - taken
            if not room:
                yield own
                own, room = [], next(sizes, LENGTH)
    if own:
        yield own


def packed_sequences(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """(doc_id, start, ids, doc_tokens, sequence_id, offset) for each piece of the documents (doc_id, text).

    A document is its token ids and an end token; ``ids`` holds a piece of them
    as little-endian unsigned 32-bit numbers, ``start`` how many precede it.
    Sequences hold 4096 tokens at most; shorter ones are to be padded to that
    length, unless their own is a power of two.  A NULL or empty text is its end
    token alone.  Repeated rows and rows without doc_id are packed like others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
    placed = stored(docs.select("doc_id", "text").mapInArrow(_packed(tokenizer_folder), schema), "packed")
    left = placed.where("open")
    tokens = left.agg(F.sum(F.octet_length("ids") / 4)).first()[0] or 0
    merged = left.repartition(1 + int(tokens) // MERGED_TOKENS, "sequence_id").sortWithinPartitions(
        "sequence_id", "offset").mapInArrow(_merged, schema)
    return placed.where("not open").union(merged).drop("open")
