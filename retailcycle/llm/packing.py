"""Pack tokenised examples into training sequences under several limits at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from retailcycle.llm.tokens import ID_BYTES, encoder

END_ID = b"\0" * ID_BYTES
#: Size of a free place in the pool: fits nowhere.
NO_PIECE = 1e9


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, pieces of examples, and tokens that bear loss."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


def pack_sequences(examples: DataFrame, ranks_path: str, limits: Limits = Limits(), waiting: int = 4096) -> DataFrame:
    """Pieces of all examples, placed in sequences of at most ``limits``.

    ``examples`` has ``doc_id``, ``text`` and, for instruction data, ``prompt``: text
    that comes first and bears no loss.  Other columns are ignored.  An example is its
    ids and a closing id 0; null texts are empty, so every row gives at least one piece.
    The first id of an example bears no loss either, as nothing precedes it.

    An example longer than a sequence fills sequences of its own and only its rest is
    packed.  Rests wait in a pool of at most ``waiting``; when it is full, one sequence
    is filled by vector bin packing: the piece is taken whose size vector has the
    largest dot product with the room left, both as shares of the limits, until none
    fits.  Each partition is packed where it is read, so ids are never shuffled, memory
    is bounded by the pool and the longest text, and at most the last few sequences of a
    partition are partly empty.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``loss_tokens``,
    ``sequence_id``, ``offset`` and ``ids`` (packed little-endian unsigned 32-bit).
    """
    numbers = ("start", "length", "doc_tokens", "loss_tokens", "sequence_id", "offset")
    schema = StructType(
        [StructField("doc_id", examples.schema["doc_id"].dataType)]
        + [StructField(name, LongType()) for name in numbers]
        + [StructField("ids", BinaryType())]
    )
    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit(None).cast("string").alias("prompt")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        packer = _Packer(limits, waiting, TaskContext.get().partitionId() << 40)
        encode = encoder(ranks_path).encode
        for batch in batches:
            for doc_id, text, asked in zip(*(column.to_pylist() for column in batch.columns)):
                free = encode(asked) if asked else b""
                packer.add(doc_id, free + encode(text or "") + END_ID, max(1, len(free) // ID_BYTES))
                if len(packer.done) >= 4096:
                    yield packer.take(arrow)
        packer.finish()
        yield packer.take(arrow)

    return examples.select("doc_id", "text", prompt).mapInArrow(pack, schema)


class _Packer:
    """Open pieces of one partition and the rows of its finished sequences."""

    def __init__(self, limits: Limits, waiting: int, first_sequence: int) -> None:
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.capacity = min(limits.tokens, limits.loss_tokens)
        self.sizes = np.full((3, waiting), NO_PIECE, np.float32)
        self.pieces: list[tuple | None] = [None] * waiting
        self.free = list(range(waiting))
        self.sequence = first_sequence
        self.done: list[tuple] = []

    def add(self, doc_id: object, ids: bytes, without_loss: int) -> None:
        """Cut one example into pieces; ``without_loss``: how many leading ids bear no loss."""
        total = len(ids) // ID_BYTES
        for start in range(0, total, self.capacity):
            length = min(self.capacity, total - start)
            loss = length - min(length, max(0, without_loss - start))
            piece = (doc_id, start, length, total, loss, ids[start * ID_BYTES : (start + length) * ID_BYTES])
            if length == self.limits[0]:
                self._close([piece])
                continue
            if not self.free:
                self._fill()
            slot = self.free.pop()
            self.pieces[slot], self.sizes[:, slot] = piece, (length, 1, loss)

    def _fill(self) -> None:
        """Fill one sequence from the pool."""
        room, chosen = self.limits.copy(), []
        while True:
            tokens, segments, loss = (size <= most for size, most in zip(self.sizes, room))
            match = (room / self.limits**2).astype(np.float32) @ self.sizes
            slot = int(np.where(tokens & segments & loss, match, -1).argmax())
            if not (self.sizes[:, slot] <= room).all():
                break
            room -= self.sizes[:, slot]
            chosen.append(self.pieces[slot])
            self.pieces[slot], self.sizes[:, slot] = None, NO_PIECE
            self.free.append(slot)
        self._close(chosen)

    def _close(self, chosen: list[tuple]) -> None:
        offset = 0
        for doc_id, start, length, total, loss, ids in chosen:
            self.done.append((doc_id, start, length, total, loss, self.sequence, offset, ids))
            offset += length
        self.sequence += 1

    def finish(self) -> None:
        while len(self.free) < len(self.pieces):
            self._fill()

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.done = self.done, []
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays(
            [pa.array(list(values), field.type) for values, field in zip(columns, schema)], schema=schema
        )
