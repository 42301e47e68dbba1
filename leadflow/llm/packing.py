"""Harmonic packing: token ids of documents into training sequences of fixed capacity.

A sequence of class k holds k pieces of at most capacity / k tokens. Documents are cut
into whole sequences, then into halves, quarters and so on of the capacity, which fill
their class exactly, and a short tail. Every worker fills its own sequences and keeps
only the open one of each class, so nothing is shuffled and memory is bounded; what is
left open at its end is joined and cut again into full sequences and powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from leadflow.llm.common import documents, id_type, tokenizer_file
from leadflow.llm.tokens import encode_text, json_encoding

PIECES = {"start": "long", "length": "long", "token_ids": "binary", "doc_tokens": "long",
          "sequence_id": "long", "offset": "long"}
#: Tails below this many tokens aren't cut further.
TAIL = 32


def piece_lengths(total: int, capacity: int) -> list[int]:
    """The lengths into which a document of `total` tokens is cut."""
    lengths, size = [], capacity
    while size >= TAIL or size == capacity:
        count, total = divmod(total, size)
        lengths += [size] * count
        size //= 2
    return lengths + [total] * (total > 0)


def last_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of the sequences for the `total` tokens that open sequences held."""
    full, rest = divmod(total, capacity)
    return [capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


class SequenceWriter:
    """Fills the sequences of one worker."""

    def __init__(self, capacity: int, worker: int):
        self.capacity, self.next_id = capacity, worker << 40
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        start = 0
        for length in piece_lengths(len(ids), self.capacity):
            count = self.capacity // length
            pieces = self.open[count]
            pieces.append((doc_id, start, ids[start:start + length], len(ids)))
            start += length
            if len(pieces) == count:
                self.close(self.open.pop(count))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        left = [piece for count in sorted(self.open) for piece in self.open[count]]
        self.open.clear()
        at = 0
        for room in last_lengths(sum(len(piece[2]) for piece in left), self.capacity):
            taken = []
            while room:
                doc_id, start, ids, doc_tokens = left[at]
                taken.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    left[at] = (doc_id, start + room, ids[room:], doc_tokens)
                else:
                    at += 1
                room -= len(taken[-1][2])
            self.close(taken)

    def take(self, doc_ids: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * (1 + len(PIECES))
        self.rows = []
        types = [doc_ids, *(pa.binary() if kind == "binary" else pa.int64() for kind in PIECES.values())]
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types)],
                                          ["doc_id", *PIECES])


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, end_id: int,
          vocabulary: str | None) -> Iterator[pa.RecordBatch]:
    encoding = json_encoding(tokenizer_file(vocabulary, "byte_bpe_50k.json"))
    writer, doc_ids = SequenceWriter(capacity, TaskContext.get().partitionId()), None
    for batch in batches:
        doc_ids = batch.schema.field("doc_id").type
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            writer.add(doc_id, np.append(encode_text(encoding, text.as_py()), np.int32(end_id)))
            if len(writer.rows) >= 20_000:
                yield writer.take(doc_ids)
    writer.finish()
    if writer.rows:
        yield writer.take(doc_ids)


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 1, vocabulary: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document and its place in a sequence.

    Returns `doc_id`; `start`, the document's ids before the piece; `length`;
    `token_ids`, its ids as little-endian unsigned 32-bit numbers; `doc_tokens`, the
    document's ids with the end id; `sequence_id`; and `offset`, the ids before the
    piece in its sequence. Every id lies in one piece. A null or empty text is a
    document of the end id alone, repeated rows are packed each, rows without an id
    keep a null, and other columns take no part. `vocabulary` is a path that every
    executor can open (default: byte_bpe_50k.json in TOKENIZER_DIR).
    """
    rows = documents(docs, id_col, text_col)
    schema = ", ".join(f"{name} {kind}" for name, kind in {"doc_id": id_type(rows), **PIECES}.items())
    return rows.mapInArrow(partial(_pack, capacity=capacity, end_id=end_id, vocabulary=vocabulary), schema)
