"""Pack tokenized documents into fixed-length training sequences: concatenate and cut.

All documents form one long stream of token ids, each document closed by a separator
id. The stream is cut every ``length`` ids, so only the very last sequence can be
short and no padding is spent elsewhere.

Two passes give every document its place in the stream without a global sort. The
first tokenizes, stores the ids and notes for each document how many ids its task wrote
before it. A running sum over the tasks' totals (one row per task) then gives each task
its global offset, and the second pass cuts every document by itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import slices_by_bytes, stored

#: Text bytes tokenized at once in a task.
BATCH_BYTES = 8 << 20
#: The pre-tokenizer's split pattern of byte-level BPE.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class FastEncoder:
    """A byte-level BPE file's ids, by an encoder several times as fast on long texts.

    The merges come from the same file, so the ids are the same. Texts that hold a
    special token's string go through the file's own tokenizer, which gives it its id.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        # The byte-level alphabet writes printable bytes as themselves and the others,
        # in order, from U+0100 on.
        alphabet = set(ByteLevel.alphabet())
        rest = iter(b for b in range(256) if chr(b) not in alphabet)
        byte_of = {c: ord(c) if ord(c) < 256 else next(rest) for c in sorted(alphabet)}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.fast = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.special):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def fast_encoder(path: str) -> FastEncoder:
    return FastEncoder(path)


def _tokenize(tokenizer: str, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, before = fast_encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        for batch in slices_by_bytes(batches, "text", BATCH_BYTES):
            ids = [np.array([*encode(text), separator], "<u4") for text in batch.column("text").to_pylist()]
            ends = before + np.cumsum([len(i) for i in ids])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([task] * len(ids), pa.int32()),
                    pa.array([before, *ends[:-1]], pa.int64()),
                    pa.array([i.tobytes() for i in ids], pa.binary()),
                ],
                ["id", "task", "before", "ids"],
            )
            before = int(ends[-1])

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "ids", BATCH_BYTES):
            begin = batch.column("begin").to_numpy()
            blobs = batch.column("ids")
            sizes = np.asarray(pc.binary_length(blobs)).astype(np.int64) // 4
            first, last = begin // length, (begin + sizes - 1) // length
            n = last - first + 1
            doc = np.repeat(np.arange(len(n)), n)
            sequence = np.repeat(first - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(int(n.sum()))
            start = np.maximum(sequence * length - begin[doc], 0)
            stop = np.minimum((sequence + 1) * length - begin[doc], sizes[doc])
            # Pieces follow each other without gaps, so they share the documents' bytes.
            edges = np.concatenate(([0], np.cumsum((stop - start) * 4))).astype(np.int32)
            data = b"".join(b.as_buffer() for b in blobs)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(doc)),
                    pa.array(start),
                    pa.array(stop - start),
                    pa.array(sizes[doc]),
                    pa.array(sequence),
                    pa.array(begin[doc] + start - sequence * length),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(edges), pa.py_buffer(data)]),
                ],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def pack(
    documents: DataFrame,
    tokenizer: str,
    length: int = 1024,
    separator: int = 0,
    id_column: str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Cut the stream of all documents' ids into sequences of ``length`` ids.

    One row per piece: the document's id, ``start`` (its ids before the piece),
    ``length``, ``doc_tokens`` (all its ids, separator included), ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` (little-endian unsigned 32-bit).

    A NULL or empty text is just its separator. Repeated rows are packed once each, a
    NULL id stays NULL, other columns are ignored, and an empty table gives no rows.
    """
    source = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).alias("text")
    )
    id_type = source.schema["id"].dataType.simpleString()
    tokens = stored(
        source.mapInArrow(_tokenize(tokenizer, separator), f"id {id_type}, task int, before long, ids binary"),
        "tokens",
    )
    # One row per task that wrote ids: small enough for one place and for every executor.
    totals = tokens.groupBy("task").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("task_begin"))
    placed = tokens.join(F.broadcast(offsets), "task").select("id", (F.col("task_begin") + F.col("before")).alias("begin"), "ids")
    pieces = placed.mapInArrow(
        _cut(length),
        f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
    return pieces.withColumnRenamed("id", id_column)
