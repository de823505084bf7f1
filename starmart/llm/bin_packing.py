"""Pack tokenized documents into as few training sequences as possible, cutting only long ones.

A document that fits a sequence stays whole; a longer one is cut into full sequences and
a rest. Every piece is stored with its ids once. Only the pieces' lengths are then packed:
they are dealt into groups of bounded size, and each group is packed by best fit, largest
first, and improved by a local search that swaps pieces between underfull sequences. The
places found are joined to the stored pieces.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import slices_by_bytes, stored

#: Text bytes tokenized at once in a task.
BATCH_BYTES = 8 << 20
#: Pieces packed together. A group wastes less than one sequence more than the whole would.
GROUP_PIECES = 50_000
#: Bytes of words and ids that a task remembers.
CACHE_BYTES = 64 << 20


class WordEncoder:
    """Ids of a lower-casing BPE file with word ends, by remembering the ids of each word.

    No token crosses white space, so a text's ids are those of its words in a row. New
    words go through a faster encoder made from the same merges, many at once: a word's
    end is written as U+0000, and U+0001 parts one word from the next. Texts that hold
    one of these, a special token's string or a character that is lower-cased by its
    context go through the file's own tokenizer.
    """

    #: Longer words would take the fast encoder quadratic time.
    LONG_WORD = 1000

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = [t["content"] for t in spec["added_tokens"]]
        self.unusual = re.compile("[\0\1\x1c-\x1fΣ]|" + "|".join(map(re.escape, special)))
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # The byte-level alphabet writes printable bytes as themselves and the others,
        # in order, from U+0100 on.
        alphabet = set(ByteLevel.alphabet())
        rest = iter(b for b in range(256) if chr(b) not in alphabet)
        byte_of = {c: ord(c) if ord(c) < 256 else next(rest) for c in sorted(alphabet)}
        end = spec["model"]["end_of_word_suffix"]
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                ranks[bytes(byte_of[c] for c in token.removesuffix(end)) + b"\0" * token.endswith(end)] = i
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.parting = ranks[b"\1\0"]
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _learn(self, words: list[str]) -> None:
        short = [w for w in words if len(w) <= self.LONG_WORD]
        parts = self.split.findall(" \1 ".join([*short, ""]))
        ids = np.array(self.fast.encode_ordinary("\0".join([*parts, ""])), "<u4")
        ends = np.flatnonzero(ids == self.parting)
        data, begins, stops = ids.tobytes(), [0, *(4 * ends + 4).tolist()], (4 * ends).tolist()
        self.known.update(zip(short, [data[a:b] for a, b in zip(begins, stops, strict=False)], strict=True))
        for word in words:
            if len(word) > self.LONG_WORD:
                self.known[word] = np.array(self.exact.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self.known_bytes += sum(map(len, words)) + len(data) + 150 * len(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if self.known_bytes > CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        usual = [None if self.unusual.search(t) else unicodedata.normalize("NFC", t).lower().split() for t in texts]
        new = set()
        for words in usual:
            new.update(words or ())
        new = [w for w in new if w not in self.known]
        if new:
            self._learn(new)
        ids_of = self.known.__getitem__
        return [
            np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if words is None else b"".join(map(ids_of, words))
            for text, words in zip(texts, usual, strict=True)
        ]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _cut_into_pieces(tokenizer: str, separator: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, key = word_encoder(tokenizer), TaskContext.get().partitionId() << 40
        end, width = np.array([separator], "<u4").tobytes(), 4 * length
        for batch in slices_by_bytes(batches, "text", BATCH_BYTES):
            blobs = [ids + end for ids in encoder.encode(batch.column("text").to_pylist())]
            counts = np.array([-(-len(b) // width) for b in blobs])
            rows = np.repeat(np.arange(len(blobs)), counts)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            ids = [blobs[r][p * width : (p + 1) * width] for r, p in zip(rows.tolist(), piece.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key + np.arange(len(rows))),
                    batch.column("id").take(pa.array(rows)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * length),
                    pa.array(np.array([len(i) for i in ids]) // 4),
                    pa.array(ids, pa.binary()),
                ],
                ["key", "id", "piece", "start", "length", "ids"],
            )
            key += len(rows)

    return run


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Largest first, each size into the bin with the least room that takes it."""
    bins: list[list[int]] = []
    by_room = defaultdict(list)
    rooms = 0  # bit r is set when a bin has room r
    for size in sorted(sizes, reverse=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(size)
        else:
            room, b = capacity, len(bins)
            bins.append([size])
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def improve_by_swaps(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Swap sizes between underfull bins while that makes a fuller bin fuller still.

    A bin gives up nothing, one or two of its sizes for a single larger one of a less
    filled bin, or for two of them in place of one. Each step raises the sum of squared
    fills, so the search ends; what fills some bins empties others, and empty ones go.
    """
    done = [b for b in bins if sum(b) == capacity]
    open_bins = [list(b) for b in bins if sum(b) < capacity]
    fill = [sum(b) for b in open_bins]
    holders: dict[int, set[int]] = defaultdict(set)
    sizes_held = 0

    def note(b: int) -> None:
        nonlocal sizes_held
        for s in open_bins[b]:
            holders[s].add(b)
            sizes_held |= 1 << s

    def forget(b: int) -> None:
        nonlocal sizes_held
        for s in set(open_bins[b]):
            holders[s].discard(b)
            if not holders[s]:
                sizes_held &= ~(1 << s)

    def step(b: int) -> bool:
        """One exchange that fills bin ``b`` as far as a single larger size can."""
        room, mine = capacity - fill[b], open_bins[b]
        given = [(), *{(s,) for s in mine}, *{(mine[i], mine[j]) for i in range(len(mine)) for j in range(i)}]
        best = None
        for out in given:
            least = sum(out)
            # The largest size held elsewhere that still fits in place of ``out``.
            fitting = sizes_held & ((1 << (least + room + 1)) - 1) & ~((1 << (least + 1)) - 1)
            while fitting:
                size = fitting.bit_length() - 1
                gain = size - least
                if best and gain <= best[0]:
                    break
                other = next((o for o in holders[size] if o != b and fill[o] < fill[b] + gain), None)
                if other is not None:
                    best = (gain, out, size, other)
                    break
                fitting ^= 1 << size
        if best is None:
            return False
        gain, out, size, other = best
        forget(b), forget(other)
        for s in out:
            mine.remove(s)
            open_bins[other].append(s)
        open_bins[other].remove(size)
        mine.append(size)
        fill[b] += gain
        fill[other] -= gain
        if fill[b] < capacity:
            note(b)
        note(other)
        return True

    for b in range(len(open_bins)):
        note(b)
    improved = True
    while improved:
        improved = False
        for b in sorted(range(len(open_bins)), key=lambda i: -fill[i]):
            while open_bins[b] and fill[b] < capacity and step(b):
                improved = True
    return done + [b for b in open_bins if b]


def _pack_group(length: int):
    def run(table: pa.Table) -> pa.Table:
        keys, sizes = table.column("key").to_numpy(), table.column("length").to_numpy()
        order = np.lexsort((keys, sizes))
        keys, sizes = keys[order], sizes[order]
        bins = improve_by_swaps(best_fit(sizes.tolist(), length), length)
        # Bins hold sizes; pieces of one size take their places in turn.
        flat = np.array([s for b in bins for s in b], np.int64)
        numbers = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        before = np.cumsum(flat) - flat
        offset = before - np.repeat(before[np.cumsum([0, *(len(b) for b in bins[:-1])])], [len(b) for b in bins])
        by_size = np.argsort(flat, kind="stable")
        group = table.column("group")[0].as_py()
        return pa.table({"key": keys, "sequence_id": (group << 32) + numbers[by_size], "offset": offset[by_size]})

    return run


def pack_whole(
    documents: DataFrame,
    tokenizer: str,
    length: int = 2048,
    separator: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place all documents in as few sequences of at most ``length`` ids as the search finds.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (its ids before the
    piece), ``length``, ``sequence_id``, ``offset`` in the sequence, ``ids_crc32`` and
    ``ids`` (little-endian unsigned 32-bit). Offsets of a sequence follow each other without gaps.

    A NULL or empty text is just its separator. Repeated rows are packed once each, a
    NULL id stays NULL, other columns are ignored, and an empty table gives no rows.
    """
    source = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    pieces = stored(
        source.mapInArrow(
            _cut_into_pieces(tokenizer, separator, length),
            f"key long, id {id_type}, piece int, start long, length long, ids binary",
        ).withColumn("ids_crc32", F.crc32("ids")),
        "pieces",
    )
    part = pieces.where(F.col("length") < length).select("key", "length")
    groups = part.count() // GROUP_PIECES + 1
    places = (
        part.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(_pack_group(length), "key long, sequence_id long, offset long")
    )
    # A full piece is a sequence of its own.
    full = pieces.where(F.col("length") == length).withColumns({"sequence_id": -1 - F.col("key"), "offset": F.lit(0).cast("long")})
    placed = pieces.where(F.col("length") < length).join(places, "key").unionByName(full)
    columns = [F.col(c) for c in ("piece", "start", "length", "sequence_id", "offset", "ids_crc32", "ids")]
    return placed.select(F.col("id").alias(id_column), *columns)
