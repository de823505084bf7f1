"""Remove passages that occur anywhere else, found on Burrows-Wheeler transforms.

Equal strings of ``length`` bytes contain equal anchors: the place where a short string's
hash is least within them. Every possible start of a string belongs to one anchor, so
only places with equal anchors need comparing. Around each anchor, the bytes that hold
all its strings are its context. Equal contexts are repeated as a whole; of different
contexts with one anchor, a suffix array and its Burrows-Wheeler transform tell which
strings are shared: breadth-first backward extension finds the boundaries between sorted
suffixes in order of their common prefix, and stops at ``length``. Boundaries that it has
not reached by then lie between suffixes that share ``length`` bytes or more.

An anchor with more different contexts than one task should hold takes another exact way:
its strings are counted by hash, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import slices_by_bytes, stored, value_bytes
from starmart.llm.shingles import _power_tables, mix, mix_byte

LENGTH = 200
#: Bytes of the short strings whose hashes choose the anchors; a power of two.
ANCHOR = 32
#: Different contexts of one anchor that are compared in one task.
CROWD = 2000
BATCH_BYTES = 4 << 20
#: Text whose anchors are found at once; that takes some fifty bytes of memory for each of its bytes.
ANCHOR_BYTES = 1 << 20
#: Context bytes whose suffixes are sorted at once.
SORT_BYTES = 1 << 20
ANCHOR_FIELDS = "first int, last int, anchor long, context long"


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Anchors of all texts: text number, first and last start of its strings, hashes."""
    none = {k: np.zeros(0, np.int64) for k in ("text", "first", "last", "anchor", "context")}
    if len(data) < length:
        return none
    h = mix_byte[data]
    for size in (1 << i for i in range(ANCHOR.bit_length() - 1)):
        h = mix(h[:-size] * np.uint64(0x9E3779B97F4A7C15) + h[size:] + np.uint64(size))
    # The lower bits name the place, so the first of equal hashes wins in every copy.
    bits = np.uint64(len(data).bit_length())
    place = np.arange(len(h), dtype=np.uint64)
    least = _least_within((h >> bits << bits) | place, length - ANCHOR + 1)
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(text[: len(at)] == text[length - 1 : length - 1 + len(at)])
    if not len(inside):
        return none
    new = np.ones(len(inside), bool)
    new[1:] = (at[inside[1:]] != at[inside[:-1]]) | (np.diff(inside) > 1)
    starts = np.flatnonzero(new)
    first, last = inside[starts], inside[np.append(starts[1:], len(inside)) - 1]
    up, down = _power_tables(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix_byte[data] * up[: len(data)])))
    content = (sums[last + length] - sums[first]) * down[first]
    shape = ((last - first) * length + at[first] - first).astype(np.uint64)
    number = text[first]
    return {
        "text": number,
        "first": first - offsets[number],
        "last": last - offsets[number],
        "anchor": h[at[first]].view(np.int64),
        "context": mix(content + mix(shape + np.uint64(1))).view(np.int64),
    }


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text", ANCHOR_BYTES):
            found = find_anchors(*value_bytes(batch.column("text")), length)
            row = pa.array(found.pop("text"))
            columns = [batch.column("id").take(row), batch.column("text_hash").take(row)]
            columns += [pa.array(v).cast(pa.int32() if k in ("first", "last") else pa.int64()) for k, v in found.items()]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", *found])

    return run


def _contexts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text", BATCH_BYTES):
            data, offsets = value_bytes(batch.column("text"))
            data, out = data.tobytes(), []
            for begin, wanted in zip(offsets[:-1].tolist(), batch.column("wanted").to_pylist(), strict=True):
                out += [(w["anchor"], w["context"], data[begin + w["first"] : begin + w["last"] + length]) for w in wanted]
            anchor, context, content = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(context, pa.int64()), pa.array(content, pa.binary())],
                ["anchor", "context", "bytes"],
            )

    return run


def sorted_suffixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``length`` symbols or more.

    Each round doubles the symbols that count, by the ranks found so far, and sorts only
    the suffixes that are still tied.
    """
    n = len(symbols)
    # Seven symbols of nine bits fit into one number.
    covered, padded = 7, np.append(symbols.astype(np.int64), np.zeros(6, np.int64))
    key = padded[:n].copy()
    for i in range(1, covered):
        key = (key << 9) | padded[i : i + n]
    order = np.argsort(key)
    slots, suffixes, key = np.arange(n), order, key[order]
    rank = np.full(n + 1, -1)  # the place of a suffix's first equal; the last is the end
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[suffixes] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        tied = ~new | ~np.append(new[1:], True)
        slots, suffixes = slots[tied], suffixes[tied]
        if covered >= length or not len(slots):
            return order
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + covered, n)] + 1
        by_key = np.argsort(key)
        suffixes, key = suffixes[by_key], key[by_key]
        order[slots] = suffixes
        covered *= 2


def shared_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """For each place, whether its next ``length`` symbols start at another place too.

    Zeros separate texts and the last symbol is one; answers hold for places with
    ``length`` symbols before the next zero. Level by level, every string of the frontier
    (an interval of sorted suffixes) is extended backwards by each symbol before it. At the
    bounds of the longer string's interval, neighbours share no more than the shorter one.
    An interval whose bounds were both reached before leads to no new ones.
    """
    n, separators = len(symbols), int((symbols == 0).sum())
    order = sorted_suffixes(symbols, length)
    before = symbols[order - 1]  # the Burrows-Wheeler transform
    by_symbol = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)
    step[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    previous, following = np.full(n, -1), np.full(n, n)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    reached = np.zeros(n + 1, bool)
    reached[[0, n]] = True
    begin, end = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = end - begin
        inside = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        # The first and last place of each symbol in an interval bound the longer string's.
        new_begin = np.sort(step[inside[previous[inside] < np.repeat(begin, sizes)]])
        new_end = np.sort(step[inside[following[inside] >= np.repeat(end, sizes)]]) + 1
        fresh = (~reached[new_end] | ~reached[new_begin]) & (new_begin >= separators)
        reached[new_end] = reached[new_begin] = True
        begin, end = new_begin[fresh], new_end[fresh]
        if not len(begin):
            break
    shared = np.empty(n, bool)
    shared[order] = ~reached[:-1] | ~reached[1:]
    return shared


def _spans(starts: np.ndarray, length: int) -> list[dict[str, int]]:
    """Maximal runs of bytes covered by strings at ascending ``starts``."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > length)
    begins, ends = starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)] + length
    return [{"begin": int(a), "end": int(b)} for a, b in zip(begins, ends, strict=True)]


SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def _compare_contexts(length: int):
    """Shared strings among contexts; rows come sorted by anchor, an anchor's all together."""

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        data, offsets = value_bytes(table["bytes"].combine_chunks())
        sizes = np.diff(offsets)
        row = np.repeat(np.arange(len(sizes)), sizes)
        symbols = np.zeros(len(data) + len(sizes), np.int32)  # a zero ends each context
        symbols[np.arange(len(data)) + row] = data.astype(np.int32) + 1
        shared = shared_starts(symbols, length)[np.arange(len(data)) + row]
        spans = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            spans.append(_spans(np.flatnonzero(shared[a : b - length + 1]), length))
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks(), table["context"].combine_chunks(), pa.array(spans, SPANS)], ["anchor", "context", "spans"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in slices_by_bytes(batches, "bytes", SORT_BYTES):
            anchors = batch.column("anchor").to_numpy()
            changes = np.flatnonzero(np.diff(anchors)) + 1
            if held and held[-1].column("anchor")[-1].as_py() != anchors[0]:
                changes = np.append(0, changes)
            if sum(b.column("bytes").nbytes for b in held) + batch.column("bytes").nbytes >= SORT_BYTES and len(changes):
                cut = int(changes[-1])
                yield compare([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield compare(held)

    return run


def _strings(length: int):
    """Two hashes and the place of every string in crowded anchors' contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "bytes", SORT_BYTES):
            data, offsets = value_bytes(batch.column("bytes"))
            up, down = _power_tables(len(data))
            counts = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(counts)), counts)
            start = np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
            hashes = []
            for salt in (1, 2):
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(mix_byte[data] + np.uint64(salt)) * up[: len(data)])))
                hashes.append(pa.array(mix((sums[start + length] - sums[start]) * down[start]).view(np.int64)))
            row_array = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("anchor").take(row_array), batch.column("context").take(row_array), *hashes, pa.array((start - offsets[row]).astype(np.int32))],
                ["anchor", "context", "x", "y", "start"],
            )

    return run


def _merged(spans: str) -> str:
    """SQL that joins overlapping or touching spans of a sorted array."""
    return (
        f"aggregate({spans}, cast(array() AS array<struct<begin:int,end:int>>), (a, s) -> CASE"
        " WHEN size(a) > 0 AND s.begin <= element_at(a, -1).end THEN concat(slice(a, 1, size(a) - 1),"
        " array(named_struct('begin', element_at(a, -1).begin, 'end', greatest(element_at(a, -1).end, s.end))))"
        " ELSE concat(a, array(s)) END)"
    )


def repeated_spans(documents: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Where documents hold strings of ``length`` bytes that start anywhere else too.

    Columns ``id``, ``text_hash`` (together they name a document row) and ``removed``: the
    maximal covered runs as (begin, end) byte offsets in the UTF-8 text, in order.
    Documents without any are left out.
    """
    source = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    id_type = source.schema["id"].dataType.simpleString()
    long_enough = source.where(F.octet_length("text") >= length)
    anchors = stored(long_enough.mapInArrow(_anchors(length), f"id {id_type}, text_hash long, {ANCHOR_FIELDS}"), "anchors")

    place = F.struct("text_hash", "id", "first", "last")
    contexts = anchors.groupBy("anchor", "context").agg(F.count("*").alias("copies"), F.min(place).alias("one"))
    per_anchor = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"), F.sum("copies").alias("places"))
    contexts = stored(contexts.join(per_anchor.where("places > 1"), "anchor"), "contexts")

    differing = contexts.where("contexts > 1").select("one.*", "anchor", "context")
    wanted = differing.groupBy("text_hash", F.col("id").alias("wanted_id")).agg(F.collect_list(F.struct("first", "last", "anchor", "context")).alias("wanted"))
    texts = long_enough.join(wanted, "text_hash").where(F.col("id").eqNullSafe(F.col("wanted_id"))).select("text", "wanted")
    content = texts.mapInArrow(_contexts(length), "anchor long, context long, bytes binary").dropDuplicates(["anchor", "context"])
    crowded = contexts.where(F.col("contexts") > CROWD).select("anchor").distinct()
    content = stored(content.join(crowded.withColumn("crowded", F.lit(True)), "anchor", "left"), "content")

    few = content.where("crowded is null").select("anchor", "context", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    shared = few.mapInArrow(_compare_contexts(length), "anchor long, context long, spans array<struct<begin:int,end:int>>")
    strings = content.where("crowded").select("anchor", "context", "bytes").mapInArrow(_strings(length), "anchor long, context long, x long, y long, start int")
    repeated = strings.groupBy("x", "y").agg(F.count("*").alias("n")).where("n > 1").select("x", "y")
    many = strings.join(repeated, ["x", "y"]).groupBy("anchor", "context").agg(
        F.array_sort(F.collect_list(F.struct(F.col("start").alias("begin"), (F.col("start") + length).alias("end")))).alias("all")
    )
    many = many.select("anchor", "context", F.expr(_merged("all")).alias("spans"))

    # A context with copies is repeated throughout, the others where they share strings.
    whole = contexts.where("copies > 1").select(
        "anchor", "context", F.array(F.struct(F.lit(0).alias("begin"), (F.col("one.last") - F.col("one.first") + length).alias("end"))).alias("spans")
    )
    single = contexts.where("copies = 1").select("anchor", "context")
    partly = shared.union(many).where("size(spans) > 0").join(single, ["anchor", "context"], "left_semi")
    found = stored(whole.union(partly), "shared")
    spans = anchors.join(found, ["anchor", "context"]).select("id", "text_hash", "first", F.explode("spans").alias("s"))
    moved = F.struct((F.col("first") + F.col("s.begin")).alias("begin"), (F.col("first") + F.col("s.end")).alias("end"))
    by_text = spans.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(moved)).alias("all"))
    return by_text.select("id", "text_hash", F.expr(_merged("all")).alias("removed"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices_by_bytes(batches, "__text", BATCH_BYTES):
        kept = []
        for text, removed in zip(batch.column("__text").cast(pa.binary()).to_pylist(), batch.column("removed").to_pylist(), strict=True):
            ends = [0, *(s["end"] for s in removed)]
            begins = [*(s["begin"] for s in removed), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, begins, strict=True)))
        names = [n for n in batch.schema.names if n != "__text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(kept, pa.binary())], [*names, "kept"])


def remove_repeated(documents: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Replace ``text`` by ``removed`` (see ``repeated_spans``) and ``kept``, the other bytes.

    All places of a repeated string go, the first included, and what is repeated is judged
    on the input alone. Strings never reach across documents. ``kept`` is binary, because
    a cut can fall inside a character. A NULL text is an empty one; repeated rows are each
    other's copies; other columns stay, except earlier ones of these two names.
    """
    found = repeated_spans(documents, id_column, text, length).select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("removed"))
    rows = documents.drop("removed", "kept").withColumn("__text", F.coalesce(F.col(text), F.lit(""))).drop(text)
    rows = rows.withColumn("__text_hash", F.xxhash64("__text"))
    match = rows[id_column].eqNullSafe(found["__id"]) & (rows["__text_hash"] == found["__hash"])
    joined = rows.join(found, match, "left").drop("__id", "__hash", "__text_hash")
    joined = joined.withColumn("removed", F.coalesce("removed", F.array().cast("array<struct<begin:int,end:int>>")))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields if f.name != "__text"]
    return joined.mapInArrow(_cut, ", ".join([*fields, "kept binary"]))
