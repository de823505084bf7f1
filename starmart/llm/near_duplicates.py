"""Group near-duplicate documents by an exact Jaccard join on word shingles.

Two texts that share four fifths of their shingles must share one of the few that come
first when all shingles are ordered by rarity: the prefix. Shingles are counted over all
distinct texts, so those that occur in one text alone come first and are known to match
nothing; most texts have a prefix of such shingles only and need no comparison at all.

Documents with equal shingle sets are one node. Nodes with equal sizes and equal shared
parts of their prefixes are one group, so the join on prefix shingles compares groups.
Group pairs that pass the length and position bounds are expanded into their members,
whose whole sets are then compared.

A shingle that many groups share would make pairs quadratic in their number. Members of
such long lists first meet a few of the others, which links most near copies; afterwards
only pairs that are not connected yet are compared, so no link between groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.llm.batches import slices_by_bytes, stored
from starmart.llm.components import connected_components
from starmart.llm.shingles import shingle_sets

SHINGLE = 5
#: Least Jaccard similarity in hundredths.
PERCENT = 80
#: Members of a list that are compared directly; longer ones first meet a few members.
CROWD = 32
PIVOTS = 4
#: How often members of long lists meet a few others before all open pairs are compared.
PIVOT_ROUNDS = 2
BATCH_BYTES = 8 << 20
#: Text whose shingles are counted by one group of rows; their number follows the input.
BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 24
HALF = np.uint64(32)


def _keys(texts: pa.ChunkedArray, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle sets of ``texts``, their offsets, and each shingle's bucket and place in it.

    A key holds the bucket in its upper and 32 bits of the shingle in its lower half. As
    buckets grow in number with the input, about one shingle in a thousand shares its key
    at any size. That can only make a shingle seem less rare; texts are compared in full.
    """
    shingles, offsets = shingle_sets(pa.concat_arrays(texts.chunks), size)
    bucket = ((shingles >> HALF) * np.uint64(buckets)) >> HALF
    return shingles, offsets, (bucket << HALF) | (shingles & np.uint64(0xFFFFFFFF))


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop texts that the task has passed on already, so copies don't pile up in one place."""
    seen = set()
    for batch in batches:
        new = []
        for content in batch["content"].to_pylist():
            new.append(content not in seen)
            seen.add(content)
        yield batch.filter(pa.array(new, pa.bool_()))


def _count_in_batch(size: int, buckets: int):
    """How many texts of a batch have each key, one row for each bucket."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        keys, n = np.unique(_keys(table["text"], size, buckets)[2], return_counts=True)
        bucket = (keys >> HALF).astype(np.int64)
        places = keys.astype(np.uint32)  # the lower half
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        spans = list(zip(starts, [*starts[1:], len(keys)], strict=True)) if len(starts) else []
        return pa.table(
            {
                "batch": pa.array([key[0].as_py()] * len(spans), pa.int64()),
                "bucket": pa.array(bucket[starts]),
                "places": pa.array([places[a:b].tobytes() for a, b in spans], pa.binary()),
                "texts": pa.array([n[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
            }
        )

    return run


def _levels(table: pa.Table) -> pa.Table:
    """Answer each batch with the levels of its keys: bits in the number of texts of all batches."""
    pieces = [np.frombuffer(p, np.uint32) for p in table["places"].to_pylist()]
    texts = np.concatenate([np.frombuffer(p, np.uint32) for p in table["texts"].to_pylist()])
    _, which = np.unique(np.concatenate(pieces), return_inverse=True)
    levels = np.frexp(np.bincount(which, weights=texts))[1].astype(np.uint8)[which]
    ends = np.cumsum([len(p) for p in pieces])
    answers = [levels[b - len(p) : b].tobytes() for p, b in zip(pieces, ends, strict=True)]
    return table.select(["batch", "bucket"]).append_column("levels", pa.array(answers, pa.binary()))


def _nodes(size: int, percent: int, buckets: int):
    """Describe each text of a batch by its set and the shared part of its prefix."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        shingles, offsets, keys = _keys(table["text"], size, buckets)
        levels = b"".join(answers.sort_by("bucket")["levels"].to_pylist())
        level = np.frombuffer(levels, np.uint8)[np.unique(keys, return_inverse=True)[1]]
        nodes, groups, alone, shared = [], [], [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            n = int(b - a)
            length = n - (percent * n + 99) // 100 + 1 if n else 0
            # Rarest first; shingles ascend already, so ties keep one order everywhere.
            first = np.argsort(level[a:b], kind="stable")[:length]
            alone.append(int(np.count_nonzero(level[a:b][first] == 1)))
            shared.append(shingles[a:b][first[alone[-1] :]])
            nodes.append(hashlib.md5(shingles[a:b]).digest())
            groups.append(hashlib.md5(np.array([n, alone[-1], *shared[-1]], np.uint64)).digest())
        open_ = pa.array([len(s) > 0 for s in shared], pa.bool_())
        text = pa.concat_arrays(table["text"].chunks)
        return pa.table(
            {
                "content": table["content"],
                "n": pa.array(np.diff(offsets).astype(np.int64)),
                "node": pa.array(nodes, pa.binary()),
                "group": pa.array(groups, pa.binary()),
                "alone": pa.array(alone, pa.int64()),
                "shared": pa.array([s.view(np.int64) for s in shared], pa.list_(pa.int64())),
                # Only texts that may have partners are needed again.
                "text": pc.if_else(open_, text, pa.scalar(None, text.type)),
            }
        )

    return run


def _alike(size: int, percent: int):
    """Keep the pairs (a, b) of texts whose whole shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text_a", BATCH_BYTES):
            sides = []
            for name in ("text_a", "text_b"):
                # A text with many partners is cut into shingles once.
                texts = batch.column(name).dictionary_encode()
                shingles, offsets = shingle_sets(texts.dictionary, size)
                sides.append([shingles[offsets[i] : offsets[i + 1]] for i in texts.indices.to_pylist()])
            keep = []
            for x, y in zip(*sides, strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _fits(percent: int):
    """Whether groups g and h can still reach the similarity from a shared shingle on."""
    both = F.col("g.n") + F.col("h.n")
    reachable = 1 + F.least(F.col("g.n") - F.col("g.place") - 1, F.col("h.n") - F.col("h.place") - 1)
    lengths = (100 * F.least("g.n", "h.n") >= percent * F.greatest("g.n", "h.n"))
    return lengths & (reachable * (100 + percent) >= percent * both)


class Comparison:
    """The nodes that may have partners, a text of each and the links found so far."""

    def __init__(self, members: DataFrame, texts: DataFrame, size: int, percent: int):
        self.members, self.texts, self.size, self.percent = members, texts, size, percent
        self.links = None
        self.connected = members.select("node", F.col("node").alias("component"))

    def verify(self, pairs: DataFrame) -> None:
        """Compare the whole sets of node pairs (a, b) and connect those alike enough.

        Pairs connected already are left out. Texts are moved rather than their sets,
        because hashes do not compress.
        """
        connected = self.connected
        left = connected.select(F.col("node").alias("a"), F.col("component").alias("ca"))
        right = connected.select(F.col("node").alias("b"), F.col("component").alias("cb"))
        open_pairs = pairs.distinct().join(left, "a").join(right, "b").where("ca != cb").select("a", "b")
        whole = open_pairs.join(self.texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
            self.texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"
        )
        found = whole.select("a", "b", "text_a", "text_b").mapInArrow(_alike(self.size, self.percent), "a binary, b binary")
        found = stored(found, "similar")
        if found.isEmpty():
            return
        self.links = found if self.links is None else self.links.union(found)
        grown = connected_components(self.links)
        joined = self.members.select("node").join(grown, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        self.connected = stored(joined, "connected")

    def by_group(self) -> DataFrame:
        """Each group's component, NULL if its members are in several."""
        whole = self.members.join(self.connected, "node").groupBy("group").agg(F.min("component").alias("x"), F.max("component").alias("y"))
        return whole.select("group", F.when(F.col("x") == F.col("y"), F.col("x")).alias("component"))


def _crowded(lists: DataFrame, work: Comparison) -> tuple[DataFrame, DataFrame]:
    """Long lists of groups, and large groups, that are not connected throughout yet."""
    groups = work.by_group()
    split = F.count("component") < F.count("*")
    apart = F.min("component") != F.max("component")
    long_lists = lists.where(F.col("listed") > CROWD)
    unsettled = long_lists.join(groups, "group").groupBy("shingle").agg((split | apart).alias("open")).where("open")
    large = work.members.groupBy("group").count().where(F.col("count") > CROWD)
    return long_lists.join(unsettled.select("shingle"), "shingle"), large.join(groups.where("component is null"), "group").select("group")


def _pivot_pairs(lists: DataFrame, large: DataFrame, work: Comparison, seed: int) -> DataFrame:
    """Members of long lists and of large groups, each with a few others.

    In a long list these are the ones with the fewest shingles of their own: copies that
    were each changed elsewhere may be too far from each other, but not from the text they
    come from. Within a group, and among equals, a hash picks. A group that stands in
    several long lists meets others of its longest one only.
    """

    def draw(column: str) -> tuple:
        return F.pmod(F.xxhash64(F.lit(seed), column), F.lit(PIVOTS)).alias("part"), F.xxhash64(column, F.lit(seed))

    part, order = draw("group")
    pivots = lists.groupBy("shingle", part).agg(F.min_by("group", F.struct("alone", order)).alias("pivot"))
    longest = lists.groupBy("group").agg(F.max(F.struct("listed", "shingle"))["shingle"].alias("shingle"))
    pairs = longest.join(pivots, "shingle").where("group != pivot").select("group", "pivot").distinct()
    part, order = draw("node")
    one = work.members.groupBy(F.col("group").alias("pivot")).agg(F.min_by("node", order).alias("b"))
    across = pairs.join(one, "pivot").select("group", "b")
    few = work.members.join(large, "group").groupBy("group", part).agg(F.min_by("node", order).alias("b")).select("group", "b")
    return across.union(few).join(work.members.withColumnRenamed("node", "a"), "group").where("a != b").select("a", "b")


def _open_pairs(lists: DataFrame, work: Comparison, percent: int) -> DataFrame:
    """All pairs of nodes that share a list and are not connected yet.

    In each list, whatever is outside its most frequent component meets all the others.
    """
    groups = work.by_group()
    rows = lists.join(groups, "group")
    main = rows.groupBy("shingle").agg(F.mode("component", True).alias("main"))
    outside = rows.join(main, "shingle").where("component is null or component != main").drop("main")
    pairs = outside.alias("g").join(rows.alias("h"), "shingle").where("g.group != h.group").where(_fits(percent))
    pairs = pairs.where("g.component is null or h.component is null or g.component != h.component")
    pairs = pairs.select(F.least("g.group", "h.group").alias("g"), F.greatest("g.group", "h.group").alias("h")).distinct()
    left = work.members.select(F.col("group").alias("g"), F.col("node").alias("a"))
    right = work.members.select(F.col("group").alias("h"), F.col("node").alias("b"))
    across = pairs.join(left, "g").join(right, "h").select("a", "b")

    nodes = work.members.join(groups.where("component is null").select("group"), "group").join(work.connected, "node")
    main = nodes.groupBy("group").agg(F.mode("component", True).alias("main"))
    outside = nodes.join(main, "group").where("component != main").select("group", F.col("node").alias("a"))
    within = outside.join(nodes.select("group", F.col("node").alias("b")), "group").where("a != b").select("a", "b")
    return across.union(within).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _described(source: DataFrame, n_bytes: int, size: int, percent: int) -> DataFrame:
    """One row for each distinct text: its set's size and name, and its shared prefix.

    Texts are dealt into batches by hash. Each batch tells every bucket which shingles it
    has, and is told how common these are, so a frequent shingle costs one entry a batch.
    """
    batches = n_bytes // BATCH_BYTES + LEAST_BUCKETS
    buckets = n_bytes // BUCKET_BYTES + LEAST_BUCKETS
    # One shuffle by batch serves the search for copies and both steps below.
    texts = source.select("content", "text").mapInArrow(_first_copies, "content binary, text string")
    texts = texts.withColumn("batch", F.pmod(F.xxhash64("content"), F.lit(batches))).repartition("batch")
    texts = texts.groupBy("batch", "content").agg(F.any_value("text").alias("text"))
    counted = texts.groupBy("batch").applyInArrow(_count_in_batch(size, buckets), "batch long, bucket long, places binary, texts binary")
    levels = counted.groupBy("bucket").applyInArrow(_levels, "batch long, bucket long, levels binary")
    schema = "content binary, n long, node binary, group binary, alone long, shared array<long>, text string"
    return texts.groupBy("batch").cogroup(levels.groupBy("batch")).applyInArrow(_nodes(size, percent, buckets), schema)


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Documents link when their sets of ``size``-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths; ``component_id`` is the smallest id that links reach.
    Words are runs without ASCII white space, with A to Z as a to z. A text of fewer words
    is one shingle. A NULL text or one without words has no shingles and links to nothing:
    its component is its own id. Repeated rows are kept and share a component; a NULL id
    never names a component that has another. An empty table gives no rows.
    """
    source = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    source = source.withColumn("content", F.unhex(F.md5("text")))
    seen = Observation()
    rows = stored(source.observe(seen, F.sum(F.octet_length("text")).alias("bytes")).select("id", "content"), "documents")
    described = stored(_described(source, seen.get["bytes"] or 0, size, percent), "texts")

    candidates = described.where(F.size("shared") > 0)
    groups = candidates.groupBy("group").agg(F.any_value("n").alias("n"), F.any_value("alone").alias("alone"), F.any_value("shared").alias("shared"))
    listed = groups.select(F.posexplode("shared").alias("place", "shingle"), "group", "n", "alone")
    listed = stored(listed.select("shingle", "group", "n", "alone", (F.col("place") + F.col("alone")).alias("place")), "listed")
    several = listed.groupBy("shingle").agg(F.count("*").alias("listed")).where("listed > 1")
    lists = stored(listed.join(several, "shingle"), "lists")
    # A group of several nodes is a list of its own: they share their whole prefix.
    nodes = candidates.select("node", "group").distinct()
    large = nodes.groupBy("group").agg(F.count("*").alias("members")).where("members > 1").select("group")
    members = stored(nodes.join(lists.select("group").union(large).distinct(), "group").select("node", "group"), "members")
    texts = candidates.select("node", "text").join(members.select("node"), "node", "left_semi").groupBy("node").agg(F.any_value("text").alias("text"))

    work = Comparison(members, stored(texts, "members-texts"), size, percent)
    for seed in range(PIVOT_ROUNDS):
        long_lists, large_groups = _crowded(lists, work)
        work.verify(_pivot_pairs(long_lists, large_groups, work, seed))
    work.verify(_open_pairs(lists, work, percent))

    classes = described.select("content", "n", "node").join(work.connected, "node", "left")
    classes = classes.select("content", "n", F.coalesce("component", "node").alias("component"))
    first = rows.groupBy("content").agg(F.min("id").alias("first_id"))
    smallest = classes.where("n > 0").join(first, "content").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component", "left").select("content", "n", "component_id")
    return rows.join(named, "content").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
