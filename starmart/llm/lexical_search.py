"""Ranked lexical search: the best documents of each query, without scoring all of them.

Documents are scored by the terms they share with a query, rare terms weighing more and
long documents less, in whole numbers so that results repeat everywhere. One pass counts
the corpus; a second keeps for every document the terms that queries ask for.

The kept terms are then searched in parts of bounded size. In each part every term has its
documents in order of falling score (impact). A query reads its terms' lists from the top,
all to the same depth, and knows for each document a lower bound (what it has read) and an
upper one (plus the last impact read of each list the document wasn't in yet). It reads on
until no document outside the best ``k`` could enter them and their scores are exact. The
best of all parts are ranked once more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import slices_by_bytes, stored

#: Text bytes split into terms at once in a task.
BATCH_BYTES = 8 << 20
#: Entries of the term lists searched at once in a task.
PART_ENTRIES = 2_000_000
#: Bytes of query text searched in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Entries first read of each list; every further step reads twice as deep.
FIRST_DEPTH = 64

# Letters and digits of ASCII, capitals made small, and every byte of other characters
# belong to terms; all else parts them.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _count_terms(vocabulary: dict[bytes, int]):
    """Per document: its number of terms, and the queried ones with how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text", BATCH_BYTES):
            n, terms, times = [], [], []
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                counts = Counter(found)
                shared = list(counts.keys() & vocabulary.keys())
                n.append(len(found))
                terms.append([vocabulary[t] for t in shared])
                times.append([counts[t] for t in shared])
            lists = [pa.array(column, pa.list_(pa.int32())) for column in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return run


class ImpactLists:
    """Each term's documents by falling impact, for a part of the corpus."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int):
        order = np.lexsort((documents, -impacts, terms))
        self.documents, self.impacts = documents[order], impacts[order]
        found, begin, count = (a.tolist() for a in np.unique(terms[order], return_index=True, return_counts=True))
        self.spans = {term: (a, a + n) for term, a, n in zip(found, begin, count, strict=True)}
        self.size = size

    def best(self, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents of ``query`` (term to repeats), ties by number, and their scores.

        Documents are numbered in the order that ties ask for.
        """
        lists = [(*self.spans[t], times) for t, times in query.items() if t in self.spans]
        lower, seen = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        depth = 0
        while True:
            deeper = 2 * depth or FIRST_DEPTH
            # The most that a document not yet met in a list can still get from it.
            left = [int(self.impacts[a + deeper - 1]) * times if a + deeper < b else 0 for a, b, times in lists]
            seen[:] = 0
            for (a, b, times), last in zip(lists, left, strict=True):
                new = slice(a + depth, min(a + deeper, b))
                # A document is at most once in a list.
                lower[self.documents[new]] += self.impacts[new] * times
                if last:
                    seen[self.documents[a : a + deeper]] += last
            depth = deeper
            upper = lower + (sum(left) - seen)
            hopeful = np.flatnonzero(upper)
            if len(hopeful) > k:
                # Ties count: a document that could equal the k-th best stays in play.
                threshold = np.partition(lower[hopeful], -k)[-k]
                hopeful = hopeful[upper[hopeful] >= threshold]
            if (upper[hopeful] == lower[hopeful]).all():
                order = np.lexsort((hopeful, -lower[hopeful]))[:k]
                return hopeful[order], lower[hopeful[order]]


@dataclass(frozen=True)
class CorpusTotals:
    """What scores depend on besides the document itself."""

    documents: int  # with at least one term
    terms: int  # repeats included
    weights: np.ndarray  # by term number

    def impacts(self, terms: np.ndarray, times: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Score of each entry: how rare its term is, times how much of the document it makes up."""
        length = 75 + 25 * n * self.documents // self.terms
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length))


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows in runs of at most ``size`` term entries, or of one row that has more."""
    held, entries = [], 0
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy())
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            stop = max(int(np.searchsorted(ends, before + size - entries, "right")), begin + (not held))
            if stop > begin:
                held.append(batch.slice(begin, stop - begin))
                entries += int(ends[stop - 1] - before)
            if stop < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, entries = [], 0
            begin = stop
    if held:
        yield pa.Table.from_batches(held)


def _best_of_parts(queries: list[dict[int, int]], totals: CorpusTotals, k: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, size):
            # Ties go to the smaller id, so documents are numbered in order of their ids.
            part = part.sort_by([("id", "ascending")]).combine_chunks()
            sizes = pc.list_value_length(part.column("terms")).to_numpy()
            documents = np.repeat(np.arange(len(part)), sizes)
            terms, times = (pc.list_flatten(part.column(c)).to_numpy().astype(np.int64) for c in ("terms", "times"))
            impacts = totals.impacts(terms, times, part.column("n").to_numpy()[documents])
            lists = ImpactLists(documents, terms, impacts, len(part))
            found = [lists.best(query, k) for query in queries]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.arange(len(queries)), [len(d) for d, _ in found])),
                    part.column("id").take(pa.array(np.concatenate([d for d, _ in found]))).combine_chunks(),
                    pa.array(np.concatenate([s for _, s in found])),
                ],
                ["query", "id", "score"],
            )

    return run


def _search_block(texts: DataFrame, queries: dict[object, Counter], id_type: str, query_type: str, k: int) -> DataFrame:
    spark = texts.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    kept = stored(texts.mapInArrow(_count_terms(vocabulary), f"id {id_type}, n long, terms array<int>, times array<int>"), "terms")
    totals = kept.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    # One row per queried term.
    for term, n in kept.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    numbered = [{vocabulary[t]: times for t, times in terms.items()} for terms in queries.values()]
    found = kept.where("n > 0").mapInArrow(
        _best_of_parts(numbered, CorpusTotals(totals[0], totals[1], weights), k, PART_ENTRIES), f"query long, id {id_type}, score long"
    )
    names = spark.createDataFrame(list(enumerate(queries)), f"query long, name {query_type}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(F.broadcast(names), "query").select("name", "rank", "id", "score")


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "doc_id",
    query_id_column: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores for each query: query id, ``rank``, document id, ``score``.

    Equal scores rank by document id, NULL last. Fewer rows come back where fewer documents
    share a term with the query. Rows of ``queries`` with one id form one query of all
    their terms, repeats included. Repeated document rows are ranked once each. NULL and
    empty texts have no terms, so they are never found and find nothing; empty tables give
    no rows, and other columns are ignored.

    Queries are searched in blocks of about ``QUERY_BYTES``, each in one pass over the documents.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id_column).alias("id"), F.col(text).alias("text"))
    id_type, query_type = (df.schema["id"].dataType.simpleString() for df in (texts, asked))
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    results = documents.sparkSession.createDataFrame([], f"name {query_type}, rank int, id {id_type}, score long")
    for block in range(blocks):
        terms: dict[object, Counter] = {}
        for row in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            terms.setdefault(row["id"], Counter()).update(terms_of(row["text"]))
        if any(terms.values()):
            results = results.unionByName(_search_block(texts, terms, id_type, query_type, k))
    return results.select(F.col("name").alias(query_id_column), "rank", F.col("id").alias(id_column), "score")
