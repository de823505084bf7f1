"""Find benchmark passages in documents by a prefix-filtered join on rare words.

Every benchmark item is cut into windows of consecutive words. A document can only hold
a window if it holds the window's rarest word, so that word alone (the necessary prefix
for whole containment) is joined with the documents' words. Length and position bounds
drop candidates that cannot fit, and the words around each of the others are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 10
#: Rows of a benchmark table that are broadcast at once; larger sets are taken in blocks.
BLOCK_ROWS = 200_000
#: Whatever is not a digit, an ASCII letter or beyond ASCII separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def item_windows(benchmark: DataFrame, window: int = WINDOW, id_column: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of each item: ``item_id`` and ``words``, in lower case.

    An item of fewer words than ``window`` is one window; one without words has none.
    """
    items = benchmark.select(F.col(id_column).alias("item_id"), words_of(F.translate(text, UPPER, LOWER)).alias("all"))
    last = F.greatest(F.size("all") - window + 1, F.lit(1))
    starts = items.where(F.size("all") > 0).withColumn("start", F.explode(F.sequence(F.lit(1), last)))
    return starts.select("item_id", F.slice("all", F.col("start"), F.lit(window)).alias("words")).distinct()


def _word_counts(documents: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    """How often each word of the windows stands in all documents."""
    wanted = windows.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).distinct()
    found = documents.select(F.explode(words_of(F.col(text))).alias("word")).select(F.lower("word").alias("word"))
    small = wanted.count() <= BLOCK_ROWS
    return found.join(F.broadcast(wanted) if small else wanted, "word", "left_semi").groupBy("word").count()


def _prefixes(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each window with its rarest word and that word's place; ties go to the first."""
    windows = windows.withColumn("window_id", F.xxhash64("item_id", "words"))
    placed = windows.select("*", F.posexplode("words").alias("place", "word")).withColumn("word", F.lower("word"))
    by_rarity = Window.partitionBy("item_id", "words").orderBy(F.coalesce("count", F.lit(0)), "place")
    ranked = placed.join(counts, "word", "left").withColumn("rank", F.row_number().over(by_rarity))
    return ranked.where("rank = 1 and count > 0").select("window_id", "item_id", "word", "place", "words")


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Documents that hold a window of a benchmark item, with what was found.

    Columns: ``id`` and ``text_hash`` (together they name a document row), ``n_hit``
    (words inside any found window) and ``items`` (sorted ids). ASCII letters match in
    either case. NULL and empty texts hold nothing, an item without words is never found,
    repeated rows give one result, and an empty table on either side gives none.
    """
    windows = item_windows(benchmark, window, item_id, item_text)
    prefixes = _prefixes(windows, _word_counts(documents, windows, text)).persist()
    blocks = max(1, math.ceil(prefixes.count() / BLOCK_ROWS))
    texts = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), words_of(F.col(text)).alias("all")
    )
    # The join stays in the loop that lists the words, so a text's words are not copied;
    # only the few around a match are.
    places = texts.select("*", F.posexplode("all").alias("at", "word")).withColumn("word", F.lower("word"))
    found = None
    for block in range(blocks):
        part = prefixes if blocks == 1 else prefixes.where(F.pmod("window_id", F.lit(blocks)) == block)
        first, n = F.col("at") - F.col("place"), F.size("words")
        fits = (first >= 0) & (first + n <= F.size("all"))
        same = F.translate(F.array_join(F.slice("all", F.greatest(first, F.lit(0)) + 1, n), " "), UPPER, LOWER) == F.array_join("words", " ")
        hits = places.join(F.broadcast(part), "word").where(fits).where(same).select(
            "id", "text_hash", "item_id", first.alias("first"), (first + n).alias("end")
        )
        found = hits if found is None else found.unionByName(hits)
    spans = F.array_sort(F.collect_set(F.struct("first", "end")))
    # Spans in order: each adds the words beyond the farthest end so far.
    covered = F.expr(
        "aggregate(spans, named_struct('n', 0L, 'end', 0), (a, s) -> named_struct("
        "'n', a.n + greatest(0, s.end - greatest(a.end, s.first)), 'end', greatest(a.end, s.end)), a -> a.n)"
    )
    by_document = found.groupBy("id", "text_hash").agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    return by_document.select("id", "text_hash", covered.alias("n_hit"), "items")


def mark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` to all documents; see ``find_passages``.

    Existing columns of these names are replaced; other columns, ``text`` among them, stay.
    """
    found = find_passages(documents, benchmark, window, id_column, text)
    found = found.select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"), "n_hit", F.col("items"))
    rows = documents.drop("n_words", "n_hit", "items").withColumns(
        {"n_words": F.size(words_of(F.col(text))).cast("long"), "__text_hash": F.xxhash64(text)}
    )
    match = rows[id_column].eqNullSafe(found["__id"]) & (rows["__text_hash"] == found["__hash"])
    joined = rows.join(found, match, "left").drop("__id", "__hash", "__text_hash")
    none = F.array().cast(joined.schema["items"].dataType)
    return joined.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", none)})
