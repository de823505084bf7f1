"""Named corpus jobs over a folder of tables: ``documents``, ``pages``, ``benchmark``, ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bin_packing, decontamination, language, lexical_search, main_text, near_duplicates, packing
from starmart.llm import pseudo_likelihood, quality_rules, repeated_passages, url_filter, warc
from starmart.session import new_run_dir

URL_RULES = ["allow org/", "block example.org/es/", "block example.org/en/1", "allow com/fr/", "block com/de/"]
SEQUENCE_LENGTH = 1024
WHOLE_SEQUENCE_LENGTH = 2048
BEST_DOCUMENTS = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as a WARC archive, read it back and list its records by page."""
    path = new_run_dir(spark, "warc")
    warc.write_archive(_table(spark, folder, "pages"), path)
    records = warc.read_archive(spark, path).where("record_type in ('response', 'revisit')")
    page = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    marked = decontamination.mark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def failed_basics() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the learned quality rules keep it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(documents, _table(spark, folder, "labels"))
    return quality_rules.judge_quality(documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed_basics().alias("base_failed"),
        (~failed_basics() & F.col("rejected_by").isNull()).alias("kept"),
        "rejected_by",
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the address of every page."""
    pages = _table(spark, folder, "pages")
    counts = url_filter.page_word_counts(pages)
    return url_filter.judge(pages.select("page_id", "url"), URL_RULES, counts).drop("url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of them is held out from learning."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.learn_languages(documents.where(~held_out), _tokenizer("piece_bpe_32k.model"))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify(rows, model).drop("text")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the packed sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), SEQUENCE_LENGTH)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document's words are from their neighbours."""
    documents = _table(spark, folder, "documents")
    scorer = pseudo_likelihood.learn_scorer(documents, _tokenizer("byte_bpe_50k.json"))
    return pseudo_likelihood.score_documents(documents, scorer)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur anywhere else."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    cut = repeated_passages.remove_repeated(documents.withColumn("n_bytes", n_bytes))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item, best first."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), BEST_DOCUMENTS)


def best_fit_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in as few sequences as possible, cut only if longer than one."""
    pieces = bin_packing.pack_whole(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), WHOLE_SEQUENCE_LENGTH)
    return pieces.drop("ids")
