"""Each operator applied to the tables of a folder (`<name>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm import (
    decontamination,
    extraction,
    language,
    mixing,
    nearduplicates,
    neighbours,
    repeatedlines,
    repeats,
    suffixtree,
    toxicity,
    vectorcodes,
    warc,
    whitening,
)
from smogline.sources.paths import new_scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight, better documents first."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_labelled(docs, _table(spark, folder, "labels")).select("doc_id", "size", "source_size", "target", "taken", "source")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads once, and list the records read back."""
    archive = new_scratch_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archive)
    return warc.read_archives(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and which items they come from."""
    found = decontamination.find_contamination(_table(spark, folder, "documents").select("doc_id", "text"),
                                               _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, with text likelihoods learned from the documents."""
    pages = extraction.extract_text(_table(spark, folder, "pages"))
    return language.identify_languages(pages, *language.learn_languages(_table(spark, folder, "documents")))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document."""
    return suffixtree.score_texts(_table(spark, folder, "documents").select("doc_id", "text"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    network = toxicity.train_network(docs, _table(spark, folder, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return toxicity.score_toxicity(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    return repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return nearduplicates.near_duplicate_classes(docs)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings, with the error of each vector and of its label."""
    codes, books = vectorcodes.compress_vectors(_table(spark, folder, "embeddings"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(vectorcodes.fingerprint(books)).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding."""
    return whitening.whitened_components(_table(spark, folder, "embeddings"))


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that an earlier one has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeatedlines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
