"""Language of web pages from several kinds of evidence.

The text, the language the markup declares and the suffix of the address
are combined by Bayes' rule with a prior for the host. The text likelihoods
come from labelled texts. How far declarations, suffixes and hosts can be
trusted is read from the pages themselves: their text-only probabilities
are summed by declaration, suffix, host and domain. A host with few pages
leans on its domain, a domain on its suffix, and a suffix on all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm import textbytes
from smogline.sources.paths import materialize

GRAM_BYTES = 3
BUCKETS = 1 << 15
TRAINING_TEXTS = 20_000
EVIDENCE = 0.2  # neighbouring grams overlap, so each counts for a fifth of an independent one
SMOOTHING = 10.0


def _grams(chunk: textbytes.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every gram of a chunk; everything but letters counts as a space."""
    letters = textbytes.ALPHANUMERIC.copy()
    letters[48:58] = False
    data = np.where(letters[chunk.data], textbytes.LOWER[chunk.data], 32).astype(np.uint64)
    n = max(0, len(data) - GRAM_BYTES + 1)
    packed = np.zeros(n, np.uint64)
    for i in range(GRAM_BYTES):
        packed = packed << np.uint64(8) | data[i:n + i]
    row = np.repeat(np.arange(len(chunk)), np.diff(chunk.offsets))
    use = (row[:n] == row[GRAM_BYTES - 1:]) & (packed != np.uint64(0x202020))
    return row[:n][use], (textbytes.mix(packed[use]) % np.uint64(BUCKETS)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch], languages: list[str]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), BUCKETS), np.int64)
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False)
        for chunk in textbytes.chunks(batch.column(0)):
            row, bucket = _grams(chunk)
            counts += np.bincount(label[chunk.first_row + row] * BUCKETS + bucket, minlength=counts.size).reshape(counts.shape)
    language, bucket = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(language.astype(np.int32)), pa.array(bucket.astype(np.int32)),
                                      pa.array(counts[language, bucket])], ["language", "bucket", "n"])


def learn_languages(texts: DataFrame, training_texts: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages of the labelled `texts` (text, lang) and the log probability of each gram in them.

    Uses about `training_texts` texts, chosen by a hash. Rows without text
    or language are passed over.
    """
    texts = texts.select("text", "lang").dropna()
    languages = sorted(r[0] for r in texts.select("lang").distinct().collect())
    share = training_texts / max(1, texts.count())
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1 if languages else F.lit(0)
    counts = np.zeros((len(languages), BUCKETS))
    found = (texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select("text", number)
             .mapInArrow(lambda x: _count_grams(x, languages), "language int, bucket int, n bigint")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts[found["language"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    return languages, np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))


def identify_languages(pages: DataFrame, languages: list[str], grams: np.ndarray) -> DataFrame:
    """Language of each page: page_id, url, lang, probability, text_lang, declared_lang.

    `pages` has page_id, url, html and text (what a reader sees). Null or
    empty texts leave the decision to the other evidence, a page without
    any gets the most common language. text_lang is what the text alone
    says. Repeated rows are judged alike. Without languages nothing is
    known and lang is null.
    """
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select("page_id", "url", none.alias("lang"), F.lit(0.0).alias("probability"),
                            none.alias("text_lang"), none.alias("declared_lang"))
    table = np.ascontiguousarray((grams - grams.mean(axis=0)).T.astype(np.float32))

    @F.arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        """Probability of each language by the text alone."""
        parts = [np.zeros((0, len(languages)))]
        for chunk in textbytes.chunks(texts):
            row, bucket = _grams(chunk)
            score = np.stack([np.bincount(row, table[bucket, i], len(chunk)) for i in range(len(languages))], axis=1)
            score = np.exp(EVIDENCE * (score - score.max(axis=1, keepdims=True)))
            parts.append(score / score.sum(axis=1, keepdims=True))
        flat = np.concatenate(parts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * len(languages), pa.int32()), pa.array(flat.ravel()))

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    none = F.lit("")
    known = materialize(pages.select(
        "page_id", "url", F.coalesce(declared, none).alias("declared"), F.coalesce(host, none).alias("host"),
        likelihoods("text").alias("p")), "page-languages")
    known = (known.withColumn("domain", F.substring_index("host", ".", -2))
             .withColumn("suffix", F.substring_index("host", ".", -1)))

    def sums(key: str) -> DataFrame:
        return known.groupBy(key).agg(F.array(*[F.sum(F.col("p")[i]) for i in range(len(languages))]).alias(f"by_{key}"))

    total = [x or 0.0 for x in known.agg(*[F.sum(F.col("p")[i]) for i in range(len(languages))]).first()]
    joined = known
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(sums(key), key)
    share = [(x + 1) / (sum(total) + len(languages)) for x in total]

    def others(key: str, i: int) -> Column:
        """What the other pages of the group say for a language."""
        return F.greatest(F.col(f"by_{key}")[i] - F.col("p")[i], F.lit(0.0))

    def size(key: str) -> Column:
        return sum((others(key, i) for i in range(len(languages))), F.lit(0.0))

    weight = []
    for i in range(len(languages)):
        prior = F.lit(share[i])
        for key in ("suffix", "domain", "host"):
            known_by = (others(key, i) + SMOOTHING * prior) / (size(key) + SMOOTHING)
            prior = F.when(F.col(key) == "", prior).otherwise(known_by)
        # Chance of the declaration in pages of this language, up to a factor common to all languages.
        says = (others("declared", i) + SMOOTHING * share[i]) / (size("declared") + SMOOTHING) / share[i]
        weight.append(F.greatest(F.col("p")[i], F.lit(1e-12)) * prior * F.when(F.col("declared") == "", 1.0).otherwise(says))
    names = F.array(*map(F.lit, languages))
    best = lambda column: F.element_at(names, F.array_position(column, F.array_max(column)).cast("int"))
    return (joined.withColumn("w", F.array(*weight))
            .select("page_id", "url", best(F.col("w")).alias("lang"),
                    (F.array_max("w") / F.aggregate("w", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
                    best(F.col("p")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared_lang")))
