"""Lines that occur in several documents stay in only one of them.

Each document is exploded into its lines, a line is known by the hash of
its normalised text, and the documents of each hash are counted. The places
of the lines to drop go back to their documents, which are put together
again from the lines that stay.

Only hashes, ids and places are grouped and joined by line. Texts move once,
when they meet the places of their own dropped lines, however many
documents share a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.skew import join_groups
from smogline.sources.paths import materialize

MIN_DOCUMENTS = 2
MIN_CHARS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Add n_lines, n_dropped and kept (the text that stays) to `docs`, which needs doc_id and text.

    A line whose key has at least `min_chars` characters and is found in at
    least `min_documents` documents stays only in the document with the
    smallest doc_id, there as often as it occurs. A null or empty text is one
    empty line. Rows with the same doc_id are one document; a null doc_id
    comes after all others. Columns named like a new one are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
             .withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars)
             .select("doc_id", "text_key", "place", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check")))
    lines = materialize(lines, "line-keys")

    # A count of distinct ids passes over null, which is a document too.
    n = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    repeated = (lines.groupBy("hash", "check").agg(n.alias("documents"), F.min("doc_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
                .where(F.col("documents") >= min_documents).select("hash", "check", "keeper", "n"))
    dropped = (join_groups(lines, materialize(repeated, "repeated-lines"), ["hash", "check"], "n")
               .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(F.collect_set("place").alias("_gone")))

    # A merge join also where the places would fit into a broadcast: the plan is the same at every size.
    whole = docs.withColumn("_lines", F.split(text, "\n")).withColumn("_text_key", F.xxhash64("text"))
    found = whole.join(dropped.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_key") == F.col("_key")), "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    return (found.withColumn("_stay", stay)
            .withColumn("n_lines", F.size("_lines").cast("bigint"))
            .withColumn("n_dropped", F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("bigint"))
            .withColumn("kept", F.when(F.col("_gone").isNull(), F.array_join("_lines", "\n"))
                        .otherwise(F.array_join(F.transform("_stay", lambda i: F.get("_lines", i)), "\n")))
            .drop("_lines", "_text_key", "_doc", "_key", "_gone", "_stay"))
