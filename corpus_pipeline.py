"""From raw documents to a training mix.

Each stage takes (spark, docs, folder), where `folder` holds the other
tables, and returns the documents it keeps with the columns of `docs`.
Only the last one returns its mix instead. The stages are run one after the
other, each on the stored result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm import decontamination, mixing, nearduplicates, repeats, toxicity
from smogline.sources.paths import materialize


BATCH_BYTES = "4m"  # of text that a Python worker gets at once; texts may be long


def _apart(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns packed into one, so that none clashes with what an operator adds."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("-"), *others).alias("document"))


def _whole(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` again, in their order."""
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"document.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are not predicted to be toxic.

    Null and empty texts stay; repeated rows are judged alike.
    """
    network = toxicity.train_network(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _whole(toxicity.score_toxicity(_apart(spark, docs), network).where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near duplicates.

    Null and empty texts all stay; of repeated rows one stays.
    """
    return _whole(nearduplicates.keep_one_of_each(_apart(spark, docs)), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go.

    Null and empty texts stay. Repeated rows lose all that they share. A
    column `n_chars` gets the new length of a text that was cut.
    """
    cut = repeats.remove_repeats(_apart(spark, docs), as_text=True).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    n_chars = F.when(F.col("n_removed") == 0, F.col("document.n_chars")).otherwise(F.length("text")) if "n_chars" in docs.columns else None
    cut = cut.withColumn("text", text)
    return _whole(cut if n_chars is None else cut.withColumn("document", F.col("document").withField("n_chars", n_chars)), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents without a notable share of benchmark passages.

    Null and empty texts stay; repeated rows are judged alike.
    """
    found = decontamination.find_contamination(_apart(spark, docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _whole(found.where("not contaminated"), docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that go into the mix, with how many of their words it takes.

    Null and empty texts have no words and go. Repeated rows each go in. The
    new columns size, source_size, target and taken replace columns of that name.
    """
    return mixing.mixed_texts(docs, spark.read.parquet(f"{folder}/labels.parquet"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
