"""Mixing text sources to target weights without replacement.

Every document gets an exponential key divided by its quality weight
(Efraimidis-Spirakis): taking documents in key order draws them without
replacement, likelier documents first. A source is taken whole as often as
its target allows; the rest of the target goes to the first documents in
key order.

Scale: per source only one number range of keys (a slice) is ever sorted,
the one in which the target runs out, so a source that holds a third of
all documents needs neither a global sort nor a large window. What each
document contributes then follows from one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.operators.joins import join_null_safe
from smogline.sources.paths import materialize

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_EPOCHS = 2.0
SLICES = 4096
GOOD, UNLABELLED, POOR = 4.0, 2.0, 1.0  # quality weights


def text_size(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Share `share` of all words among the sources by weight.

    `sizes` has one row per source (source, source_size). Sources in code
    point order, null last, take the weights in turn. No target exceeds
    `most_epochs` times its source; what is cut off is shared again by
    weight, which fills the sources with the smallest size per weight
    first. Returns source, source_size, target.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (sizes
            .withColumn("weight", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1))
            .withColumn("limit", F.col("source_size") * float(most_epochs))
            .withColumn("total", F.sum("source_size").over(everything) * float(min(share, most_epochs)))
            .withColumn("level", level)
            .withColumn("level", F.max(open_level).over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most_epochs: float = MOST_EPOCHS, quality: Column | None = None, seed: int = 7,
                slices: int = SLICES, size: Column | None = None) -> DataFrame:
    """Add size, source_size, target and taken (words the mix takes, repeats counted) to `docs`.

    `docs` needs doc_id, source and text, or `size` in place of the text.
    `quality` is a positive weight per document (null or not positive: 1). The last document of a source may be
    taken in part, so that the source meets its target to the word. A null
    or empty text has size 0 and nothing is taken; a null source is a source
    of its own; repeated rows share what their document takes. The draw
    depends on doc_id and `seed` only, so runs agree. Columns of `docs` named
    like a new one are replaced.
    """
    weight = F.lit(1.0) if quality is None else F.coalesce(F.when(quality > 0, quality.cast("double")), F.lit(1.0))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) * F.lit(2.0 ** -53)
    docs = docs.drop("source_size", "target", "_source", "_epochs", "_edge", "_edge_doc", "_part")
    drawn = (docs.withColumn("size", text_size(F.col("text")) if size is None else size)
             .withColumn("_key", -F.log(uniform) / weight)
             .withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * slices).cast("int")))
    narrow = materialize(drawn.select("doc_id", "source", "size", "_key", "_slice"), "mix-sizes")

    sums = narrow.groupBy("source", "_slice").agg(F.sum("size").alias("n"))
    sources = source_targets(sums.groupBy("source").agg(F.sum("n").alias("source_size")),
                             weights, share, most_epochs)
    sources = materialize(
        sources.withColumn("_epochs", F.when(F.col("source_size") > 0,
                                             F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_rest", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("bigint")),
        "mix-targets")

    running = Window.partitionBy("source").orderBy("_slice")
    last_slice = (sums.withColumn("_upto", F.sum("n").over(running))
                  .join(_renamed(sources), F.col("source").eqNullSafe(F.col("_source")))
                  .where((F.col("_upto") >= F.col("_rest")) & (F.col("_upto") - F.col("n") < F.col("_rest")))
                  .select("_source", F.col("_slice").alias("_last"),
                          (F.col("_rest") - F.col("_upto") + F.col("n")).alias("_left")))
    within = Window.partitionBy("source").orderBy("_key", F.col("doc_id").asc_nulls_last())
    edge = (narrow.join(last_slice, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_last")))
            .groupBy("source", "_key", "doc_id", "_left").agg(F.sum("size").alias("n"))
            .withColumn("_upto", F.sum("n").over(within))
            .where((F.col("_upto") >= F.col("_left")) & (F.col("_upto") - F.col("n") < F.col("_left")))
            .select(F.col("source").alias("_s"), F.col("_key").alias("_edge"), F.col("doc_id").alias("_edge_doc"),
                    ((F.col("_left") - F.col("_upto") + F.col("n")) / F.col("n")).alias("_part")))
    plan = materialize(sources.join(edge, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s"), "mix-plan")

    # Key order, with doc_id for documents that drew the same key.
    later = (F.col("_key") > F.col("_edge")) | ((F.col("_key") == F.col("_edge")) & (
        F.coalesce(F.col("doc_id") > F.col("_edge_doc"), F.col("doc_id").isNull() & F.col("_edge_doc").isNotNull())))
    at_edge = (F.col("_key") == F.col("_edge")) & F.col("doc_id").eqNullSafe(F.col("_edge_doc"))
    extra = (F.when(F.col("_edge").isNull() | later, F.lit(0))
             .when(at_edge, F.round(F.col("size") * F.col("_part"))).otherwise(F.col("size")))
    return (drawn.join(_renamed(plan).drop("_rest"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", (F.col("_epochs") * F.col("size") + extra).cast("bigint"))
            .drop("_source", "_key", "_slice", "_epochs", "_edge", "_edge_doc", "_part"))


def mix_labelled(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """What a mix takes of each row of `docs`, with the quality weights of `labels` (doc_id, quality 0 or 1).

    Returns doc_id, source and the columns that `mix_sources` adds. Texts are
    measured where they lie and are not moved. In a source that is taken in
    part, good documents are likelier than unlabelled ones, and these
    likelier than poor ones. A document with labels of both kinds is poor.
    """
    quality = (labels.where("quality is not null").groupBy(F.col("doc_id").alias("_labelled"))
               .agg(F.min("quality").alias("_quality")))
    sizes = materialize(docs.select("doc_id", "source", text_size(F.col("text")).alias("size")), "text-sizes")
    weight = F.when(F.col("_quality") > 0, GOOD).when(F.col("_quality").isNull(), UNLABELLED).otherwise(POOR)
    known = sizes.join(quality, F.col("doc_id") == F.col("_labelled"), "left").drop("_labelled")
    return mix_sources(known, quality=weight, size=F.col("size"), **options).drop("_quality")


def mixed_texts(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that a mix takes words of, with the columns of `mix_labelled`.

    Columns of `docs` named like a new one are replaced.
    """
    parts = mix_labelled(docs, labels, **options).where("taken > 0").dropDuplicates(["doc_id", "source", "size"])
    # The size tells apart different texts with the same doc_id.
    return join_null_safe(docs.withColumn("size", text_size(F.col("text"))).drop("source_size", "target", "taken"),
                          parts, ["doc_id", "source", "size"])


def _renamed(sources: DataFrame) -> DataFrame:
    return sources.withColumnRenamed("source", "_source")
