"""Exact order statistics per group that stay balanced under skew.

Sorting each group in one task fails when one group holds a large share of
all rows. Instead:

1. per group, approximate cut points (a bounded sketch, merged map-side)
   split the values into `buckets` ranges of similar size;
2. values are counted per (group, bucket, value), so repeated readings
   collapse before any shuffle of detail;
3. cumulative bucket sizes locate the bucket holding each wanted rank;
4. values are ranked inside each bucket, one task per (group, bucket).

The cut points only steer the work; the ranks and values are exact. The
per-group tables joined back are small; adaptive execution broadcasts them
once their real size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.operators.joins import join_null_safe

DEFAULT_BUCKETS = 64
# Cut points only balance the buckets, so a coarse sketch (rank error ~1/256) is enough.
_SKETCH_ACCURACY = 256


def cut_points(values: DataFrame, keys: list[str], value: str, buckets: int = DEFAULT_BUCKETS) -> F.Column:
    """Aggregate expression: approximate bucket boundaries of `value`."""
    fractions = [i / buckets for i in range(1, buckets)]
    return F.percentile_approx(value, fractions, _SKETCH_ACCURACY)


def bucket_of(value: F.Column, cuts: F.Column, buckets: int) -> F.Column:
    """Number of cut points <= value (0 .. buckets-1), by an unrolled binary search.

    Plain comparisons of array elements keep the lookup inside generated
    code: log2(buckets) comparisons per row.
    """
    def search(lo: int, hi: int) -> F.Column:
        # cut points lo..hi-1 are undecided; the answer lies in [lo, hi]
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value >= cuts[mid], search(mid + 1, hi)).otherwise(search(lo, mid))
    return F.when(F.size(cuts) == buckets - 1, search(0, buckets - 1)).otherwise(
        F.size(F.filter(cuts, lambda c: c <= value)))


def count_values(values: DataFrame, keys: list[str], value: str, cuts: DataFrame | None = None,
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """keys + `_bucket` + `_v` (each distinct value) + `_c` (its number of rows).

    Repeated values collapse map-side before the shuffle. The table carries
    everything rank and fence computations need, so a plan that uses it
    twice reads the detail rows once (Spark reuses the shuffle).
    """
    if cuts is None:
        cuts = values.groupBy(*keys).agg(cut_points(values, keys, value, buckets).alias("_cuts"))
    v = join_null_safe(values.select(*keys, F.col(value).alias("_v")), cuts.select(*keys, "_cuts"), keys)
    v = v.withColumn("_bucket", bucket_of(F.col("_v"), F.col("_cuts"), buckets)).drop("_cuts")
    return v.groupBy(*keys, "_bucket", "_v").agg(F.count(F.lit(1)).alias("_c"))


def values_at_ranks(values: DataFrame, keys: list[str], value: str, wanted: DataFrame,
                    cuts: DataFrame | None = None, buckets: int = DEFAULT_BUCKETS,
                    counted: DataFrame | None = None) -> DataFrame:
    """Value at each wanted 0-based rank of its group, in ascending value order.

    `wanted` has keys + `tag` + `rank`; the result has keys + `tag` + `value`
    (renamed to `value` whatever the input column is). `cuts` may supply
    precomputed keys + `_cuts` (from `cut_points`) to save a pass, and
    `counted` a table from `count_values` to share with other branches.
    """
    if counted is None:
        counted = count_values(values, keys, value, cuts, buckets)

    # Bucket sizes are tiny (at most `buckets` rows per group): locate each wanted rank there.
    sizes = counted.groupBy(*keys, "_bucket").agg(F.sum("_c").alias("_bn"))
    upto = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.withColumn("_bend", F.sum("_bn").over(upto)).withColumn("_bstart", F.col("_bend") - F.col("_bn"))
    located = join_null_safe(wanted.select(*keys, "tag", "rank"), sizes, keys)
    located = located.filter((F.col("rank") >= F.col("_bstart")) & (F.col("rank") < F.col("_bend"))) \
        .select(*keys, "tag", "_bucket", (F.col("rank") - F.col("_bstart")).alias("_local"))

    # Ranks inside each bucket: one task per (group, bucket), never a whole group.
    within = Window.partitionBy(*keys, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_hi", F.sum("_c").over(within)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    # Merged, since the values may be many however small their stored table seems.
    picked = join_null_safe(ranked.hint("merge"), located, keys + ["_bucket"])
    picked = picked.filter((F.col("_local") >= F.col("_lo")) & (F.col("_local") < F.col("_hi")))
    return picked.select(*keys, "tag", F.col("_v").alias("value"))


def pivot_tags(picked: DataFrame, keys: list[str], tags: list[str]) -> DataFrame:
    """One row per group with one column per tag (values from `values_at_ranks`)."""
    return picked.groupBy(*keys).agg(*[F.max(F.when(F.col("tag") == t, F.col("value"))).alias(t) for t in tags])
