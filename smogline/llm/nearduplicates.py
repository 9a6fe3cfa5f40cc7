"""Near-duplicate classes by BagMinHash.

A text is the bag of its five-word shingles. Two texts are near duplicates
if their bags overlap by at least 0.8 (weighted Jaccard: the sum of the
smaller over the sum of the larger counts), and a class is everything
connected by such pairs.

Each shingle throws random points in time, at a rate equal to its count;
counts above one come in ranges that double (1, 2, 3-4, 5-8, ...), so the
work grows with their logarithm. Every point falls into one of the
signature's slots, which keeps its earliest. Two texts agree in a slot with
a probability equal to their overlap. A text stops throwing once no later
point can matter, so a signature costs little more than one point a
shingle.

Texts with equal words are one text from the start. Texts that agree in a
band of slots meet in a bucket. Buckets are not simply paired up: at first
each text is compared with the bucket's centre and with the text most like
it in further bands, which connects most classes. After that only texts of a
bucket that are still in different classes are compared. In a large bucket
one text stands for its class at first; then all its pairs of different
classes are gone through in blocks. A pair is left out only if the sizes of the bags and the numbers of shingles
in `CELLS` cells show that it can't overlap enough. These numbers are a
tenth of a text, so texts move only for the pairs that pass. Only counted
overlaps make a link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.llm import textbytes
from smogline.llm.components import connected_components
from smogline.sources.paths import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 16, 4
APART = 300  # up to so many pairs of different classes in a bucket are listed at once, more go in blocks
CELLS = 256
BLOCK = 512
COARSE = 1 << 20
_BITS = np.uint64(48)


def bags(words: textbytes.Words, shingle: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle (48 bits) and count of every distinct shingle, in this order.

    A text with fewer words than a shingle has one shingle of all of them.
    """
    n_words = np.diff(words.first)
    rows = words.rows
    inside = textbytes.whole_runs(words.first, shingle)
    hashes, of = [textbytes.run_hashes(words.hashes, shingle)[inside]], [rows[:len(inside)][inside]]
    for length in range(1, shingle):
        short = np.flatnonzero(n_words == length)
        if len(short):
            total = np.zeros(len(short), np.uint64)
            for i in range(length):
                total = textbytes.mix(total + words.hashes[words.first[short] + i])
            hashes.append(total)
            of.append(short)
    keys = np.sort(np.concatenate(of).astype(np.uint64) << _BITS | np.concatenate(hashes) >> np.uint64(64 - 48))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    count = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> _BITS).astype(np.int64), keys & np.uint64((1 << 48) - 1), count


def signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """One signature of `slots` 32-bit numbers per text (0 for texts without shingles)."""
    cells = [(row, shingle, count, 0)]
    level = 1
    while len(row := row[more := count > 1 << level - 1]):
        shingle, count = shingle[more], count[more]
        cells.append((row, shingle, count, level))
        level += 1
    row, shingle, count = (np.concatenate([c[i] for c in cells]) for i in range(3))
    level = np.concatenate([np.full(len(c[0]), c[3]) for c in cells])
    start = np.where(level, 1 << np.maximum(level - 1, 0), 0).astype(np.float64)  # the counts a cell stands for
    rate = np.maximum(start, 1.0)
    state = textbytes.mix(shingle + (level.astype(np.uint64) << _BITS))
    time = np.zeros(len(row))
    best = np.full(texts * slots, np.inf)
    while len(row):
        state = textbytes.mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + 0.5) * 2.0 ** -53) / rate
        other = textbytes.mix(~state)
        # Where in its range of counts a point lies: it is the text's own only below the text's count.
        own = start + (other >> np.uint64(11)) * 2.0 ** -53 * rate < count
        np.minimum.at(best, row[own] * slots + (other[own] % np.uint64(slots)).astype(np.int64), time[own])
        on = time < best.reshape(texts, slots).max(axis=1)[row]
        row, count, start, rate, state, time = (x[on] for x in (row, count, start, rate, state, time))
    best[np.isinf(best)] = 0
    return (textbytes.mix(best.view(np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32).reshape(texts, slots)


@F.arrow_udf(T.StructType().add("content", "long").add("signature", T.ArrayType(T.IntegerType()))
             .add("total", "long").add("cells", "binary"))
def _signed(texts: pa.Array) -> pa.Array:
    """Of each text: hash of all words (null without words), signature, and number of shingles in all and by cell.

    A cell's number is a byte; larger ones are cut to 255.
    """
    slots, content, found, totals, cells = BANDS * BAND_SLOTS, [], [], [np.zeros(0, np.int64)], []
    for chunk in textbytes.chunks(texts, textbytes.SMALL_CHUNK_BYTES):
        words = textbytes.words(chunk, textbytes.ALPHANUMERIC)
        n = np.diff(words.first)
        place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], n)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
            textbytes.mix(words.hashes + textbytes.mix(place.astype(np.uint64))))])
        content.append(pa.array(textbytes.mix(total[words.first[1:]] - total[words.first[:-1]]).view(np.int64), mask=n == 0))
        row, shingle, count = bags(words)
        found.append(signatures(row, shingle, count, len(chunk), slots))
        own = np.bincount(row * CELLS + (shingle % np.uint64(CELLS)).astype(np.int64), count, len(chunk) * CELLS).reshape(-1, CELLS)
        totals.append(own.sum(axis=1).astype(np.int64))
        cells += [x.tobytes() for x in np.minimum(own, 255).astype(np.uint8)]
    flat = np.concatenate(found).ravel() if found else np.zeros(0, np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, slots), pa.int32()), pa.array(flat))
    return pa.StructArray.from_arrays(
        [pa.concat_arrays(content) if content else pa.array([], pa.int64()), lists,
         pa.array(np.concatenate(totals)), pa.array(cells, pa.binary())], ["content", "signature", "total", "cells"])


@F.arrow_udf(T.DoubleType())
def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard overlap of the shingle bags of two text columns."""
    def split(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for chunk in textbytes.chunks(texts):
            row, shingle, count = bags(textbytes.words(chunk, textbytes.ALPHANUMERIC))
            edges = np.searchsorted(row, np.arange(len(chunk) + 1))
            out += [(shingle[a:b], count[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return out

    scores = []
    for (a, n), (b, m) in zip(split(left), split(right), strict=True):
        at = np.searchsorted(b, a)
        both = at < len(b)
        both[both] = b[at[both]] == a[both]
        common = int(np.minimum(n[both], m[at[both]]).sum())
        scores.append(common / max(1, int(n.sum() + m.sum()) - common))
    return pa.array(scores, pa.float64())


def _counts(cells: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(cells), np.uint8).reshape(len(cells), CELLS).astype(np.int16)


def _may_overlap(similarity: float):
    """Whether two texts may overlap by `similarity`, from their numbers of shingles alone."""
    most = (1 - similarity) / (1 + similarity)

    @F.arrow_udf(T.BooleanType())
    def may(total: pa.Array, other_total: pa.Array, cells: pa.Array, other_cells: pa.Array) -> pa.Array:
        a, b = total.to_numpy(), other_total.to_numpy()
        apart = np.abs(_counts(cells.to_pylist()) - _counts(other_cells.to_pylist())).sum(axis=1)
        return pa.array(np.maximum(np.abs(a - b), apart) <= (a + b) * most + 1e-6)

    return may


def _possible(left: pd.DataFrame, right: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Pairs of different classes that may overlap by `similarity`.

    Two bags differ by at least as much as their cells do, so no pair that
    overlaps enough is left out.
    """
    a, b = [], []
    if len(left) and len(right):
        cells = _counts(right["cells"])
        node, label, total, outside = (right[c].to_numpy() for c in ("node", "label", "total", "outside"))
        most = (1 - similarity) / (1 + similarity)
        for x in left.itertuples():
            # Texts outside the largest class are on both sides.
            allowed = (total + x.total) * most + 1e-6
            at = np.flatnonzero((label != x.label) & (~outside | (node > x.node)) & (np.abs(total - x.total) <= allowed))
            at = at[np.abs(cells[at] - _counts([x.cells])).sum(axis=1) <= allowed[at]]
            a.append(np.minimum(node[at], x.node))
            b.append(np.maximum(node[at], x.node))
    return pd.DataFrame({"a": np.concatenate([*a, np.zeros(0, np.int64)]), "b": np.concatenate([*b, np.zeros(0, np.int64)])})


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of each row of `docs` (doc_id, text): doc_id, class_id, class_size.

    class_id is the smallest doc_id of the class, class_size its number of
    rows. Texts with the same words are near duplicates, as are texts
    without words that are equal; a null or empty text, and one that
    resembles no other, is a class of its own. Repeated rows are copies.
    """
    found = _labelled(docs, similarity)
    classes = found.where("label is not null").groupBy("label").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return (found.join(classes, "label", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` without all but one row of each near-duplicate class: the one with the smallest doc_id.

    Of rows with the same doc_id and text one stays. A row without a doc_id
    stays only if its class has no other. Null and empty texts all stay.
    """
    found = _labelled(docs, similarity).where("label is not null")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    kept = found.groupBy("label").agg(F.min(row).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    gone = found.join(kept, "label").groupBy("doc_id", "text_key").agg(
        F.first(row != F.col("kept")).alias("_gone"), F.count(F.lit(1)).alias("_rows")).where("_gone or _rows > 1")
    gone = materialize(gone.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"}), "copies")
    same = (F.coalesce("doc_id", F.lit(-1)) == F.coalesce("_doc", F.lit(-1))) & (F.xxhash64("text") == F.col("_key"))
    kept = docs.join(gone.where("_gone"), same, "left_anti")
    repeated = gone.where("not _gone")
    if repeated.isEmpty():
        return kept
    one = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").union(one)


def _labelled(docs: DataFrame, similarity: float) -> DataFrame:
    """doc_id, text_key (hash of the text) and label of the class of each row, null for an empty text."""
    bands = F.array(*[F.xxhash64(*[F.col("signature")[b * BAND_SLOTS + i] for i in range(BAND_SLOTS)], F.lit(b))
                      for b in range(BANDS)])
    text_key = F.xxhash64("text")
    signed = (docs.select("doc_id", text_key.alias("text_key"), (F.octet_length("text") > 0).alias("filled"),
                          _signed("text").alias("x"))
              .select("doc_id", "text_key",
                      F.coalesce("x.content", F.when(F.col("filled"), F.col("text_key"))).alias("node"),
                      F.col("x.content").isNotNull().alias("worded"), "x.signature", "x.total", "x.cells"))
    signed = materialize(signed, "bag-signatures")

    named = materialize(signed.where("worded").groupBy("node")
                        .agg(F.min(F.struct("doc_id", "text_key")).alias("source"),
                             F.first(F.struct("signature", "total", "cells")).alias("x")).select("node", "source", "x.*"),
                        "bag-texts-once")
    # Within a bucket, texts that agree in further bands lie side by side.
    others = F.array(*[F.get("bands", (F.col("band") + step) % BANDS) for step in (1, 6, 11)])
    buckets = (named.select("node", bands.alias("bands")).select("*", F.posexplode("bands").alias("band", "bucket"))
               .select("node", others.alias("place"), "bucket"))
    buckets = materialize(buckets.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
                          .where("size > 1"), "bag-buckets")
    nodes = materialize(buckets.groupBy("node").agg(F.sum("size").alias("weight"))
                        .join(named.select("node", "source", "total", "cells"), "node"), "bag-nodes")
    cells = nodes.select("node", "total", "cells")
    sources = nodes.select("node", F.col("source.doc_id").alias("_doc"), F.col("source.text_key").alias("_key"))
    # Most texts are in no bucket. The last bits of their keys, of which there are `COARSE` at most, keep them from moving.
    coarse = lambda key: F.pmod(F.col(key), F.lit(COARSE))
    wanted = F.broadcast(sources.select(coarse("_key").alias("_coarse")).distinct())
    texts = docs.select("doc_id", text_key.alias("text_key"), "text").join(wanted, coarse("text_key") == F.col("_coarse"), "left_semi")
    texts = texts.join(
        sources, (F.coalesce("doc_id", F.lit(-1)) == F.coalesce("_doc", F.lit(-1))) & (F.col("text_key") == F.col("_key")))
    texts = materialize(texts.select("node", "text").dropDuplicates(["node"]), "bag-texts")

    buckets = buckets.join(nodes.select("node", "weight"), "node").select("bucket", "node", "place", "weight")
    labels, tested = None, None
    for turn in range(3):
        pairs = _candidates(buckets, labels, turn)
        if turn == 2:
            pairs = pairs.union(_remaining(buckets, labels, cells, similarity)).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(
            pairs.join(cells.toDF("a", "total", "cells"), "a").join(cells.toDF("b", "other_total", "other_cells"), "b")
            .select("a", "b", _may_overlap(similarity)("total", "other_total", "cells", "other_cells").alias("possible")), "bag-pairs")
        near = (pairs.where("possible").join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
                .where(overlap("left", "right") >= similarity))
        links = materialize(near.select("a", "b"), "bag-links")
        if not links.isEmpty():
            labels = connected_components(links) if labels is None else _merged(labels, links)
        tested = pairs.select("a", "b") if tested is None else tested.union(pairs.select("a", "b"))
    found = signed.select("doc_id", "text_key", "node")
    if labels is not None:
        found = found.join(labels, "node", "left").withColumn("node", F.coalesce("label", "node")).drop("label")
    return found.withColumnRenamed("node", "label")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """`labels` (node, label) after further links between their classes."""
    for end in ("a", "b"):
        known = labels.select(F.col("node").alias(end), "label")
        links = links.join(known, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    new = connected_components(links).select(F.col("node").alias("label"), F.col("label").alias("_new"))
    old = labels.join(new, "label", "left").select("node", F.coalesce("_new", "label").alias("label"))
    single = new.select(F.col("label").alias("node"), F.col("_new").alias("label")).join(labels, "node", "left_anti")
    return materialize(old.union(single), "bag-labels")


def _apart(buckets: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Texts of the buckets that hold several classes, with their label.

    Adds apart (twice the number of pairs of different classes), size, and
    the label and size of the largest class (main).
    """
    if labels is None:
        members = buckets.withColumn("label", F.col("node"))
    else:
        members = buckets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = (members.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket")
             .agg((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("apart"),
                  F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("main")).where("apart > 0"))
    return members.join(apart, "bucket")


def _remaining(buckets: DataFrame, labels: DataFrame | None, cells: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a < b) of different classes in large buckets that may be near duplicates.

    Every text outside the largest class of a bucket meets every text of the
    bucket, in blocks of about `BLOCK` by `BLOCK` texts.
    """
    members = materialize(_apart(buckets, labels).where(F.col("apart") > 2 * APART)
                          .select("bucket", "node", "label", "size", "main"), "bag-apart")
    rows, columns = (F.ceil(n / BLOCK).cast("int") for n in (F.col("size") - F.col("main.n"), F.col("size")))
    own = lambda blocks: F.pmod(F.xxhash64("node"), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    members = members.join(cells, "node").withColumn("outside", F.col("label") != F.col("main.label"))
    kept = ["bucket", "node", "label", "total", "cells", "outside"]
    left = members.where("outside").select(*kept, own(rows).alias("i"), every(columns).alias("j"))
    right = members.select(*kept, own(columns).alias("j"), every(rows).alias("i")).toDF(*kept, "j", "i")
    return (left.groupBy("bucket", "i", "j").cogroup(right.groupBy("bucket", "i", "j"))
            .applyInPandas(lambda x, y: _possible(x, y, similarity), "a bigint, b bigint").distinct())


def _candidates(buckets: DataFrame, labels: DataFrame | None, turn: int) -> DataFrame:
    """Pairs (a < b) to compare.

    The first turn compares each text of a bucket with the bucket's centre
    and with its neighbour. Later turns compare all texts of a bucket that
    are still in different classes; where these are too many, one text of
    each class stands for it, another one each turn.
    """
    bucket = Window.partitionBy("bucket")
    if turn == 0:
        members = buckets.withColumn("label", F.col("node"))
    else:
        members = _apart(buckets, labels)
        few = members.where(F.col("apart") <= 2 * APART).select("bucket", "node", "label")
        members = members.where(F.col("apart") > 2 * APART)
    # The centre is the text that shares most buckets, which tends to be the original; then others in turn.
    priority = F.struct("weight", "node") if turn == 0 else F.struct(F.xxhash64("node", F.lit(turn)), F.col("node"))
    members = (members.groupBy("bucket", "label")
               .agg(F.max(F.struct(priority.alias("p"), F.col("node"), F.col("place"))).alias("m"))
               .select("bucket", "m.p", "m.node", "m.place")
               .withColumn("before", F.lag("node").over(bucket.orderBy("place", "node"))))
    centre = members.groupBy("bucket").agg(F.max(F.struct("p", "node")).alias("c")).select("bucket", F.col("c.node").alias("centre"))
    pairs = members.join(centre, "bucket").select(F.explode(F.array("centre", "before")).alias("x"), F.col("node").alias("y"))
    if turn > 0:
        other = few.select("bucket", F.col("node").alias("y"), F.col("label").alias("other"))
        pairs = pairs.union(few.join(other, "bucket").where("label < other").select(F.col("node").alias("x"), "y"))
    return pairs.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
