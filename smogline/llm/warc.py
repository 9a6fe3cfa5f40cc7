"""Web archives (WARC 1.1): writing page records and reading them back.

Archives are plain WARC files written by Spark's text writer with the
record separator between rows, so they are committed like any table. A
payload may itself hold text that looks like the start of a record. The
reader therefore never trusts a match on its own: tasks read ranges of
the files and emit every possible record with the offset of the record
that would follow it, and only those on the chain from the start of the
file count as records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.sources.paths import materialize

MAGIC = b"WARC/1.1\r\n"
BLANK = b"\r\n\r\n"
RANGE_BYTES = 8 << 20
RECORDS_PER_FILE = 20_000
_HEADER_BYTES = 4096
REVISIT_FROM_BYTES = 1000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(r"<urn:page:(-?\d+)>")


def _header_line(name: str, value: Column) -> Column:
    """One header line; nothing for null. Control characters in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x1F\x7F]", " "), F.lit("\r\n")),
                      F.lit(""))


def write_archives(pages: DataFrame, folder: str, revisit_from: int = REVISIT_FROM_BYTES,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per row of `pages` (page_id, url, html) to WARC files in the new `folder`.

    Of pages with equal payloads of at least `revisit_from` bytes, the one
    with the largest page_id keeps the payload and the others point to it.
    A null html is an empty payload, a null url leaves its header out, a
    null page_id leaves out the number in the record id, and rows that
    repeat a page_id are all written.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.select("*", F.sha1("html").alias("digest"), F.octet_length("html").alias("n_bytes"))
    repeated = materialize(
        pages.where(F.col("n_bytes") >= revisit_from).groupBy(F.col("digest").alias("_digest"))
        .agg(F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "warc-repeats")
    revisit = F.coalesce(F.col("_kept") != F.col("page_id"), F.col("_kept").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"))
    urn = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit(MAGIC.decode()),
        _header_line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header_line("WARC-Record-ID", urn(F.col("page_id"))),
        _header_line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header_line("WARC-Target-URI", F.col("url")),
        _header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header_line("WARC-Refers-To", F.when(revisit, urn(F.col("_kept")))),
        _header_line("WARC-Profile", F.when(revisit, F.lit(_REVISIT_PROFILE))),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), F.col("block"))
    (pages.join(repeated, F.col("digest") == F.col("_digest"), "left")
     .withColumn("block", F.when(revisit, http).otherwise(F.concat(http, "html")))
     .select(record.alias("value"))
     .write.option("lineSep", BLANK.decode()).option("maxRecordsPerFile", records_per_file).text(folder))


def _open(path: str):
    """Open a file for reading by its URI, on any store that Arrow knows."""
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store.open_input_file(name)


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start, length in zip(batch["path"], batch["start"], batch["length"], strict=True):
            found = []
            with _open(path) as file:
                end = min(start + RANGE_BYTES, length)
                data = file.read_at(min(end + len(MAGIC) - 1, length) - start, start)
                at = data.find(MAGIC)
                while at >= 0:
                    header = _header(file, start + at, length, data[at:at + _HEADER_BYTES])
                    size = re.search(rb"\r\nContent-Length: *(\d+)", header or b"", re.IGNORECASE)
                    if size:
                        found.append((start + at, start + at + len(header) + int(size[1]) + 2 * len(BLANK)))
                    at = data.find(MAGIC, at + 1)
            if found:
                yield pd.DataFrame({"path": path, "offset": [x[0] for x in found], "next": [x[1] for x in found]})


def _header(file, offset: int, length: int, known: bytes) -> bytes | None:
    """The header of a record without the blank line; None if the file has no blank line any more."""
    head, size = known, _HEADER_BYTES
    while BLANK not in head:
        if offset + len(head) >= length:
            return None
        size *= 4
        head = file.read_at(min(size, length - offset), offset)
    return head[:head.index(BLANK)]


def record_offsets(files: DataFrame) -> DataFrame:
    """Where the records of each file start and end: path, offset, next.

    `files` has path and length. Runs of candidates that follow one another
    without a gap count as one step of the chain, so only false matches
    inside payloads need pointer jumping: each round doubles how far a step
    reaches until all steps from the start of the file are known.
    """
    ranges = files.where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(RANGE_BYTES))).alias("start"))
    found = (ranges.repartition(_tasks(files), "path", "start")
             .mapInPandas(_candidates, "path string, offset bigint, next bigint"))
    in_file = Window.partitionBy("path").orderBy("offset")
    gap = F.coalesce(F.lag("next").over(in_file) != F.col("offset"), F.lit(False)).cast("int")
    found = materialize(found.withColumn("_gap", gap).withColumn("run", F.sum("_gap").over(in_file)).drop("_gap"),
                        "warc-candidates")
    steps = found.groupBy("path", "run").agg(F.max_by("next", "offset").alias("next"))
    entry = found.select("path", F.col("offset").alias("next"), F.col("run").alias("to"))
    jump = steps.join(entry, ["path", "next"]).select("path", "run", "to", F.col("next").alias("entry"))
    reached = found.where("offset = 0").select("path", "run", F.col("offset").alias("entry"))
    reach, longest = 1, found.agg(F.max("run")).first()[0] or 0
    while reach <= longest:
        further = reached.join(jump.withColumnRenamed("entry", "_at"), ["path", "run"]).select(
            "path", F.col("to").alias("run"), F.col("_at").alias("entry"))
        reached = materialize(reached.union(further), "warc-reached")
        jump = materialize(jump.select("path", "run", F.col("to").alias("_mid")).join(
            jump.select("path", F.col("run").alias("_mid"), "to", "entry"), ["path", "_mid"]).drop("_mid"), "warc-jumps")
        reach *= 2
    return (found.join(reached, ["path", "run"]).where("offset >= entry")
            .select("path", "offset", "next"))


def _tasks(files: DataFrame) -> int:
    """Number of ranges in the files, so that each becomes a task of its own."""
    return files.agg(F.sum(F.ceil(F.col("length") / RANGE_BYTES))).first()[0] or 1


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, held = [], 0
    for batch in batches:
        for path, part in batch.groupby("path", sort=False):
            with _open(path) as file:
                for offset, end in zip(part["offset"], part["next"], strict=True):
                    head, _, block = file.read_at(end - offset - len(BLANK), offset).partition(BLANK)
                    lines = [x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:]]
                    fields = {name.lower(): value.strip() for name, _, value in lines}
                    http, _, payload = block.partition(BLANK)
                    size = re.search(rb"Content-Length: *(\d+)", http, re.IGNORECASE)
                    page, refers = (_ID.search(fields.get(x, "")) for x in ("warc-record-id", "warc-refers-to"))
                    revisit = fields.get("warc-type") == "revisit"
                    rows.append((int(page[1]) if page else None, fields.get("warc-target-uri"), fields.get("warc-type"),
                                 int(refers[1]) if refers else None, fields.get("warc-payload-digest", "")[5:],
                                 int(size[1]) if size else len(payload), None if revisit else payload))
                    held += end - offset
                    if held > RANGE_BYTES:
                        yield _frame(rows)
                        rows, held = [], 0
    yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_digest",
                                      "payload_bytes", "payload"], dtype=object)
    return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in `folder`.

    Returns page_id, url, record_type, refers_to, payload_digest (SHA-1 as
    written), payload_bytes (of the full payload, also for a revisit) and
    payload (null for a revisit). Empty files hold no records.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
             .select("path", "length"))
    records = record_offsets(files)
    near = F.floor(F.col("offset") / RANGE_BYTES)
    return (records.repartition(_tasks(files), "path", near).sortWithinPartitions("path", "offset")
            .mapInPandas(_records, "page_id bigint, url string, record_type string, refers_to bigint, "
                                   "payload_digest string, payload_bytes bigint, payload binary"))
