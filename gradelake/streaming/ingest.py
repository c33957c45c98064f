"""Continuous ingest of a landing folder with Structured Streaming.

New files are read with the ``binaryFile`` stream source.  Each micro-batch is
handed to ``foreachBatch`` and processed with the same batch code as a one-off
run (scan, decode, extract, load).  Every output of micro-batch ``N`` goes to
its own folder ``.../epoch=N``, written with overwrite, so a micro-batch that
Spark replays after a stop rewrites exactly the same files: the checkpoint's
offset log fixes which files belong to ``N``, and the results are
deterministic.  Nothing is appended twice and nothing is lost.

The warehouse is versioned by epoch.  Micro-batch ``N`` merges into the latest
version that holds only older files, together with everything that came after
that version, and commits version ``N``.  Files mostly arrive in order, and then
this is the last version and the new files alone; a late file costs a replay from
where it belongs.  So the tables, keys included, are always those of one load of
all files in the order of their times, however they arrived.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake import schemas as S
from gradelake.operators.extract import STAGED_COLUMNS, extract
from gradelake.operators.reports import gpa_ranking
from gradelake.plans.load import load_staged, loadable_rows
from gradelake.sources.files import SUFFIX, as_listing, decode_files, scan_files
from gradelake.sources.warehouse import Warehouse, is_committed, read_written

# Late uploads can carry modification times far in the past; the file source
# must not age them out.
MAX_FILE_AGE = "36500d"


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a landing folder as a stream of binary file rows."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(S.BINARY_FILE)
        .option("pathGlobFilter", "*" + SUFFIX)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return as_listing(reader.load(folder))


def listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Binary file listings that land as Parquet files in a folder, as a stream."""
    reader = spark.readStream.schema(S.FILES).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, micro-batch by micro-batch."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _epoch_dir(out: str, kind: str, epoch: int) -> str:
    return f"{out.rstrip('/')}/{kind}/epoch={epoch}"


def _read_epochs(spark: SparkSession, out: str, kind: str, schema) -> DataFrame:
    path = f"{out.rstrip('/')}/{kind}"
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ------------------------------------------------------------ extraction

def stream_extract(spark: SparkSession, landing: str, grade_dim: DataFrame, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Staged rows of every landed file, appended per micro-batch under
    ``out/staged/epoch=N``, with document statuses under ``out/status``.
    ``stream`` gives the listing of ``landing``; by default its real files."""

    def handle(batch: DataFrame, epoch: int) -> None:
        pages = decode_files(scan_files(batch, landing)).persist(StorageLevel.MEMORY_AND_DISK)
        ex = extract(pages, grade_dim, persist=True)
        ex.staged.write.mode("overwrite").parquet(_epoch_dir(out, "staged", epoch))
        ex.status.write.mode("overwrite").parquet(_epoch_dir(out, "status", epoch))
        ex.release()
        pages.unpersist()

    _run(landing_stream(spark, landing, max_files_per_trigger) if stream is None else stream, handle, checkpoint)
    return _read_epochs(spark, out, "staged", S.STAGED).select(*STAGED_COLUMNS)


# ------------------------------------------------------------ status counts

COUNT_SCHEMA = "upload_date date, status string, files bigint"


def utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(ts.cast("long") / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def stream_status_counts(spark: SparkSession, landing: str, grade_dim: DataFrame, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Files per (upload day, document status), counted per micro-batch and
    summed over all micro-batches; late files count on their own day.  A file
    without pages has no header."""

    def handle(batch: DataFrame, epoch: int) -> None:
        files = scan_files(batch, landing)
        pages = decode_files(files).persist(StorageLevel.MEMORY_AND_DISK)
        ex = extract(pages, grade_dim)
        days = files.select("doc_id", utc_date(F.col("modification_time")).alias("upload_date"))
        status = F.coalesce("status", F.lit("no_header")).alias("status")
        counts = days.join(ex.status, "doc_id", "left").groupBy("upload_date", status).agg(F.count(F.lit(1)).alias("files"))
        counts.write.mode("overwrite").parquet(_epoch_dir(out, "counts", epoch))
        pages.unpersist()

    _run(landing_stream(spark, landing, max_files_per_trigger) if stream is None else stream, handle, checkpoint)
    parts = _read_epochs(spark, out, "counts", COUNT_SCHEMA)
    return parts.groupBy("upload_date", "status").agg(F.sum("files").cast("long").alias("files"))


# ------------------------------------------------------------ warehouse

def _committed_epochs(spark: SparkSession, out: str) -> list[int]:
    root = f"{out.rstrip('/')}/warehouse"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    epochs = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("epoch=") and is_committed(spark, f"{root}/{name}/warehouse"):
            epochs.append(int(name.split("=", 1)[1]))
    return sorted(epochs)


def current_warehouse(spark: SparkSession, stored: Warehouse, out: str, before: int | None = None) -> Warehouse:
    """The latest committed version (before epoch ``before``), else the stored tables."""
    epochs = [e for e in _committed_epochs(spark, out) if before is None or e < before]
    if not epochs:
        return stored
    return read_written(spark, f"{out.rstrip('/')}/warehouse/epoch={epochs[-1]}/warehouse")


def mtime_ordered(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Graded rows whose load order leads with the file's modification time:
    load_seq becomes (modification_time, doc_id, page_no, table_no, row_no)."""
    times = files.select(F.col("doc_id").alias("_doc"), "modification_time")
    seq = rows["load_seq"]
    return rows.join(times, seq["doc_id"] == times["_doc"]).select(
        *[rows[c] for c in rows.columns if c != "load_seq"],
        F.struct(
            F.col("modification_time"),
            seq["doc_id"].alias("doc_id"),
            seq["page_no"].alias("page_no"),
            seq["table_no"].alias("table_no"),
            seq["row_no"].alias("row_no"),
        ).alias("load_seq"),
    )


def _from_where_it_belongs(spark: SparkSession, stored: Warehouse, out: str, epoch: int) -> tuple[Warehouse, DataFrame]:
    """The latest version older than all files of micro-batch ``epoch``, and the
    staged rows of all micro-batches since then."""
    place = lambda e: _epoch_dir(out, "warehouse", e)
    rows = [spark.read.parquet(f"{place(epoch)}/batch/staged")]
    file = F.struct("load_seq.modification_time", "load_seq.doc_id")
    first, last = rows[0].agg(F.min(file), F.max(file)).first()
    earlier = [e for e in _committed_epochs(spark, out) if e < epoch]
    latest = lambda e: spark.read.schema(_LATEST).parquet(f"{place(e)}/latest_file").first().file
    newest = max(filter(None, [last, *(latest(e) for e in earlier[-1:])]), default=None)
    spark.createDataFrame([(newest,)], _LATEST).write.mode("overwrite").parquet(f"{place(epoch)}/latest_file")
    while earlier and first and (before := latest(earlier[-1])) and before >= first:
        rows.append(spark.read.parquet(f"{place(earlier.pop())}/batch/staged"))
    current = read_written(spark, f"{place(earlier[-1])}/warehouse") if earlier else stored
    return current, reduce(DataFrame.unionByName, rows)


_LATEST = "file struct<modification_time: timestamp, doc_id: string>"


def stream_load(spark: SparkSession, landing: str, stored: Warehouse, out: str, checkpoint: str,
                max_files_per_trigger: int | None = None, rank: bool = False, stream: DataFrame | None = None) -> Warehouse:
    """Merge every landed file into the warehouse, one version per micro-batch.

    Rows load in (modification_time, doc_id, page_no, table_no, row_no) order
    over all micro-batches.  Statuses and rejected documents of each micro-batch
    are kept beside its version; with ``rank`` the GPA ranking is rewritten after
    each micro-batch, from the sums that the load keeps.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        files = scan_files(batch, landing)
        pages = decode_files(files).persist(StorageLevel.MEMORY_AND_DISK)
        ex = extract(pages, stored.grade_dim, persist=True)
        base = _epoch_dir(out, "warehouse", epoch)
        ex.status.write.mode("overwrite").parquet(f"{base}/batch/document_status")
        ex.rejections.write.mode("overwrite").parquet(f"{base}/batch/rejected_documents")
        mtime_ordered(loadable_rows(ex), files).write.mode("overwrite").parquet(f"{base}/batch/staged")
        ex.release()
        pages.unpersist()
        current, staged = _from_where_it_belongs(spark, stored, out, epoch)
        loaded = load_staged(current, staged, base)
        if rank:
            gpa_ranking(loaded).write.mode("overwrite").parquet(f"{base}/gpa_ranking")

    _run(landing_stream(spark, landing, max_files_per_trigger) if stream is None else stream, handle, checkpoint)
    return current_warehouse(spark, stored, out)


def latest_ranking(spark: SparkSession, stored: Warehouse, out: str) -> DataFrame:
    """The ranking written after the last committed micro-batch."""
    epochs = _committed_epochs(spark, out)
    if not epochs:
        return gpa_ranking(stored)
    return spark.read.parquet(f"{out.rstrip('/')}/warehouse/epoch={epochs[-1]}/gpa_ranking")
