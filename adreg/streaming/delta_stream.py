"""Streaming ingest of update-dump lines: typed attribute versions, emitted per complete file.

Lines of a file may arrive in any order and over many micro-batches. Each batch is
parsed and staged under folders keyed by its epoch id, which Structured Streaming
replays with the same id after a failure, so a restart overwrites rather than
repeats. Per file and batch, the stream keeps only bitmaps of the line numbers seen and
the line number of the closing root tag; a file is complete once every line up to that
one was seen, however often. When a file completes, its staged records
are emitted. Records of files that never complete are never emitted; rejects go to
a quarantine folder.

State is therefore the staged records plus 4 KB per batch and 32,768 lines, not
whole files held in executor memory. Staged records sit in folders by a hash bucket of
their file, so emitting a file reads only its bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adreg import schemas
from adreg.sources import delta as D

ENTITY = "AS_HOUSES_PARAMS"
TABLE = "houses_params"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


PROGRESS = "path string, part bigint, seen binary, closing_line bigint, epoch bigint"
RECORD_COLUMNS = [f.name for f in schemas.HOUSES_PARAMS.fields]


def _records_schema(staged: bool = False) -> str:
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.HOUSES_PARAMS.fields)
    return f"path string, line bigint, {cols}, epoch bigint" + (", file_key bigint" if staged else "")


# Staged records are spread over this many folders per batch by a hash of their file's
# path: emitting a file reads only its bucket, and the folder count stays bounded.
FILE_BUCKETS = 16


def _file_key(path):
    """Folder key of a file's staged records: its path hashed into one of FILE_BUCKETS."""
    return F.pmod(F.xxhash64(path), F.lit(FILE_BUCKETS))


def process_batch(out: str):
    """The foreachBatch function: stage, track progress, emit newly completed files."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch = int(epoch_id)
        lines = batch.where(D.entity_of(F.col("path")) == ENTITY)
        # Records and rejects come from one parse.
        recs = D.typed_records(lines).persist()
        (recs.where(F.col("_ok"))
         .select("path", "line", "region", *[F.col(f"_{TABLE}.{c}").alias(c) for c in RECORD_COLUMNS if c != "region"])
         .select("path", "line", *RECORD_COLUMNS, _file_key(F.col("path")).alias("file_key"))
         .write.mode("overwrite").partitionBy("file_key").parquet(f"{out}/records/epoch={epoch}"))
        (recs.where(~F.col("_ok")).select("path", "line", "region", F.col("_reason").alias("reason"), "line_text")
         .write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}"))
        recs.unpersist()
        c = D.classified_lines(lines)
        closing = F.col("text").rlike(D.CLOSING_TAG) | F.col("_root_closed")
        (c.groupBy("path", F.bitmap_bucket_number("line").alias("part"))
         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("line")).alias("seen"),
              F.max(F.when(closing, F.col("line"))).alias("closing_line"))
         .write.mode("overwrite").parquet(f"{out}/progress/epoch={epoch}"))

        progress = _read(spark, f"{out}/progress", PROGRESS).where(F.col("epoch") <= epoch)
        parts = progress.groupBy("path", "part").agg(F.bitmap_or_agg("seen").alias("seen"),
                                                     F.max("closing_line").alias("closing_line"))
        complete = (parts.groupBy("path").agg(F.sum(F.bitmap_count("seen")).alias("lines"),
                                              F.max("closing_line").alias("last"))
                    .where(F.col("lines") == F.col("last")).select("path"))
        earlier = _read(spark, f"{out}/emitted_files", "path string, epoch bigint").where(F.col("epoch") < epoch)
        fresh = complete.join(earlier.select("path"), "path", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{out}/emitted_files/epoch={epoch}")
        fresh = spark.read.parquet(f"{out}/emitted_files/epoch={epoch}")
        # Records are staged in folders keyed by file bucket, so only the buckets of the
        # files that completed in this batch are read, not everything staged so far. The
        # keys are a short list: at most FILE_BUCKETS numbers.
        keys = [r.k for r in fresh.select(_file_key(F.col("path")).alias("k")).distinct().collect()]
        staged = (_read(spark, f"{out}/records", _records_schema(staged=True))
                  .where((F.col("epoch") <= epoch) & F.col("file_key").isin(keys)))
        (staged.join(fresh, "path", "left_semi").drop("epoch", "file_key")
         .write.mode("overwrite").parquet(f"{out}/emitted/epoch={epoch}"))

    return run


def start(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int = 1,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream over a folder of line files (`path, line, line_text` Parquet)."""
    lines = (spark.readStream.schema(schemas.DELTA_RECORDS).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(source))
    writer = lines.writeStream.foreachBatch(process_batch(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def emitted(spark: SparkSession, out: str) -> DataFrame:
    """Attribute versions emitted so far: one row per (region, id), latest updatedate then last (path, line)."""
    rows = _read(spark, f"{out}/emitted", _records_schema())
    cols = [c for c in RECORD_COLUMNS if c not in ("region", "id")]
    best = rows.groupBy("region", "id").agg(
        F.max_by(F.struct(*cols), F.struct("updatedate", "path", "line")).alias("_r"))
    return best.select(*[F.col(c) if c in ("region", "id") else F.col(f"_r.{c}").alias(c) for c in RECORD_COLUMNS])
