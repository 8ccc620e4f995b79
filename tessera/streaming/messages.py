"""Message-stream sources, sinks and per-batch metrics.

Streams are stateless apart from the section counts, which keep one running
count per label in the state store.  Every query has a checkpoint, so a
restart resumes after the last committed batch: file sinks commit through
their metadata log, and per-batch stores overwrite by batch id, so a replayed
batch never adds rows twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.operators import news as nw
from tessera.operators import text as tx
from tessera.sources.tables import SCHEMAS
from tessera.sources.text import CORPUS_OPTIONS


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages (``kpartition, msg_offset, ts, key, value``) streamed from
    Parquet files, starting with the earliest.

    ``path`` is a folder that receives message files, or one Parquet file,
    which is streamed through its folder with a name filter.
    """
    reader = spark.readStream.schema(SCHEMAS["news_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The same columns read from a Kafka topic (needs the Kafka connector).

    ``max_offsets_per_trigger`` bounds the messages of one micro-batch.
    """
    limit = {} if max_offsets_per_trigger is None else {"maxOffsetsPerTrigger": str(max_offsets_per_trigger)}
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**limit)
        .load()
    )
    return raw.select(
        F.col("partition").alias("kpartition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"), F.col("key").cast("string").alias("key"), "value",
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger, wait for it to process
    everything present at start, and raise if it failed."""
    started = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = started.start(path) if path is not None else started.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def archive_writer(decoded: DataFrame, path: str) -> DataStreamWriter:
    """Append ``text, label`` of well-formed messages to a CSV corpus folder."""
    rows = nw.labelled_corpus(decoded).select("text", "label")
    options = {k: v for k, v in CORPUS_OPTIONS.items() if k != "multiLine"}
    return rows.writeStream.format("csv").options(**options).outputMode("append").option("path", path)


def score_stream(decoded: DataFrame, model: PipelineModel) -> DataFrame:
    """Messages with text, each with a ``prediction`` from a model fixed at start-up."""
    texts = decoded.where(F.col("text").isNotNull()).select("kpartition", "msg_offset", "label", "text")
    return tx.classify(model, texts).select("kpartition", "msg_offset", "label", "prediction")


def batch_metrics(scored: DataFrame, by: str = "batch_id") -> DataFrame:
    """One record per batch: ``n``, ``accuracy`` and the aligned ``output`` (true)
    and ``predicted`` label lists, ordered by ``kpartition, msg_offset``.

    Rows without a label are not judged.  A batch without judged rows gives no
    record.  The lists hold one entry per judged row of the batch, so their
    length is bounded by the batch size the trigger admits.
    """
    judged = scored.where(F.col("label").isNotNull())
    entries = F.array_sort(F.collect_list(F.struct("kpartition", "msg_offset", "label", "prediction")))
    grouped = judged.groupBy(by).agg(
        F.count("*").alias("n"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        entries.alias("entries"),
    )
    return grouped.select(
        F.col(by).cast("bigint").alias(by), "n", "accuracy",
        F.transform("entries", lambda e: e["label"].cast("bigint")).alias("output"),
        F.transform("entries", lambda e: e["prediction"].cast("bigint")).alias("predicted"),
    )


def store_batch_metrics(metrics: DataFrame, path: str) -> None:
    """Write per-batch records into a Parquet store partitioned by ``batch_id``.

    The store is created on first use; a replayed batch id replaces only its
    own partition (that is what makes replays exactly-once) and leaves the
    others alone.
    """
    (metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


PAIRS = "kpartition int, msg_offset bigint, label int, prediction int, batch_id bigint"
RECORDS = "n bigint, accuracy double, batch_id bigint"


def metrics_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing how well each non-empty micro-batch was judged.

    ``path/pairs`` gets a row for each judged message with its true and predicted label,
    ``path/records`` one row per batch with ``n`` and ``accuracy``.  The batch is scored once and
    nothing gathers it in one row, so even a whole backlog can be one batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        own = F.lit(batch_id).cast("bigint").alias("batch_id")
        judged = batch.where(F.col("label").isNotNull()).select(
            "kpartition", "msg_offset", "label", F.col("prediction").cast("int").alias("prediction"), own)
        store_batch_metrics(judged, f"{path}/pairs")
        stored = batch.sparkSession.read.schema(PAIRS).parquet(f"{path}/pairs").where(F.col("batch_id") == batch_id)
        right = F.avg((F.col("label") == F.col("prediction")).cast("double"))
        record = stored.agg(F.count("*").alias("n"), right.alias("accuracy")).where("n > 0").select("n", "accuracy", own)
        store_batch_metrics(record, f"{path}/records")
    return write


def section_count_writer(decoded: DataFrame, path: str) -> DataStreamWriter:
    """Running count of labelled messages per label.

    The counts live in the checkpointed state; each micro-batch stores the full
    table under its own ``batch_id`` partition of ``path`` (a replayed batch
    replaces only its own partition), and :func:`latest_section_counts` reads
    the newest one.
    """
    counts = (
        nw.labelled_corpus(decoded).groupBy("label").agg(F.count("*").alias("messages"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        store_batch_metrics(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path)

    return counts.writeStream.outputMode("complete").foreachBatch(write)


def latest_section_counts(spark: SparkSession, path: str) -> DataFrame:
    """``label, messages`` from the newest batch written by :func:`section_count_writer`."""
    store = spark.read.schema("label int, messages bigint, batch_id bigint").parquet(path)
    newest = store.select(F.max("batch_id")).scalar()
    return store.where(F.col("batch_id") == newest).select("label", "messages")


def start_live(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
               interval: str = "5 seconds") -> StreamingQuery:
    """Start ``writer`` as a long-running query with a micro-batch every ``interval``."""
    started = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval)
    return started.start(path) if path is not None else started.start()


def write_metrics(scored: DataFrame, path: str, checkpoint: str, interval: str = "5 seconds") -> StreamingQuery:
    """Keep one accuracy record per non-empty micro-batch of ``scored`` in ``path``."""
    return start_live(scored.writeStream.foreachBatch(metrics_sink(path)), checkpoint, interval=interval)
