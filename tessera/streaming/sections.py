"""Activity of news sections, kept up to date by a stream of messages in any order.

Both operators summarise every micro-batch first and keep only what can be merged with
later summaries.  So a message counts at its own time however late it arrives, no
watermark drops anything, and Spark holds no state between batches: all of it lies
in stores under the work folder.  A replayed batch replaces its own part of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import news as nw
from tessera.streaming.messages import store_batch_metrics

DAY = "INTERVAL 24 HOURS"
SPANS = "label int, first timestamp_ntz, last timestamp_ntz"
SILENCES = "label int, silent_since timestamp_ntz, resumed_at timestamp_ntz"


def topic_stream(spark: SparkSession, data_dir: str, tables: list[str]) -> DataFrame:
    """``ts, value`` of the messages in several tables of one topic, as files arrive.

    What lies there already takes one batch for each table at most, however many files it has:
    a batch costs about the same for one file as for many.
    """
    path, columns = f"{data_dir}/{{{','.join(tables)}}}.parquet", "ts timestamp_ntz, value binary"
    files = len(spark.read.schema(columns).parquet(path).inputFiles())
    per_batch = max(1, -(-files // len(tables)))
    return spark.readStream.schema(columns).option("maxFilesPerTrigger", str(per_batch)).parquet(path)


def section_times(messages: DataFrame) -> DataFrame:
    """``label, ts`` of all well-formed messages."""
    return nw.labelled_corpus(nw.decode_messages(messages)).select("label", "ts")


def hourly_counts(times: DataFrame) -> DataFrame:
    """``label, hour, messages``."""
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz")
    return times.groupBy("label", hour.alias("hour")).agg(F.count("*").alias("messages"))


def hourly_count_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that stores what each batch of ``label, ts`` adds to the hours."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store_batch_metrics(hourly_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")), path)
    return write


def current_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """``label, hour, messages`` as of the last finished batch; late messages correct their hour."""
    parts = spark.read.schema("label int, hour timestamp_ntz, messages bigint, batch_id bigint").parquet(path)
    return parts.groupBy("label", "hour").agg(F.sum("messages").alias("messages"))


def active_spans(spans: DataFrame, gap: str = DAY) -> DataFrame:
    """Merges ``label, first, last`` spans of activity that are at most ``gap`` apart."""
    by_time = Window.partitionBy("label").orderBy("first", "last")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = (before.isNull() | (F.col("first") > before + F.expr(gap))).cast("int")
    numbered = spans.withColumn("begins", begins).withColumn("n", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("label", "n").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("n")


def batch_spans(times: DataFrame) -> DataFrame:
    """Spans of activity in a batch, one per label and hour, so that a busy label stays small."""
    return times.groupBy("label", F.date_trunc("hour", "ts").alias("hour")).agg(F.min("ts").alias("first"), F.max("ts").alias("last")).drop("hour")


def silences(spans: DataFrame, gap: str = DAY) -> DataFrame:
    """``label, silent_since, resumed_at`` between merged spans.

    The last one of a label hasn't ended.  It counts once any label has a message more than
    ``gap`` after it.
    """
    resumed = F.lead("first").over(Window.partitionBy("label").orderBy("first"))
    newest = spans.agg(F.max("last")).scalar()
    found = spans.select("label", F.col("last").alias("silent_since"), resumed.alias("resumed_at"))
    return found.where(F.col("resumed_at").isNotNull() | (newest > F.col("silent_since") + F.expr(gap)))


def latest_spans(spark: SparkSession, path: str, slot: int | None = None) -> DataFrame:
    """The merged spans as of the last finished batch, or those in one ``slot``."""
    store = spark.read.schema(f"{SPANS}, batch_id bigint, slot int").parquet(path)
    if slot is not None:
        return store.where(F.col("slot") == slot).select("label", "first", "last")
    return store.where(F.col("batch_id") == store.select(F.max("batch_id")).scalar()).select("label", "first", "last")


def silence_sink(spans_path: str, alerts_path: str, gap: str = DAY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that keeps the spans of activity and reports changed silences.

    ``alerts_path`` gets a row whenever a silence is ``raised``, ``ended`` by a new message or
    ``withdrawn`` because a late message fell into it.  The spans lie in two slots that take
    turns, so batch n never touches what batch n - 1 left and can be repeated at any time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The first batch begins the store, without any span.
        if batch_id == 0:
            old = spark.createDataFrame([], SPANS)
        else:
            old = latest_spans(spark, spans_path, (batch_id - 1) % 2)
        new = active_spans(old.unionByName(batch_spans(batch)), gap)
        slot = new.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("slot", F.lit(batch_id % 2))
        slot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(spans_path)
        changes = changed_silences(silences(old, gap), silences(latest_spans(spark, spans_path), gap))
        store_batch_metrics(changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")), alerts_path)
    return write


def changed_silences(old: DataFrame, new: DataFrame) -> DataFrame:
    """``label, silent_since, resumed_at, change`` of the silences that differ."""
    before = old.select("label", "silent_since", F.col("resumed_at").alias("was"), F.lit(True).alias("known"))
    both = before.join(new.withColumn("holds", F.lit(True)), ["label", "silent_since"], "full")
    change = F.when(F.col("holds").isNull(), "withdrawn").when(F.col("known").isNull(), "raised").when(~F.col("was").eqNullSafe(F.col("resumed_at")), "ended")
    return both.select("label", "silent_since", "resumed_at", change.alias("change")).where(F.col("change").isNotNull())
