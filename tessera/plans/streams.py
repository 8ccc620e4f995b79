"""Streaming jobs over the news message table, each run until it has caught up
with the input, returning the final result read back from its sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import news as nw
from tessera.plans.news import load_or_train, path_exists
from tessera.session import new_output
from tessera.sources import read_corpus_csv, table_path
from tessera.streaming import messages as ms
from tessera.streaming import sections as sc

# The topic's history and its later deliveries, in order of arrival.
TOPIC_TABLES = ["news_messages", "news_live_1", "news_live_2", "news_live_3"]


def _decoded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return nw.decode_messages(ms.message_stream(spark, table_path(data_dir, "news_messages")))


def stream_decode_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decode the message stream into ``kpartition, msg_offset, label, text``."""
    base = out or new_output(spark, "streams/decoded")
    rows = _decoded_stream(spark, data_dir).select("kpartition", "msg_offset", "label", "text")
    writer = rows.writeStream.format("parquet").outputMode("append")
    ms.run_until_caught_up(writer, os.path.join(base, "_checkpoint"), os.path.join(base, "data"))
    return spark.read.parquet(os.path.join(base, "data"))


def archive_news_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append well-formed messages to a CSV corpus and read the corpus back."""
    base = out or new_output(spark, "streams/corpus")
    corpus_path = os.path.join(base, "corpus")
    writer = ms.archive_writer(_decoded_stream(spark, data_dir), corpus_path)
    ms.run_until_caught_up(writer, os.path.join(base, "_checkpoint"))
    return read_corpus_csv(spark, corpus_path)


def score_news_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Classify every message with text using the model saved before the stream starts."""
    model = load_or_train(spark, data_dir)
    base = out or new_output(spark, "streams/scored")
    writer = ms.score_stream(_decoded_stream(spark, data_dir), model).writeStream.format("parquet")
    ms.run_until_caught_up(writer.outputMode("append"), os.path.join(base, "_checkpoint"),
                           os.path.join(base, "data"))
    return spark.read.parquet(os.path.join(base, "data"))


def score_news_stream_metrics(spark: SparkSession, data_dir: str, out: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Scores the stream: ``batch_id, n, accuracy`` of every micro-batch with labelled messages.

    The label pairs behind each record are in ``metrics/pairs`` of ``out``.  ``files_per_batch``
    divides a backlog of many files into batches.
    """
    model = load_or_train(spark, data_dir)
    base = out or new_output(spark, "streams/metrics")
    store = os.path.join(base, "metrics")
    decoded = nw.decode_messages(ms.message_stream(spark, table_path(data_dir, "news_messages"), files_per_batch))
    writer = ms.score_stream(decoded, model).writeStream.foreachBatch(ms.metrics_sink(store))
    ms.run_until_caught_up(writer, os.path.join(base, "_checkpoint"))
    return _stored_metrics(spark, store)


def _stored_metrics(spark: SparkSession, store: str) -> DataFrame:
    path = os.path.join(store, "records")
    records = spark.read.schema(ms.RECORDS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ms.RECORDS)
    return records.select("batch_id", "n", "accuracy")


def score_news_live(spark: SparkSession, data_dir: str, out: str | None = None, servers: str | None = None,
                    topic: str = "news", interval: str = "5 seconds", seconds: int | None = None) -> DataFrame:
    """Scores messages as they arrive, with one accuracy record per micro-batch.

    Reads the Kafka ``topic`` at ``servers``, or without them the message files of
    ``data_dir``.  Runs for ``seconds``, or until it is stopped; started again with the
    same ``out``, it goes on where it ended.
    """
    model = load_or_train(spark, data_dir)
    base = out or new_output(spark, "streams/live")
    store = os.path.join(base, "metrics")
    decoded = nw.decode_messages(ms.kafka_message_stream(spark, servers, topic)) if servers else _decoded_stream(spark, data_dir)
    query = ms.write_metrics(ms.score_stream(decoded, model), store, os.path.join(base, "_checkpoint"), interval)
    query.awaitTermination(seconds)
    query.stop()
    return _stored_metrics(spark, store)


def stream_section_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running count of labelled messages per section label over the stream."""
    base = out or new_output(spark, "streams/section_counts")
    table = os.path.join(base, "counts")
    writer = ms.section_count_writer(_decoded_stream(spark, data_dir), table)
    ms.run_until_caught_up(writer, os.path.join(base, "_checkpoint"))
    return ms.latest_section_counts(spark, table).select("label", F.col("messages").cast("bigint"))


def section_messages_by_hour(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Messages of each section per hour of their own time, late ones included.

    Each delivery adds to the counts, which can be read while the stream runs
    (:func:`tessera.streaming.sections.current_hourly_counts`).  Started again with the same
    ``out``, it goes on where it ended.
    """
    base = out or new_output(spark, "streams/section_hours")
    store = os.path.join(base, "counts")
    times = sc.section_times(sc.topic_stream(spark, data_dir, TOPIC_TABLES))
    ms.run_until_caught_up(times.writeStream.foreachBatch(sc.hourly_count_sink(store)), os.path.join(base, "_checkpoint"))
    return sc.current_hourly_counts(spark, store)


def silent_sections(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row for every time a section had no message for more than 24 hours.

    ``resumed_at`` is null while the silence lasts.  What changed with each delivery is in the
    folder ``alerts`` of ``out``; started again with the same ``out``, it goes on where it ended.
    """
    base = out or new_output(spark, "streams/silent_sections")
    spans = os.path.join(base, "spans")
    times = sc.section_times(sc.topic_stream(spark, data_dir, TOPIC_TABLES))
    sink = sc.silence_sink(spans, os.path.join(base, "alerts"))
    ms.run_until_caught_up(times.writeStream.foreachBatch(sink), os.path.join(base, "_checkpoint"))
    return sc.silences(sc.latest_spans(spark, spans))
