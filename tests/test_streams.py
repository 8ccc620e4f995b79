"""Stream jobs over a folder that receives message files: results equal the
batch computation, and a restart after a stop neither loses nor repeats rows."""

import os

from pyspark.sql import functions as F

from tessera.operators import news as nw
from tessera.plans import streams
from tessera.sources import read_corpus_csv, read_table
from tessera.streaming import messages as ms


def feed(spark, sf_dir, folder, parts):
    """Split the message table into ``parts`` files by partition number."""
    msgs = read_table(spark, sf_dir, "news_messages")
    chunks = [msgs.where(F.col("kpartition") % parts == i) for i in range(parts)]
    def drop(i):
        chunks[i].coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
        # Move the part file up so the stream sees one new file per drop.
        src = os.path.join(folder, f"batch{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.rename(os.path.join(src, name), os.path.join(folder, f"m{i}.parquet"))
    return msgs, drop


def test_decode_stream_restarts_without_loss_or_repeats(spark, sf_small, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    msgs, drop = feed(spark, sf_small, inbox, 3)
    drop(0)
    drop(1)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        decoded = nw.decode_messages(ms.message_stream(spark, inbox, max_files_per_trigger=1))
        rows = decoded.select("kpartition", "msg_offset", "label", "text")
        ms.run_until_caught_up(rows.writeStream.format("parquet"), ck, out)

    run()
    drop(2)
    run()
    got = spark.read.parquet(out)
    batch = nw.decode_messages(msgs).select("kpartition", "msg_offset", "label", "text")
    assert got.count() == msgs.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_archive_and_counts_survive_restart(spark, sf_small, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    msgs, drop = feed(spark, sf_small, inbox, 2)
    corpus_dir, counts_dir = str(tmp_path / "corpus"), str(tmp_path / "counts")

    def run():
        decoded = nw.decode_messages(ms.message_stream(spark, inbox, max_files_per_trigger=1))
        ms.run_until_caught_up(ms.archive_writer(decoded, corpus_dir), str(tmp_path / "ck1"))
        decoded = nw.decode_messages(ms.message_stream(spark, inbox, max_files_per_trigger=1))
        ms.run_until_caught_up(ms.section_count_writer(decoded, counts_dir), str(tmp_path / "ck2"))

    drop(0)
    run()
    drop(1)
    run()
    expected = nw.labelled_corpus(nw.decode_messages(msgs)).select("text", "label")
    archived = read_corpus_csv(spark, corpus_dir)
    assert archived.exceptAll(expected).count() == 0 and expected.exceptAll(archived).count() == 0
    counts = {r.label: r.messages for r in ms.latest_section_counts(spark, counts_dir).collect()}
    assert counts == {r.label: r["count"] for r in expected.groupBy("label").count().collect()}


def test_batch_metrics_and_replay(spark, tmp_path):
    rows = [(7, 0, i, lab, pred) for i, (lab, pred) in enumerate([(0, 0), (1, 1), (1, 0), (2, 2)])]
    rows += [(8, 0, 10, None, 1)]
    scored = spark.createDataFrame(rows, "batch_id bigint, kpartition int, msg_offset bigint, label int, prediction int")
    metrics = ms.batch_metrics(scored)
    row = metrics.first()
    assert metrics.count() == 1
    assert (row.batch_id, row.n, row.accuracy, list(row.output), list(row.predicted)) == (7, 4, 0.75, [0, 1, 1, 2], [0, 1, 0, 2])
    store = str(tmp_path / "store")
    ms.store_batch_metrics(metrics, store)
    other = spark.createDataFrame([(9, 0, 0, 1, 1)], scored.schema)
    ms.store_batch_metrics(ms.batch_metrics(other), store)
    ms.store_batch_metrics(metrics, store)
    got = sorted((r.batch_id, r.n) for r in spark.read.parquet(store).collect())
    assert got == [(7, 4), (9, 1)]


def test_live_metrics_query_on_a_timer(spark, sf_small, tmp_path):
    from pyspark.sql import functions as G
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    _, drop = feed(spark, sf_small, inbox, 2)
    drop(0)
    drop(1)
    decoded = nw.decode_messages(ms.message_stream(spark, inbox, max_files_per_trigger=1))
    # A stand-in scorer for the test: predict the label itself, so accuracy is 1.
    scored = nw.labelled_corpus(decoded).select("kpartition", "msg_offset", "label", G.col("label").alias("prediction"))
    query = ms.write_metrics(scored, str(tmp_path / "store"), str(tmp_path / "ck"), interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    records = spark.read.parquet(str(tmp_path / "store" / "records")).collect()
    assert len(records) == 2 and all(r.accuracy == 1.0 for r in records)
    pairs = spark.read.parquet(str(tmp_path / "store" / "pairs"))
    assert {r.batch_id: r["count"] for r in pairs.groupBy("batch_id").count().collect()} == {r.batch_id: r.n for r in records}


def test_live_scoring_goes_on_where_it_ended(spark, sf_tiny, tmp_path):
    first = streams.score_news_live(spark, sf_tiny, str(tmp_path), interval="1 second", seconds=15).collect()
    assert len(first) == 1 and first[0].n > 0
    again = streams.score_news_live(spark, sf_tiny, str(tmp_path), interval="1 second", seconds=3).collect()
    assert again == first


def test_replayed_scores_replace_their_batch(spark, tmp_path):
    schema = "kpartition int, msg_offset bigint, label int, prediction double"
    sink = ms.metrics_sink(str(tmp_path))
    batches = [spark.createDataFrame(rows, schema) for rows in ([(0, 0, 1, 1.0), (0, 1, 2, 1.0), (0, 2, None, 1.0)], [(0, 3, None, 1.0)], [(0, 4, 5, 5.0)])]
    for batch_id in (0, 0, 1, 2, 2):
        sink(batches[batch_id], batch_id)
    assert {tuple(r) for r in spark.read.schema(ms.RECORDS).parquet(str(tmp_path / "records")).collect()} == {(2, 0.5, 0), (1, 1.0, 2)}
    assert spark.read.parquet(str(tmp_path / "pairs")).count() == 3


class TopicReader:
    """Stands in for a Kafka reader: keeps the options and returns a topic's columns."""

    def __init__(self, spark):
        self.spark, self.set = spark, {}
        self.readStream = self

    def format(self, name):
        self.set["format"] = name
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def options(self, **more):
        self.set |= more
        return self

    def load(self):
        return self.spark.sql("SELECT binary('k') AS key, binary('3||text') AS value, 'news' AS topic, 2 AS partition, 7L AS offset, "
                              "timestamp '2026-03-01 10:00:00' AS timestamp, 0 AS timestampType")


def test_topic_options_and_columns(spark):
    reader = TopicReader(spark)
    row = nw.decode_messages(ms.kafka_message_stream(reader, "host:9092", "news", max_offsets_per_trigger=500)).first()
    assert (row.kpartition, row.msg_offset, row.key, row.label, row.text, row.ts.hour) == (2, 7, "k", 3, "text", 10)
    assert reader.set == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "news", "startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
