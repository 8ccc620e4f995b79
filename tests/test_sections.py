"""Section activity over messages that arrive out of order, in several deliveries."""

import datetime as dt
import os

from tessera.plans import streams
from tessera.streaming import sections as sc

START = dt.datetime(2026, 3, 1)


def deliver(spark, folder, table, rows):
    """One delivery of made-up messages, ``(hours since START, label)``, as a single file."""
    messages = [(START + dt.timedelta(hours=h), f"{label}||text".encode()) for h, label in rows]
    made = os.path.join(folder, f"{table}.parquet")
    spark.createDataFrame(messages, "ts timestamp_ntz, value binary").coalesce(1).write.parquet(made)


def test_late_messages_withdraw_alerts(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    at = lambda h: START + dt.timedelta(hours=h)

    deliver(spark, data, "news_messages", [(0, 1), (0, 2), (10, 2), (40, 2), (64, 2), (64, 3)])
    first = set(map(tuple, streams.silent_sections(spark, data, out).collect()))
    assert first == {(1, at(0), None), (2, at(10), at(40))}  # 24 hours exactly are no silence
    deliver(spark, data, "news_live_1", [(20, 2), (70, 1)])
    second = set(map(tuple, streams.silent_sections(spark, data, out).collect()))
    assert second == {(1, at(0), at(70))}
    # Without news the job changes nothing.
    assert set(map(tuple, streams.silent_sections(spark, data, out).collect())) == second
    deliver(spark, data, "news_live_2", [(71, 3), (96, 3)])
    assert set(map(tuple, streams.silent_sections(spark, data, out).collect())) == {(1, at(0), at(70)), (2, at(64), None), (1, at(70), None), (3, at(71), at(96))}
    alerts = {(r.batch_id, r.label, r.silent_since, r.change) for r in spark.read.parquet(f"{out}/alerts").collect()}
    assert alerts == {(0, 1, at(0), "raised"), (0, 2, at(10), "raised"), (1, 2, at(10), "withdrawn"), (1, 1, at(0), "ended"),
                      (2, 2, at(64), "raised"), (2, 1, at(70), "raised"), (2, 3, at(71), "raised")}


def test_replayed_batches_change_nothing(spark, tmp_path):
    spans, alerts, counts = (str(tmp_path / name) for name in ("spans", "alerts", "counts"))
    batches = [spark.createDataFrame([(label, START + dt.timedelta(hours=h)) for h, label in rows], "label int, ts timestamp_ntz")
               for rows in ([(0, 1), (90, 1)], [(30, 1), (91, 2)], [(31, 1)])]
    silence, hours = sc.silence_sink(spans, alerts), sc.hourly_count_sink(counts)
    for batch_id in (0, 0, 1, 1, 2, 2):
        silence(batches[batch_id], batch_id)
        hours(batches[batch_id], batch_id)
    got = {(r.silent_since, r.resumed_at) for r in sc.silences(sc.latest_spans(spark, spans)).collect()}
    assert got == {(START, START + dt.timedelta(hours=30)), (START + dt.timedelta(hours=31), START + dt.timedelta(hours=90))}
    assert sorted(r.messages for r in sc.current_hourly_counts(spark, counts).collect()) == [1] * 5
    assert len(os.listdir(spans)) <= 4  # two slots and Spark's own marker


def test_hours_are_counted_while_deliveries_arrive(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    deliver(spark, data, "news_messages", [(0.5, 1), (0.6, 1), (5, 1)])
    assert sorted(r.messages for r in streams.section_messages_by_hour(spark, data, out).collect()) == [1, 2]
    deliver(spark, data, "news_live_1", [(0.1, 1)])
    assert sorted(r.messages for r in streams.section_messages_by_hour(spark, data, out).collect()) == [1, 3]


def test_many_files_take_few_batches(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    messages = [(START + dt.timedelta(hours=30 * i), b"1||made-up text") for i in range(9)]
    spark.createDataFrame(messages, "ts timestamp_ntz, value binary").repartition(9).write.parquet(f"{data}/news_messages.parquet")
    assert len(spark.read.parquet(f"{data}/news_messages.parquet").inputFiles()) > len(streams.TOPIC_TABLES)
    assert streams.silent_sections(spark, data, out).count() == 8
    assert sum(name.isdigit() for name in os.listdir(f"{out}/_checkpoint/commits")) <= len(streams.TOPIC_TABLES)
