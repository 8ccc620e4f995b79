"""The classifier kept current over deliveries, against counts in plain Python."""

import re
from collections import Counter

from tessera.plans import deliveries

TABLES = ("news_messages", "news_live_1", "news_live_2", "news_live_3")


def new_labels(spark, folder):
    """Labels of the messages that each table brings first."""
    seen, found = set(), []
    for table in TABLES:
        values = {bytes(r.value) for r in spark.read.parquet(f"{folder}/{table}.parquet").where("value IS NOT NULL").collect()} - seen
        seen |= values
        heads = (re.match(r"([0-9]+)\|\|", re.sub(r"[^\x00-\x7f]", "", v.decode("utf-8", "replace"))) for v in values)
        found.append([int(m[1]) for m in heads if m])
    return found


def test_deliveries_are_judged_added_and_taken_in_once(spark, odd_dir, tmp_path):
    store = str(tmp_path / "store")
    got = {r.delivery: r for r in deliveries.retrain_news_classifier(spark, odd_dir, store).collect()}
    labels = new_labels(spark, odd_dir)
    assert {d: (r.n_train, r.n_new) for d, r in got.items()} == {
        d: (sum(map(len, labels[:d])), len(labels[d])) for d in (1, 2, 3)}
    new = [x for part in labels[1:] for x in part]
    right = sum(r.accuracy * r.n_new for r in got.values()) / len(new)
    assert right >= Counter(new).most_common(1)[0][1] / len(new) + 0.1
    assert deliveries.stored_corpus(spark, store).count() == sum(map(len, labels))

    files = sorted(p for p in (tmp_path / "store").rglob("*"))
    again = {r.delivery: r for r in deliveries.retrain_news_classifier(spark, odd_dir, store).collect()}
    assert again == got and sorted(p for p in (tmp_path / "store").rglob("*")) == files
    # The same messages under a new number bring nothing new.
    deliveries.take_in(spark, store, 4, spark.read.parquet(f"{odd_dir}/news_live_3.parquet"))
    last = deliveries.records(spark, store).where("delivery = 4").first()
    assert (last.n_new, last.accuracy, last.model) == (0, None, None)
    assert deliveries.current_model(spark, store) is not None
