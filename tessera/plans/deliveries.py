"""Keep the section classifier current while messages arrive in deliveries.

A store folder holds everything: ``corpus/``, one folder of new messages per delivery, ``models/``,
and ``deliveries/``, one record per delivery that names the two.  The record is written last,
so a run that breaks off leaves the store as it was and can simply be repeated.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import news as nw
from tessera.operators import text as tx
from tessera.plans.news import path_exists
from tessera.session import new_output
from tessera.sources import read_table

MESSAGES = "digest binary, label int, text string"
RECORDS = "delivery int, n_train bigint, n_new bigint, accuracy double, corpus string, model string"


def records(spark: SparkSession, store: str) -> DataFrame:
    """The record of every delivery that the store has taken in."""
    path = os.path.join(store, "deliveries")
    return spark.read.schema(RECORDS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RECORDS)


def stored_corpus(spark: SparkSession, store: str) -> DataFrame:
    """All labelled messages of the store, each once: ``digest, label, text``."""
    parts = [os.path.join(store, r.corpus) for r in records(spark, store).select("corpus").collect()]
    return spark.read.schema(MESSAGES).parquet(*parts) if parts else spark.createDataFrame([], MESSAGES)


def current_model(spark: SparkSession, store: str) -> PipelineModel | None:
    """The classifier trained after the last delivery; none while the corpus is empty."""
    last = records(spark, store).where("model IS NOT NULL").orderBy(F.desc("delivery")).first()
    return None if last is None else PipelineModel.load(os.path.join(store, last.model))


def take_in(spark: SparkSession, store: str, delivery: int, messages: DataFrame, algorithm: str = "bayes") -> None:
    """Judges the classifier on the new ``messages``, adds them to the corpus and trains again.

    Messages without a label or text are left out.  Of messages with the same bytes only the first to
    arrive counts.  A ``delivery`` that the store has already taken in changes nothing; numbers
    must grow.
    """
    taken = {r.delivery for r in records(spark, store).select("delivery").collect()}
    if delivery in taken:
        return
    if taken and delivery < max(taken):
        raise ValueError(f"delivery {delivery} comes after {max(taken)}")
    corpus = stored_corpus(spark, store)
    labelled = nw.labelled_corpus(nw.decode_messages(messages.select("value")))
    digests = labelled.select(F.unhex(F.sha2("value", 256)).alias("digest"), "label", "text").dropDuplicates(["digest"])
    part = os.path.join("corpus", uuid.uuid4().hex)
    digests.join(corpus, "digest", "left_anti").write.parquet(os.path.join(store, part))
    new = spark.read.schema(MESSAGES).parquet(os.path.join(store, part))

    n_train, n_new = corpus.count(), new.count()
    model, accuracy, saved = current_model(spark, store), None, None
    if n_new:
        accuracy = 0.0 if model is None else float(tx.accuracy(tx.classify(model, new)).first()["accuracy"])
        saved = os.path.join("models", uuid.uuid4().hex)
        tx.fit_text_classifier(corpus.unionByName(new), algorithm).write().save(os.path.join(store, saved))
    record = spark.createDataFrame([(delivery, n_train, n_new, accuracy, part, saved)], RECORDS)
    record.coalesce(1).write.mode("append").parquet(os.path.join(store, "deliveries"))


def retrain_news_classifier(spark: SparkSession, data_dir: str, store: str | None = None, algorithm: str = "bayes") -> DataFrame:
    """``delivery, n_train, n_new, accuracy``: how well the classifier did on each new delivery.

    The corpus begins with the saved messages; three deliveries follow.  Pass the ``store``
    of an earlier run to go on from there; by default a new one is made.
    """
    store = store or new_output(spark, "deliveries")
    for delivery, table in enumerate(("news_messages", "news_live_1", "news_live_2", "news_live_3")):
        take_in(spark, store, delivery, read_table(spark, data_dir, table), algorithm)
    return records(spark, store).where("delivery > 0").select("delivery", "n_train", "n_new", "accuracy")
