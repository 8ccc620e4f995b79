"""News jobs: flatten saved pages, label sections, publish and decode
messages, build text features, and train and apply the section classifier."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import news as nw
from tessera.operators import text as tx
from tessera.session import new_output, work_dir
from tessera.sources import read_table, table_path


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return nw.flatten_articles(read_table(spark, data_dir, "news_pages"))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return nw.decode_messages(read_table(spark, data_dir, "news_messages"))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled messages with their train/test side: ``kpartition, msg_offset, key, text, label, split``."""
    decoded = decoded_messages(spark, data_dir).select("kpartition", "msg_offset", "key", "label", "text")
    return nw.split_corpus(nw.labelled_corpus(decoded))


def flatten_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles(spark, data_dir)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def section_labels(spark: SparkSession, data_dir: str, mapping_path: str | None = None) -> DataFrame:
    """Sections numbered by first appearance, kept in a versioned mapping store.

    Each run appends its full mapping to ``mapping_path`` as a new version and
    extends the latest earlier version, so numbers never change between runs
    and nothing already saved is rewritten.  By default every data folder has a
    store of its own under the work folder.
    """
    path = mapping_path or os.path.join(work_dir(spark), "labels", _source_tag(data_dir, "news_pages"))
    previous = latest_labels(spark, path) if path_exists(spark, path) else None
    labels = nw.section_labels(nw.section_appearances(read_table(spark, data_dir, "news_pages")), previous)
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    labels.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)
    return latest_labels(spark, path)


def latest_labels(spark: SparkSession, path: str) -> DataFrame:
    """``section, label`` of the newest version in a mapping store."""
    store = spark.read.parquet(path)
    newest = store.select(F.max("version")).scalar()
    return store.where(F.col("version") == newest).select("section", F.col("label").cast("int"))


def publish_news_articles(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                          out: str | None = None, **options: str) -> DataFrame:
    """Label the saved articles and publish one UTF-8 message per article.

    ``fmt='kafka'`` writes to the topic named in ``options``; any file format
    writes ``key, value`` rows to ``out``.  The label mapping is saved beside.
    """
    target = out or new_output(spark, "topics/news")
    labels = section_labels(spark, data_dir, mapping_path=target.rstrip("/") + "_labels")
    messages = nw.encode_messages(articles(spark, data_dir), labels)
    payload = messages.select("key", F.encode("value", "UTF-8").alias("value"))
    if fmt == "kafka":
        payload.write.format("kafka").options(**options).save()
    else:
        payload.write.mode("append").format(fmt).options(**options).save(target)
    return messages


def decode_news_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_messages(spark, data_dir).select("kpartition", "msg_offset", "label", "text")


def split_news_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).select("kpartition", "msg_offset", "split")


def tokenize_news_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = decoded_messages(spark, data_dir).where(F.col("text").isNotNull())
    return tx.tokenize(texts).select("kpartition", "msg_offset", "tokens")


def stem_news_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = decoded_messages(spark, data_dir).where(F.col("text").isNotNull())
    return tx.stem_tokens(tx.tokenize(texts)).select("kpartition", "msg_offset", "stems")


def tfidf_news_features(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = tx.tokenize(corpus(spark, data_dir))
    return tx.tfidf_weights(docs, ["kpartition", "msg_offset"], "tokens", F.col("split") == "train")


def _source_tag(data_dir: str, table: str, *more: str) -> str:
    """A short name for one table of one data folder, the same in every run."""
    source = table_path(data_dir, table)
    if "://" not in source:
        source = os.path.abspath(source)
    return hashlib.md5("|".join([source, *more]).encode()).hexdigest()[:16]


def model_path(spark: SparkSession, data_dir: str, algorithm: str) -> str:
    """Where the classifier trained on ``data_dir`` with ``algorithm`` is kept."""
    return os.path.join(work_dir(spark), "models", f"news_{algorithm}_{_source_tag(data_dir, 'news_messages', algorithm)}")


def load_or_train(spark: SparkSession, data_dir: str, algorithm: str = "mlp",
                  mapping: DataFrame | None = None) -> PipelineModel:
    """The saved classifier for ``data_dir`` if there is one, else a newly trained one.

    The labels it was trained on are saved beside it first, as ``label, section``.
    Messages carry no section names; pass the publisher's ``mapping`` (``section,
    label``) to keep them, otherwise ``section`` is null.
    """
    path = model_path(spark, data_dir, algorithm)
    if path_exists(spark, os.path.join(path, "model")):
        return PipelineModel.load(os.path.join(path, "model"))
    train = corpus(spark, data_dir).where(F.col("split") == "train")
    labels = train.select("label").distinct()
    if mapping is None:
        labels = labels.withColumn("section", F.lit(None).cast("string"))
    else:
        labels = labels.join(mapping.select("label", "section"), "label", "left")
    # After a run that broke off before saving its model the same labels are listed twice.
    labels.coalesce(1).write.mode("append").parquet(os.path.join(path, "labels"))
    model = tx.fit_text_classifier(train, algorithm)
    model.write().save(os.path.join(path, "model"))
    return model


def train_news_classifier(spark: SparkSession, data_dir: str, algorithm: str = "mlp") -> DataFrame:
    """``n_train, n_test, accuracy`` of the saved (or newly trained) classifier."""
    model = load_or_train(spark, data_dir, algorithm)
    rows = corpus(spark, data_dir)
    scored = tx.classify(model, rows.where(F.col("split") == "test"))
    sides = rows.agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("n_train"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("n_test"),
    ).first()
    acc = tx.accuracy(scored).first()["accuracy"]
    return spark.createDataFrame(
        [(int(sides["n_train"] or 0), int(sides["n_test"] or 0), None if acc is None else float(acc))],
        "n_train bigint, n_test bigint, accuracy double",
    )


def train_news_classifier_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_news_classifier(spark, data_dir, "logistic")


def train_news_classifier_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_news_classifier(spark, data_dir, "bayes")


def classify_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section prediction for every saved article with non-empty text."""
    model = load_or_train(spark, data_dir)
    texts = nw.article_text(articles(spark, data_dir)).where(F.length("text") > 0)
    return tx.classify(model, texts.select("seq", "text")).select("seq", "prediction")


def load_news_responses(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The newest version of every article in the saved API responses.

    Responses that can't be read are written, raw, to ``quarantine`` (a new folder).
    """
    responses = read_table(spark, data_dir, "news_responses")
    unreadable = responses.where(~nw.is_json_object(F.col("body")))
    unreadable.write.parquet(quarantine or new_output(spark, "quarantine/news_responses"))
    return nw.newest_articles(responses)
