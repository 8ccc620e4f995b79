"""News-feed operators: flatten saved API pages, number sections, encode and
decode labelled messages, and split the labelled corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import ascii_text, hash_bucket, message_label, message_text
from tessera.operators.sequence import exclusive_running_total

# The members that are read from a response of the news API.
RESPONSE_DOCUMENT = (
    "response struct<results: array<struct<id: string, sectionName: string, webPublicationDate: string, "
    "fields: struct<headline: string, bodyText: string>>>>")


def flatten_articles(pages: DataFrame) -> DataFrame:
    """One row per article: ``seq, article_id, section, headline, body``.

    ``seq`` is the 0-based position over all pages ordered by ``page_id``, then
    position within the page.  Pages with status 'error' or null results add
    nothing; an article repeated on two pages gives two rows.
    """
    kept = pages.where(F.col("response.status").isNull() | (F.col("response.status") != "error"))
    counted = exclusive_running_total(
        kept.select("page_id", F.col("response.results").alias("results")),
        "page_id", F.when(F.col("results").isNull(), 0).otherwise(F.size("results")), "first_seq",
    )
    exploded = counted.select("first_seq", F.posexplode("results").alias("pos", "a"))
    return exploded.select(
        (F.col("first_seq") + F.col("pos")).alias("seq"),
        F.col("a.id").alias("article_id"),
        F.col("a.sectionName").alias("section"),
        F.col("a.fields.headline").alias("headline"),
        F.col("a.fields.bodyText").alias("body"),
    )


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one complete JSON object with nothing behind it; false for null.

    The parser stops after the first value, so the text is read inside a list and inside
    an object: no text can end both early.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    member = F.from_json(F.concat(F.lit('{"body":'), text, F.lit("}")), "map<string,string>", strict)
    begins = text.rlike(r"^[ \t\r\n]*\{")
    return F.coalesce(begins & (F.size(listed) == 1) & (F.size(member) == 1), F.lit(False))


def newest_articles(responses: DataFrame) -> DataFrame:
    """``article_id, section, published, headline, body`` from raw API responses.

    ``responses`` has ``response_id, body``.  An article that returns keeps the values of
    its last appearance, by ``response_id`` and position; articles without an id and
    bodies that are no complete JSON object add nothing.
    """
    parsed = responses.where(is_json_object(F.col("body"))).select(
        "response_id", F.from_json("body", RESPONSE_DOCUMENT).alias("document"))
    found = parsed.select("response_id", F.posexplode("document.response.results").alias("position", "a"))
    return (
        found.where(F.col("a.id").isNotNull()).groupBy(F.col("a.id").alias("article_id"))
        .agg(F.max_by("a", F.struct("response_id", "position")).alias("a"))
        .select("article_id", F.col("a.sectionName").alias("section"), F.col("a.webPublicationDate").alias("published"),
                F.col("a.fields.headline").alias("headline"), F.col("a.fields.bodyText").alias("body"))
    )


def section_appearances(pages: DataFrame) -> DataFrame:
    """``seq, section`` as :func:`flatten_articles` numbers them, without reading any text."""
    kept = pages.where(F.col("response.status").isNull() | (F.col("response.status") != "error"))
    names = kept.select("page_id", F.col("response.results.sectionName").alias("sections"))
    size = F.when(F.col("sections").isNull(), 0).otherwise(F.size("sections"))
    counted = exclusive_running_total(names, "page_id", size, "first_seq")
    return counted.select("first_seq", F.posexplode("sections").alias("pos", "section")).select(
        (F.col("first_seq") + F.col("pos")).alias("seq"), "section")


def section_labels(articles: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """``section, label``: sections numbered from 0 in order of first appearance.

    A ``mapping`` from an earlier run keeps its numbers; sections it lacks take
    the next free numbers, again in order of first appearance.
    """
    firsts = articles.where(F.col("section").isNotNull()).groupBy("section").agg(F.min("seq").alias("first_seq"))
    start = 0
    if mapping is not None:
        firsts = firsts.join(mapping.select("section"), "section", "left_anti")
        top = mapping.agg(F.max("label")).first()[0]
        start = 0 if top is None else int(top) + 1
    numbered = exclusive_running_total(firsts, "first_seq", F.lit(1), "position")
    new = numbered.select("section", (F.col("position") + F.lit(start)).cast("int").alias("label"))
    if mapping is None:
        return new
    return mapping.select("section", F.col("label").cast("int")).unionByName(new)


def encode_messages(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """``key, value``: key = seq in decimal, value = 'label||headline' + body.

    Articles without a section have no label and send no message; null text
    parts count as empty.
    """
    return articles.join(labels, "section").select(
        F.col("seq").cast("string").alias("key"),
        F.concat(
            F.col("label").cast("string"), F.lit("||"),
            F.coalesce("headline", F.lit("")), F.coalesce("body", F.lit("")),
        ).alias("value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Adds ``label`` and ``text`` decoded from the binary ``value``.

    The value is read as UTF-8, non-ASCII characters are deleted and it is
    split at the first '||'.  A value without '||' gives null label and text;
    a non-numeric label gives a null label.  Works on streams as well.
    """
    decoded = ascii_text(F.col("value"))
    return messages.select("*", message_label(decoded).alias("label"), message_text(decoded).alias("text"))


def labelled_corpus(decoded: DataFrame) -> DataFrame:
    """Decoded messages that have both a label and a text."""
    return decoded.where(F.col("label").isNotNull() & F.col("text").isNotNull())


def split_corpus(corpus: DataFrame, test_percent: int = 10, seed: int = 0) -> DataFrame:
    """Adds ``split`` from a seeded MD5 bucket of the text, so equal texts share a side."""
    bucket = hash_bucket("text", seed=seed, buckets=100)
    return corpus.withColumn("split", F.when(bucket < test_percent, "test").otherwise("train"))


def article_text(articles: DataFrame) -> DataFrame:
    """Adds ``text`` = headline + body (nulls as empty) without non-ASCII characters."""
    joined = F.concat(F.coalesce("headline", F.lit("")), F.coalesce("body", F.lit("")))
    return articles.withColumn("text", F.regexp_replace(joined, r"[^\x00-\x7F]", ""))
