"""News decoding, labels, tokens, stems and TF-IDF on small hand-built rows."""

import math

from pyspark.ml import PipelineModel
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.functions.porter import stem
from tessera.operators import news as nw
from tessera.operators import text as tx
from tessera.operators.sequence import exclusive_running_total
from tessera.sources.tables import SCHEMAS


def test_porter_examples_from_the_paper():
    pairs = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "motoring": "motor",
             "hopping": "hop", "filing": "file", "happy": "happi", "relational": "relat",
             "conditional": "condit", "triplicate": "triplic", "adoption": "adopt",
             "controll": "control", "generalizations": "gener", "oscillators": "oscil", "a": "a"}
    assert {w: stem(w) for w in pairs} == pairs


def messages(spark, values):
    rows = [(0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["news_messages"])


def test_decoding(spark):
    # Made-up message bytes: accents, a bad byte, double pipes in the text, no label.
    values = ["1||café||bar".encode(), b"oops", b"x||text", b"2||ok\xff\xfeA", b"", b"3||", "12||é".encode()]
    got = [(r.label, r.text) for r in nw.decode_messages(messages(spark, values)).orderBy("msg_offset").collect()]
    assert got == [(1, "caf||bar"), (None, None), (None, "text"), (2, "okA"), (None, None), (3, ""), (12, "")]


def test_section_labels_by_first_appearance_and_mapping(spark):
    arts = spark.createDataFrame([(0, "Sport"), (1, "World"), (2, "World"), (3, "Arts"), (4, None)],
                                 "seq bigint, section string")
    assert {r.section: r.label for r in nw.section_labels(arts).collect()} == {"Sport": 0, "World": 1, "Arts": 2}
    old = spark.createDataFrame([("World", 0), ("Food", 1)], "section string, label int")
    assert {r.section: r.label for r in nw.section_labels(arts, old).collect()} == {
        "World": 0, "Food": 1, "Sport": 2, "Arts": 3}


def test_encoding(spark):
    arts = spark.createDataFrame([(0, "Sport", "Cup", "Final"), (1, "Sport", None, "x"), (2, None, "a", "b")],
                                 "seq bigint, section string, headline string, body string")
    labels = spark.createDataFrame([("Sport", 0)], "section string, label int")
    assert sorted(tuple(r) for r in nw.encode_messages(arts, labels).collect()) == [("0", "0||CupFinal"), ("1", "0||x")]


def test_flatten_skips_error_pages_and_numbers_in_order(spark):
    def art(article_id, section):
        return (article_id, section, None, (f"h{article_id}", None))

    pages = [
        (30, None, ("ok", 1, 10, [art("c", "X")])),
        (10, None, ("ok", 1, 10, [art("a", "X"), art("b", "Y")])),
        (20, None, ("error", 1, 10, None)),
        (25, None, ("error", 1, 10, [art("z", "Z")])),
        (40, None, ("ok", 1, 10, [art("c", "X"), art("d", None)])),
    ]
    df = spark.createDataFrame(pages, SCHEMAS["news_pages"]).repartition(3)
    got = [(r.seq, r.article_id) for r in nw.flatten_articles(df).orderBy("seq").collect()]
    assert got == [(0, "a"), (1, "b"), (2, "c"), (3, "c"), (4, "d")]


def test_running_total_over_many_ranges(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("w")).repartition(9)
    got = {r.k: r.start for r in exclusive_running_total(df, "k", F.col("w"), "start", buckets=13).collect()}
    running, expected = 0, {}
    for k in range(1000):
        expected[k] = running
        running += k % 7
    assert got == expected


def test_tokens_and_stems(spark):
    df = spark.createDataFrame([("The runs RUNNING runs, and-the 2nd!",)], "text string")
    row = tx.stem_tokens(tx.tokenize(df)).first()
    assert list(row.tokens) == ["runs", "running", "2nd"]
    assert list(row.stems) == ["run", "run", "2nd"]


def test_tfidf_stage_weights(spark):
    docs = spark.createDataFrame([(["a", "b"],), (["a", "c", "c"],), (["a"],)], "stems array<string>")
    stages = tx.fit_tfidf(docs, "stems")
    vocab = stages[0].vocabulary
    rows = [r.features.toArray() for r in PipelineModel(stages=stages).transform(docs).collect()]
    got = [tuple(round(v[vocab.index(t)], 6) for t in "abc") for v in rows]
    assert got == [(0.508542, 0.861037, 0.0), (0.283217, 0.0, 0.959056), (1.0, 0.0, 0.0)]


def test_long_form_tfidf_is_unit_length(spark):
    docs = spark.createDataFrame([(1, ["a", "b"], True), (2, ["a", "c"], True), (3, ["a", "z"], False)],
                                 "id int, tokens array<string>, train boolean")
    w = tx.tfidf_weights(docs, ["id"], "tokens", F.col("train"))
    got = {(r.id, r.term): r.weight for r in w.collect()}
    assert set(got) == {(1, "a"), (1, "b"), (2, "a"), (2, "c"), (3, "a")}
    idf_b = math.log(3 / 2) + 1
    assert math.isclose(got[(1, "b")], idf_b / math.sqrt(1 + idf_b ** 2))
    assert math.isclose(got[(3, "a")], 1.0)


def test_stems_of_a_batch_keep_its_rows():
    batch = pa.array([["skipped"], ["running", "runs"], None, [], ["runs"]], pa.list_(pa.string())).slice(1)
    assert tx.porter_stems.func(batch).to_pylist() == [["run", "run"], None, [], ["run"]]


def test_stem_job_matches_python_stems_of_tokens(spark, sf_small):
    from tessera.plans import news
    tokens = {(r.kpartition, r.msg_offset): list(r.tokens) for r in news.tokenize_news_corpus(spark, sf_small).collect()}
    stems = {(r.kpartition, r.msg_offset): list(r.stems) for r in news.stem_news_tokens(spark, sf_small).collect()}
    assert stems == {k: [stem(t) for t in v] for k, v in tokens.items()}


def test_label_mapping_store_keeps_versions(spark, sf_tiny, tmp_path):
    from tessera.plans import news
    store = str(tmp_path / "labels")
    first = {r.section: r.label for r in news.section_labels(spark, sf_tiny, mapping_path=store).collect()}
    again = {r.section: r.label for r in news.section_labels(spark, sf_tiny, mapping_path=store).collect()}
    assert first == again and sorted(first.values()) == list(range(len(first)))
    assert spark.read.parquet(store).select("version").distinct().count() == 2
