"""Raw text readers and the report writer: write text, read it back, compare."""

from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.sources import (
    read_adjacency_text, read_corpus_csv, read_delimited, read_item_vectors_text,
    read_news_pages_json, read_profiles_text, read_report, simple_schema, write_report,
)
from tessera.sources.text import CORPUS_OPTIONS


def write_lines(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_adjacency_lines(spark, tmp_path):
    path = write_lines(tmp_path / "adj.txt", ["1\t2,3", "2\t1,,x", "3\t1", "bad\t1", "4\t"])
    lists = read_adjacency_text(spark, path)
    assert sorted(tuple(r) for r in graph.friend_edges(lists).collect()) == [(1, 2), (1, 3), (2, 1), (3, 1)]
    assert lists.count() == 4


def test_profile_lines_keep_spaces_and_quotes(spark, tmp_path):
    # A made-up profile line; the name has a trailing space and a quote.
    path = write_lines(tmp_path / "p.txt", ['7,Zoë ,"Lee,1 Oak St,Dallas,Texas,75001,US,zl,1/5/1990'])
    row = read_profiles_text(spark, path).first()
    assert (row.user_id, row.first_name, row.last_name, row.dob) == (7, "Zoë ", '"Lee', "1/5/1990")


def test_double_colon_records_ignore_extra_fields(spark, tmp_path):
    path = write_lines(tmp_path / "r.txt", ['r1::u1::b1::5.0::extra', 'r2::"u2::b2::n/a'])
    schema = simple_schema("review_id string, user_id string, business_id string, stars string")
    rows = sorted(tuple(r) for r in read_delimited(spark, path, schema).collect())
    assert rows == [("r1", "u1", "b1", "5.0"), ("r2", '"u2', "b2", "n/a")]
    typed = read_delimited(spark, path, simple_schema("a string, b string, c string, d double"))
    assert sorted(r.d for r in typed.collect() if r.d is not None) == [5.0]


def test_item_vectors_of_any_width(spark, tmp_path):
    path = write_lines(tmp_path / "v.txt", ["1 5 5 0", "2 4.5 5 0 1"])
    rows = {r.item_id: list(r.features) for r in read_item_vectors_text(spark, path).collect()}
    assert rows == {1: [5.0, 5.0, 0.0], 2: [4.5, 5.0, 0.0, 1.0]}


def test_news_pages_json(spark, tmp_path):
    line = ('{"page_id": 3, "fetched_at": "2026-03-01T00:00:00Z", "response": {"status": "ok", '
            '"results": [{"id": "a", "sectionName": "Sport", "fields": {"headline": "Cup", "bodyText": "Final"}}]}}')
    pages = read_news_pages_json(spark, write_lines(tmp_path / "p.json", [line]))
    first = pages.select(F.col("response.results")[0].alias("a")).first().a
    assert (first.sectionName, first.fields.headline) == ("Sport", "Cup")


def test_report_round_trip_keeps_nulls_blanks_tabs_and_newlines(spark, tmp_path):
    rows = [("a", "x\ty", 1.0), ("b", "", None), ("c", None, 2.5), ("d", 'say "hi"\nbye ', 3.0)]
    df = spark.createDataFrame(rows, "k string, v string, n double")
    write_report(df, str(tmp_path / "rep"))
    back = read_report(spark, str(tmp_path / "rep"), simple_schema("k string, v string, n double"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_single_file_report_keeps_sorted_order(spark, tmp_path):
    df = spark.range(0, 500).select(F.concat_ws(",", F.lit(1), F.col("id").cast("string")).alias("pair"))
    write_report(df.repartition(7).orderBy("pair"), str(tmp_path / "sorted"), single_file=True, ordered=True)
    parts = [p for p in (tmp_path / "sorted").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    lines = parts[0].read_text().splitlines()
    assert lines == sorted(lines) and len(lines) == 500


def test_corpus_csv_round_trip(spark, tmp_path):
    rows = [("line one\nline two, with comma", 1), ('a "quoted" word', 2), ("", 3), ("  padded  ", 0)]
    opts = {k: v for k, v in CORPUS_OPTIONS.items() if k != "multiLine"}
    spark.createDataFrame(rows, "text string, label int").write.options(**opts).csv(str(tmp_path / "c"))
    assert sorted(tuple(r) for r in read_corpus_csv(spark, str(tmp_path / "c")).collect()) == sorted(rows)


def test_command_line_lists_and_writes(spark, sf_tiny, tmp_path, capsys):
    from tessera.__main__ import main
    assert main(["--list"]) == 0
    assert "top_mutual_pairs" in capsys.readouterr().out.split()
    assert main(["friend_pairs", sf_tiny, "--out", str(tmp_path / "pairs")]) == 0
    assert spark.read.parquet(str(tmp_path / "pairs")).count() > 0


def test_reports_never_replace_an_existing_folder(spark, tmp_path):
    import pytest
    df = spark.createDataFrame([("a",)], "k string")
    write_report(df, str(tmp_path / "once"))
    with pytest.raises(Exception):
        write_report(df, str(tmp_path / "once"))
    assert read_report(spark, str(tmp_path / "once"), simple_schema("k string")).count() == 1
