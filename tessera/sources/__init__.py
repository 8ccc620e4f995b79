"""Readers and writers: the Parquet tables, raw text exports and text reports."""

from tessera.sources.tables import SCHEMAS, read_table, simple_schema, table_path
from tessera.sources.text import (
    read_adjacency_text,
    read_corpus_csv,
    read_delimited,
    read_item_vectors_text,
    read_news_pages_json,
    read_profiles_text,
)
from tessera.sources.reports import read_report, write_report

__all__ = [
    "SCHEMAS", "read_table", "simple_schema", "table_path", "read_adjacency_text", "read_corpus_csv",
    "read_delimited", "read_item_vectors_text", "read_news_pages_json",
    "read_profiles_text", "read_report", "write_report",
]
