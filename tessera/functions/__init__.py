"""Column expressions shared by the operators.  All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from tessera.functions.parsing import (
    ascii_text,
    calendar_age,
    days_between,
    hash_bucket,
    id_token,
    message_label,
    message_text,
    parse_mdy_date,
    parse_stars,
    word_tokens,
)

__all__ = [
    "ascii_text", "calendar_age", "days_between", "hash_bucket", "id_token",
    "message_label", "message_text", "parse_mdy_date", "parse_stars", "word_tokens",
]
