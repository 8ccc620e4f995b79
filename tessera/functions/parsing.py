"""Parsing and derivation expressions for the raw text fields of the inputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A friend id token: optional sign and decimal digits, after trimming spaces.
ID_TOKEN_PATTERN = r"^[+-]?[0-9]+\z"
# A birth date: one- or two-digit month and day, four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# A star rating: a plain decimal number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# White space trimmed from star ratings: space, tab, carriage return, line feed.
STAR_TRIM_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+$"
# Separator between the label and the text of a news message.
MESSAGE_DELIMITER = "||"


def id_token(token: Column) -> Column:
    """The id a friend-list token names, or null if the token is malformed."""
    trimmed = F.trim(token, F.lit(" "))
    return F.when(trimmed.rlike(ID_TOKEN_PATTERN), trimmed.try_cast("bigint"))


def parse_mdy_date(text: Column) -> Column:
    """month/day/four-digit-year text as a date; null when malformed or impossible."""
    return F.when(text.rlike(MDY_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def days_between(dob: Column, as_of: dt.date) -> Column:
    """Absolute number of days between ``dob`` and ``as_of``."""
    return F.abs(F.datediff(F.lit(as_of), dob))


def calendar_age(dob: Column, as_of: dt.date) -> Column:
    """Completed calendar years from ``dob`` to ``as_of``.

    A birthday counts as reached when (month, day) of ``as_of`` is not before
    that of ``dob``, so 29 February completes a year on 1 March in common years.
    """
    before_birthday = (F.lit(as_of.month) < F.month(dob)) | (
        (F.lit(as_of.month) == F.month(dob)) & (F.lit(as_of.day) < F.dayofmonth(dob))
    )
    return (F.lit(as_of.year) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def parse_stars(stars: Column) -> Column:
    """Star rating text as a double; null when it is not a finite decimal number."""
    trimmed = F.regexp_replace(stars, STAR_TRIM_PATTERN, "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def hash_bucket(*parts: Column | str, seed: int = 0, buckets: int = 100) -> Column:
    """Bucket in [0, buckets) from the first 8 hex digits of md5('seed:part:...').

    The bucket depends only on the values, never on partitioning or row order,
    so a split made with it is reproducible on any cluster.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts])
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def ascii_text(value: Column) -> Column:
    """Bytes read as UTF-8 (bad sequences become U+FFFD) with every non-ASCII character deleted."""
    return F.regexp_replace(F.make_valid_utf8(value.cast("string")), r"[^\x00-\x7F]", "")


def message_label(decoded: Column) -> Column:
    """Label of a decoded message: the digits before the first '||', as int."""
    pos = F.instr(decoded, MESSAGE_DELIMITER)
    head = F.when(pos > 0, F.substring(decoded, F.lit(1), pos - 1))
    return F.when(head.rlike(r"^[0-9]+\z"), head.try_cast("int"))


def message_text(decoded: Column) -> Column:
    """Text of a decoded message: everything after the first '||'."""
    pos = F.instr(decoded, MESSAGE_DELIMITER)
    return F.when(pos > 0, F.substring(decoded, pos + len(MESSAGE_DELIMITER), F.lit(1 << 30)))


def word_tokens(text: Column, stop_words: Iterable[str] = ()) -> Column:
    """Distinct maximal [a-z0-9] runs of the lower-cased text, in order of first
    occurrence, without ``stop_words``."""
    runs = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), 0))
    stop = sorted(set(stop_words))
    if not stop:
        return runs
    return F.array_except(runs, F.array(*[F.lit(w) for w in stop]))
