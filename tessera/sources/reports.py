"""Delimited text reports: the output format of the batch jobs.

Reports are written with Spark's CSV writer so that a field holding the
separator, a quote or a line break is quoted and survives a read-back; plain
fields come out exactly as ``a<TAB>b`` lines.  White space is never trimmed,
and a null is written as ``\\N`` so that it reads back apart from empty text.  Text
that is ``\\N`` itself, after any number of backslashes, gets one backslash more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tessera.session import work_dir

_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    # Nulls are written as \N so that they stay distinct from empty text.
    "nullValue": "\\N",
}


def write_report(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False,
                 ordered: bool = False) -> None:
    """Write ``df`` as delimited text lines under ``path``, a new folder
    (an existing one is an error, never replaced).

    ``single_file`` writes one part file.  With ``ordered`` the rows of a
    sorted ``df`` keep their order in that file: the sort runs in parallel and
    is checkpointed first, so the single writer only concatenates range-sorted
    partitions instead of sorting everything in one task.
    """
    out = df.withColumns({
        f.name: F.when(F.col(f.name).rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
        for f in df.schema if isinstance(f.dataType, StringType)})
    if single_file:
        if ordered:
            work_dir(df.sparkSession)
            out = out.checkpoint(eager=True)
        out = out.coalesce(1)
    out.write.options(sep=sep, **_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """Read a report written by :func:`write_report` with a declared schema."""
    rows = spark.read.schema(schema).options(sep=sep, multiLine="true", **_OPTIONS).csv(path)
    return rows.withColumns({
        f.name: F.when(F.col(f.name).rlike(r"\A\\\\+N\z"), F.expr(f"substring(`{f.name}`, 2)")).otherwise(F.col(f.name))
        for f in schema if isinstance(f.dataType, StringType)})
