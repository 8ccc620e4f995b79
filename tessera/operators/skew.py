"""Hot-key handling for equi-joins where a few keys hold a large share of rows.

A key is *hot* when it holds more rows than one task should take.  Its rows on the
large side are dealt to as many parts as that needs, by a hash of other columns; the
matching rows of the other side (a bounded number by construction) are copied once per
part.  Everything else joins exactly as before, on the same shuffle.  The plan is the
same for every input size: a small input has no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The list of hot keys goes to every task, so it never has more keys than this: beyond
# MAX_HOT_KEYS * rows per task, a key is hot from its share of all rows on.
MAX_HOT_KEYS = 65_536
# Rows of one key that a single task takes.
ROWS_PER_TASK_CONF = "tessera.skew.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 4_000_000


def heavy_keys(counts: DataFrame, keys: Sequence[str], count_col: str,
               max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """``keys`` of ``counts`` with more rows than a task takes, and the ``parts`` they need.

    At most ``max_keys`` rows can pass.  The total is a scalar subquery, so no
    separate job runs and the counts' shuffle is reused.
    """
    rows = int(counts.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    share = counts.select(F.sum(count_col) / F.lit(float(max_keys))).scalar()
    hot = counts.where((F.col(count_col) > rows) & (F.col(count_col) > share))
    return hot.select(*keys, F.ceil(F.col(count_col) / rows).cast("int").alias("parts"))


def salted_join(facts: DataFrame, dim: DataFrame, on: Sequence[str], hot: DataFrame,
                how: str = "inner", salt_by: Sequence[str] = ()) -> DataFrame:
    """Equi-join ``facts`` to ``dim`` on ``on``, spreading the keys in ``hot``.

    ``hot`` lists distinct keys with their ``parts`` and must be small by construction
    (it is broadcast).  ``facts`` rows of a hot key go to one of its parts by a hash of
    ``salt_by``; ``dim`` rows of a hot key are repeated for every part.  ``how`` is any
    join type that keeps ``facts`` on the left.
    """
    on = list(on)
    flag = F.broadcast(hot.select(*on, F.col("parts").alias("_parts")))
    part = F.pmod(F.xxhash64(*salt_by), F.col("_parts")) if salt_by else F.lit(0)
    spread = facts.join(flag, on, "left").withColumn(
        "_salt", F.coalesce(part, F.lit(0)).cast("int")).drop("_parts")
    copied = dim.join(flag, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    return spread.join(copied, [*on, "_salt"], how).drop("_salt")
