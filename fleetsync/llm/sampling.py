"""Bounded samples of labelled rows, on which models are fitted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 1 << 30


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> list:
    """About ``per_label`` rows of each label, and never more than twice as many in all, on the driver.

    A row is in by the hash of its ``key``, so reruns agree. Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return []
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(SPREAD))
    chosen = [(F.col(label) == value) & (place < int(SPREAD * min(1.0, per_label / n))) for value, n in counts.items()]
    return rows.where(reduce(lambda a, b: a | b, chosen)).limit(2 * per_label * len(counts)).collect()
