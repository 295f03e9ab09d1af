"""fleetsync: typed, deduplicated fleet tables from landed API pages, kept current on Spark.

Landed JSON pages are checked and walked per pull, their records decoded
against declared schemas, filtered, deduplicated and merged into stored
Parquet or CSV tables by replacing a lookback window.
"""

from .resources import RESOURCES, get_spec
from .session import configure

__all__ = ["RESOURCES", "get_spec", "configure"]
