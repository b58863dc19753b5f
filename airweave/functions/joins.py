"""How joins against dimension tables are sized.

Dimension sides (nodes, sensor versions, the datastream catalogue, one node's
version history) are joined without a broadcast hint. Spark then broadcasts a
side only behind two size checks: at planning time when its estimated size
(from the Parquet files it scans) is under
``spark.sql.autoBroadcastJoinThreshold``, and at run time when adaptive
execution measures the materialised side under
``spark.sql.adaptive.autoBroadcastJoinThreshold``. Beyond those bounds the join
stays a shuffle join, where adaptive skew handling splits oversized partitions
(a hot node's packets). Explicit ``broadcast`` hints are kept only for frames
whose size is bounded by construction, such as one row per partition or per
fetch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes, that either check lets Spark broadcast.
BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024


def without_keys(rows: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose ``key`` is not in ``existing``; null key columns are equal to each other."""
    other = existing.select(*[F.col(name).alias(f"existing_{name}") for name in key])
    same = reduce(lambda a, b: a & b, (F.col(name).eqNullSafe(F.col(f"existing_{name}")) for name in key))
    return rows.join(other, same, "left_anti")
