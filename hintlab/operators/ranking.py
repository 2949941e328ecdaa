"""Distributed row numbers.

``row_number()`` over one large group sorts all of it in one task. ``global_rank`` sorts
ranges of the order instead, as many as the data fill, and adds to each row's place in its
range the number of rows in earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hintlab.session import stored


def global_rank(
    df: DataFrame, order: Sequence[str], name: str = "rank", by: Sequence[str] = (), size: str | None = None
) -> DataFrame:
    """Adds a 1-based ``name``: the row's position in ascending ``order``, within ``by`` if given.

    NULLs sort first. ``order`` must be a total order on the rows of a group; ties get
    distinct positions. ``size`` names a column for the number of rows in the group.
    The sorted rows are written to the shared folder once, which fixes their places.
    """
    key = [F.col(c).asc_nulls_first() for c in (*by, *order)]
    # The id counts up within a partition and holds the partition's number above bit 33.
    placed = df.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("_at", F.monotonically_increasing_id())
    placed = stored(placed, "ranked").withColumn("_range", F.shiftright("_at", 33))
    runs = placed.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    group = Window.partitionBy(*by)
    offsets = runs.select(
        *(F.col(c).alias(f"_by_{c}") for c in by),
        F.col("_range").alias("_of"),
        (F.sum("_n").over(group.orderBy("_range")) - F.col("_n") - F.col("_first") + 1).alias("_offset"),
        F.sum("_n").over(group).alias("_size"),
    )
    same = F.col("_range") == F.col("_of")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    added = {name: (F.col("_offset") + F.col("_at")).cast("long")} | ({size: F.col("_size")} if size else {})
    return placed.join(offsets, same).withColumns(added).select(*df.columns, *added)
