"""Cut large groups into blocks, so that no task gets a whole one.

Rows of a group that must all meet are dealt into blocks of bounded size, and
every pair of blocks is compared in a task of its own. A group within the bound
is one block, compared with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_blocks(rows: DataFrame, members: Column, by: Column, limit: int) -> DataFrame:
    """Add ``block`` (the row's own), ``left`` and ``right`` (the blocks that meet).

    ``members`` is the size of the row's group. A row is repeated once for each
    block of its group; left <= right.
    """
    count = F.ceil(members / limit).cast("int")
    dealt = rows.withColumn("_blocks", count).withColumn("block", F.pmod(F.xxhash64(by), F.col("_blocks")).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return met.select(
        "*", F.least("block", "_other").alias("left"), F.greatest("block", "_other").alias("right")
    ).drop("_blocks", "_other")
