"""A prefilter of fixed size for joins that keep few rows of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 1 << 18


def likely_members(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Drop most rows whose long column ``key`` is not among that of ``members``.

    Members set one of 64 x GROUPS bits by their key. That table has at most
    GROUPS rows of 12 bytes whatever the data, so it may go to all executors,
    and large columns of the dropped rows are never shuffled. A join must still
    decide: some others pass, and the more members there are the more.
    """
    scattered = F.xxhash64(key)
    group, bit = F.pmod(scattered, F.lit(GROUPS)).cast("int"), F.pmod(F.shiftright(scattered, 32), F.lit(64)).cast("int")
    flag = F.expr("shiftleft(1L, member_bit)")
    bits = (members.select(group.alias("member_group"), bit.alias("member_bit"))
            .groupBy("member_group").agg(F.bit_or(flag).alias("member_bits")))
    return rows.join(F.broadcast(bits), (group == F.col("member_group")) & (F.getbit("member_bits", bit) == 1), "left_semi")
