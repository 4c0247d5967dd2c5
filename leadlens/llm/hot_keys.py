"""Joins in which a few keys hold a large part of all rows, or in which few rows find a partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, partners: DataFrame, key: str, count: str = "count", share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with the only row that ``partners`` has for their key.

    ``count`` tells how many rows have the key.  Fewer than ``share`` keys can
    hold more than that part of all rows each; their partners are broadcast,
    so their rows stay where they are.  All other rows meet theirs in an
    ordinary join.  Rows with a null key are left out.
    """
    total = partners.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    heavy = F.col(count) * share > total
    common = F.broadcast(partners.where(heavy).drop(count))
    rest = rows.join(common.select(key), key, "left_anti").join(partners.where(~heavy).drop(count), key)
    return rows.join(common, key).unionByName(rest)


def with_likely_partner(rows: DataFrame, partners: DataFrame, key: str, chunks: int = 2048) -> DataFrame:
    """``rows`` without most of those whose key ``partners`` lacks, so that a join exchanges little else.

    Keys are marked by hash in ``chunks`` bitmaps of 4 KB, whatever the number
    of partners.  No row with a partner is left out.
    """
    place = F.pmod(F.xxhash64(key), F.lit(chunks * 32768)) + 1
    marks = partners.groupBy(F.bitmap_bucket_number(place).alias("_chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumn("_chunk", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_chunk")
    return placed.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)
