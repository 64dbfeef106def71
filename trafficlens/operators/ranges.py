"""Addresses as the fewest network ranges that hold exactly them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.sequence import global_rank

_BYTE = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Four decimal numbers from 0 to 255 without leading zeros.
IPV4 = rf"\A{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}\z"


def ipv4_number(address: Column) -> Column:
    """An IPv4 address as a number, null for any other text."""
    parts = [F.regexp_extract(address, IPV4, k).try_cast("bigint") for k in range(1, 5)]
    return reduce(lambda number, part: number * 256 + part, parts)


def dotted(number: Column) -> Column:
    return F.concat_ws(".", *(F.shiftright(number, 8 * k).bitwiseAND(F.lit(255)).cast("string") for k in (3, 2, 1, 0)))


def smallest_ranges(addresses: DataFrame) -> DataFrame:
    """cidr and addresses (how many) for the smallest set of ranges that holds each IPv4 address and no other.

    ``addresses`` has source_ip. Spaces around it don't count, nor do nulls, empty texts and repeats. Any other text,
    IPv6 addresses included, is a row of its own with null ``addresses``.

    Addresses without a gap keep the same difference to their rank, which gives the runs. A run from ``low`` up to
    ``high`` holds, of the ranges of 2**k addresses, at most one at either end that isn't part of a larger one.
    """
    texts = addresses.select(F.btrim("source_ip", F.lit(" ")).alias("cidr")).where("cidr <> ''").distinct()
    texts = texts.withColumn("number", ipv4_number(F.col("cidr")))
    ranked = global_rank(texts.where("number IS NOT NULL").select("number"), [F.col("number")])
    runs = ranked.groupBy(F.col("number") - F.col("rank")).agg(F.min("number").alias("low"), (F.max("number") + 1).alias("high"))

    size = F.pow(F.lit(2), F.col("k")).cast("bigint")
    levels = runs.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(32)))).withColumn("size", size)
    levels = levels.select("k", "size", F.ceil(F.col("low") / F.col("size")).alias("first"), F.floor(F.col("high") / F.col("size")).alias("end")).where("first < end")
    at_ends = F.array_distinct(F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("end") % 2 == 1, F.col("end") - 1)))
    ranges = levels.select("k", "size", F.explode(F.array_compact(at_ends)).alias("place"))
    cidr = F.concat(dotted(F.col("place") * F.col("size")), F.lit("/"), (32 - F.col("k")).cast("string"))
    others = texts.where("number IS NULL").select("cidr", F.lit(None).cast("bigint").alias("addresses"))
    return ranges.select(cidr.alias("cidr"), F.col("size").alias("addresses")).unionByName(others)
