"""Sets of whole numbers as bitmaps, small enough to send to every task where the numbers themselves are not.

Telling which rows of a wide table belong to such a set then moves none of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A bitmap covers 2 to this power neighbouring numbers.
_POWER = 15


def with_membership(rows: DataFrame, members: DataFrame, number: Column, out: str, *by: str) -> DataFrame:
    """Add whether ``number`` occurs in ``members`` under equal ``by`` columns, as the boolean ``out``.

    ``number`` is a ``bigint`` expression over columns that both have. Takes a bit per number where the numbers lie
    close together, as offsets do, and at most 4 KB per member where they do not. Null numbers are in no set.
    """
    place = number.bitwiseAND((1 << _POWER) - 1)
    bitmaps = members.where(number.isNotNull()).groupBy(
        *[F.col(c).alias(f"_{c}") for c in by], F.shiftright(number, _POWER).alias("_stretch")
    ).agg(F.bitmap_construct_agg(place).alias("_bits"))
    same = F.shiftright(number, _POWER) == F.col("_stretch")
    for c in by:
        same &= F.col(c) == F.col(f"_{c}")
    byte = F.substring("_bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(7).cast("int"))
    return rows.join(F.broadcast(bitmaps), same, "left").select(
        *[rows[c] for c in rows.columns], F.coalesce(bit == 1, F.lit(False)).alias(out))
