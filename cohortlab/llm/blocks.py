"""Blocks of consecutive document ids, the unit in which texts are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_shift(docs: DataFrame, id_column: str = "doc_id", per_block: int = 512) -> int:
    """How many low bits to drop from ids so that a block holds about ``per_block`` documents.

    Only the id column is read. Evenly spread ids give even blocks, dense or sparse. Where ids are crowded, the
    fullest block decides, so that no block holds more than four times as many; blocks elsewhere are then smaller.
    """
    ids = F.col(id_column).cast("long")
    n, low, high = docs.agg(F.count(ids), F.min(ids), F.max(ids)).first()
    shift = 0 if not n else max(0, ((high - low + 1) * per_block // n).bit_length() - 1)
    while shift:
        fullest = docs.where(ids.isNotNull()).groupBy(F.shiftright(ids, shift)).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
        if fullest <= 4 * per_block:
            break
        shift = max(0, shift + 1 - (fullest // per_block).bit_length())
    return shift


def block_of(key: Column, shift: int) -> Column:
    return F.shiftright(key, shift)
