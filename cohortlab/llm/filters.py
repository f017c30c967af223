"""Drops documents by key, and keeps their other columns out of the way of an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import document_key
from cohortlab.session import materialize

BROADCAST_ROWS = 500_000


def drop_documents(docs: DataFrame, keys: DataFrame, *by: Column) -> DataFrame:
    """``docs`` without the rows for which the values of ``by`` are a row of ``keys``.

    ``by`` is the document key if not given. Where ids repeat with different texts, a hash of the text tells them apart.

    The keys are counted first. Up to ``BROADCAST_ROWS`` of them go to every task, so that texts stay where they
    are; more are joined by a shuffle.
    """
    by = by or (document_key(),)
    names = [f"_dropped{i}" for i in range(len(by))]
    keys = materialize(keys.toDF(*names).distinct())
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    return docs.join(keys, [value == keys[name] for value, name in zip(by, names, strict=True)], "left_anti")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one column ``others``, where no name can clash with an operator's results."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used] or [F.lit(None).cast("int").alias("none")]
    return docs.select(*used, F.struct(*others).alias("others"))


def bring_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` in their order, those that :func:`set_aside` put away among them."""
    held = docs.schema["others"].dataType.names
    return docs.select(*[F.col("others").getField(c).alias(c) if c in held else F.col(c) for c in columns])
