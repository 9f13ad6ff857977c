"""Input rows that pass through a job unchanged, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one named ``row``, beside which working columns are free to have any name."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
