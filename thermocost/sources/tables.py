"""Scans of the input tables with their declared schemas.

A root folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Reads never infer a schema; columns a query does not use are pruned by Catalyst
and its filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan input table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


class Inputs:
    """Lazy handles on the input tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register every input table under ``root`` as a temporary view of its name.

    Lets SQL users query the inputs (``spark.sql("select ... from run_ledger")``)
    with the declared schemas. Returns the registered names.
    """
    for name in schemas.INPUTS:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(schemas.INPUTS)
