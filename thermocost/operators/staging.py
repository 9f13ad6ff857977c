"""Current staging: the load log reduced to one row per run, location and hour.

The log may reload a key (a later ``load_seq`` with other values or NULLs) and
may deliver a row twice. Measured values come from the latest load, even when
NULL; the name and coordinates from the first. The rows of a run and location are
brought together first and then aggregated on the natural key. Neighbours in the
log stay neighbours in the shuffle, where they compress well, and what follows by
run and location needs no shuffle of its own. The reduction is associative: reducing partial
results again (``first_seq``/``last_seq`` carried along) gives the same rows,
which is what the incremental and streaming jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import STAGING, WEATHER_HOURLY_RAW, columns

KEY = ["run_id", "location_id", "forecast_time"]
PLACE = ["run_id", "location_id"]
MEASURED = ["temperature_c", "price_eur_mwh", "fetched_at", "source_url"]
DESCRIPTIVE = ["location_name", "latitude", "longitude"]


def as_partial(raw: DataFrame) -> DataFrame:
    """Load-log rows in the mergeable form (each row its own first and last load)."""
    return raw.select(*columns(STAGING), F.col("load_seq").alias("first_seq"), F.col("load_seq").alias("last_seq"))


def merge_partials(
    partial: DataFrame,
    descriptive: list[str] | None = None,
    measured: list[str] | None = None,
) -> DataFrame:
    """Reduce mergeable rows per key; input and output have the same columns.

    One ``max_by``/``min_by`` per column (not over a struct) keeps the buffers
    fixed-width where the columns are, so Spark plans a hash aggregation, and a
    query that needs only some columns prunes the others out of the aggregate.
    Rows with equal ``load_seq`` are identical, so the per-column picks agree.
    ``descriptive`` and ``measured`` choose a subset of the value columns (for
    example only the measured values a mart needs); the default is all.
    """
    descriptive = DESCRIPTIVE if descriptive is None else descriptive
    measured = MEASURED if measured is None else measured
    return partial.groupBy(*KEY).agg(
        *[F.min_by(c, "first_seq").alias(c) for c in descriptive],
        *[F.max_by(c, "last_seq").alias(c) for c in measured],
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    ).select(*[c for c in columns(STAGING) if c in KEY or c in descriptive or c in measured], "first_seq", "last_seq")


TASK_ROWS = 500_000  # rows that a task sorts in memory with all their texts


def upsert_staging(raw: DataFrame, together: list[str] = PLACE, rows: int | None = None) -> DataFrame:
    """Current staging rows from the load log (one per natural key).

    Rows that agree in ``together``, a part of the key, end up in one task; a
    caller who joins by run next may name the run alone. With all columns the
    reduction sorts rows that are many times larger than they are when shuffled, by
    which Spark sizes its tasks; given the number of ``rows``, no task gets more than it can hold.
    """
    tasks = [] if rows is None else [max(1, -(-rows // TASK_ROWS))]
    return merge_partials(as_partial(raw.repartition(*tasks, *together))).select(*columns(STAGING))


def conform_schema(df: DataFrame, schema: T.StructType = WEATHER_HOURLY_RAW) -> DataFrame:
    """Bring an older layout to ``schema``: missing columns become typed NULLs.

    Present columns keep their values (cast to the declared type), columns are
    put in the declared order and extra columns are dropped. Idempotent.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


NOT_NULL_COLUMNS = [
    "run_id",
    "location_id",
    "location_name",
    "latitude",
    "longitude",
    "forecast_time",
    "fetched_at",
    "source_url",
]


def constraint_violations(raw: DataFrame, ledger: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per staging rule with its violation count; any count > 0 blocks a write.

    ``raw`` is read once. Its rows are counted by natural key, the keys by run and
    location, and only those few rows look up their run and location.
    """
    other = [c for c in NOT_NULL_COLUMNS if c not in KEY]
    missing = raw.select(*KEY, *[F.col(c).isNull().alias(c) for c in other]).repartition(*PLACE)
    keys = missing.groupBy(*KEY).agg(F.count("*").alias("rows"), *[F.count_if(c).alias(c) for c in other])
    nulls = [F.sum(c).alias(c) for c in other] + [F.sum(F.when(F.col("forecast_time").isNull(), F.col("rows"))).alias("forecast_time")]
    pairs = keys.groupBy("run_id", "location_id").agg(F.sum("rows").alias("rows"), F.count_if(F.col("rows") > 1).alias("primary_key"), *nulls)
    known_runs = ledger.select("run_id").distinct().withColumn("_run", F.lit(True))
    known_locations = dim.select("location_id").distinct().withColumn("_location", F.lit(True))
    found = pairs.join(known_runs, "run_id", "left").join(known_locations, "location_id", "left")

    def rows_without(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNull(), F.col("rows")))

    counts = {f"not_null:{c}": rows_without(c) if c in ("run_id", "location_id") else F.sum(c) for c in NOT_NULL_COLUMNS}
    counts |= {"primary_key": F.sum("primary_key"), "foreign_key_run": rows_without("_run"), "foreign_key_location": rows_without("_location")}
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.coalesce(n, F.lit(0)).cast("bigint").alias("violations")) for rule, n in counts.items()])
    return found.agg(rules.alias("rules")).select(F.inline("rules"))


def set_aside(current: DataFrame, dim: DataFrame) -> DataFrame:
    """Priced staging rows that cannot be scored, once for each rule they break."""
    known = dim.select("location_id").distinct().withColumn("_known", F.lit(True))
    rules = F.array_compact(
        F.array(
            F.when(F.col("forecast_time").isNull(), F.lit("not_null:forecast_time")),
            F.when(F.col("temperature_c").isNull(), F.lit("not_null:temperature_c")),
            F.when(F.col("_known").isNull(), F.lit("foreign_key_location")),
        )
    )
    rows = current.where(F.col("price_eur_mwh").isNotNull()).join(known, "location_id", "left").withColumn("rule", F.explode(rules))
    return rows.select("run_id", "location_id", "forecast_time", "rule", "location_name", "temperature_c", "price_eur_mwh", "fetched_at", "source_url")
