"""Tables stored as folders of part files, and requests that stay unanswered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from thermocost.functions.expressions import local_to_instant
from thermocost.plans import jobs


def test_instants_do_not_follow_the_session_zone(spark):
    local = spark.sql("select timestamp_ntz'2026-07-01 12:00:00' as t")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Tallinn"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert local.select(F.unix_seconds(local_to_instant(F.col("t"), "Europe/Tallinn"))).first()[0] == 1782896400
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_manifest_and_quarantine(spark, data_dir):
    manifest = jobs.run_location_manifest(spark, f"{data_dir}/sf0.01")
    requested = spark.read.parquet(f"{data_dir}/sf0.01/run_locations.parquet").select("run_id", "location_id").distinct()
    assert manifest.count() == requested.count()
    assert manifest.where("forecasts_complete and not (landed or staged)").isEmpty()
    broken = jobs.quarantine_report(spark, f"{data_dir}/sf0.01")
    assert broken.where("rule = 'not_null:temperature_c' and temperature_c is not null or price_eur_mwh is null").isEmpty()
