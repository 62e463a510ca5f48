"""Results that must not depend on the session's time zone, nor on caps."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from duosync.functions.canonical import value_text
from duosync.operators import volume
from duosync.operators.apply import pk_display


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_times_read_alike_in_every_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # In New York the clock skips from 02:00 to 03:00 on this day.
        times = spark.sql("SELECT explode(array(timestamp_ntz'2024-03-10 02:30:00', timestamp_ntz'2024-03-10 03:30:00.5')) AS t")
        texts = [r[0] for r in times.select(value_text(F.col("t"), times.schema["t"].dataType)).collect()]
        assert texts == ["2024-03-10 02:30:00.000000", "2024-03-10 03:30:00.500000"]
        instant = spark.sql("SELECT timestamp'2024-03-10 12:00:00.25+00:00' AS t")
        assert instant.select(value_text(F.col("t"), instant.schema["t"].dataType)).first()[0] == "2024-03-10 12:00:00.250000"
        tables = spark.sql("SELECT explode(array('A', 'B')) AS side, timestamp_ntz'2025-12-02 00:00:00' AS last_analyzed")
        assert volume.stats_freshness(tables, datetime(2026, 1, 1), 720).first().accepted
        assert not volume.stats_freshness(tables, datetime(2026, 1, 1, 0, 0, 1), 720).first().accepted
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_gap_percentages_are_rounded_once(spark):
    counts = spark.createDataFrame([("t", 2_000_000_001, 1_999_900_001), ("u", 200, 199), ("v", 0, 0), ("w", 8, 7)], "table_name string, rows_a long, rows_b long")
    assert {r.table_name: r.diff_pct for r in volume.gap_rows(counts).collect()} == {"t": 0.0, "u": 0.5, "v": None, "w": 12.5}


def test_long_keys_stay_apart(spark):
    keys = spark.createDataFrame([("k" * 5000 + "1",), ("k" * 5000 + "2",)], "id string")
    assert keys.select(pk_display(keys, ["id"])).distinct().count() == 2
