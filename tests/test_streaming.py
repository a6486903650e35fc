"""Streaming monthly totals: late rows update their month, and a restart counts no file twice."""

import datetime
import math

from pyspark.sql import functions as F

from almanac.sources.tables import ARRIVALS_SCHEMA
from almanac.streaming import monthly_totals


def _row(year, month, mode, travellers, source):
    return (
        year, month, "m", mode, "p", "c", "r", "1", "t", "g", "rg", "Turista", travellers, source,
        datetime.datetime(2024, 1, 1),
    )


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, ARRIVALS_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _totals(df):
    out = {}
    for r in df.collect():
        out[(r["month"], r["entry_mode"])] = (r["travellers_total"], r["rows"])
    return out


def test_late_rows_and_restart(spark, tmp_path):
    landing, checkpoint, table = (str(tmp_path / n) for n in ("landing", "checkpoint", "totals"))
    # Made-up arrival rows and file names for the test, with a repeat, a NaN and a NULL.
    first = [
        _row(2020, 1, "Aérea", 10.0, "a.xlsx"),
        _row(2020, 1, "Aérea", 10.0, "a.xlsx"),
        _row(2020, 2, "Terrestre", float("nan"), "a.xlsx"),
    ]
    second = [_row(2020, 2, "Aérea", None, "b.xlsx"), _row(2020, 3, "Aérea", -2.5, "b.xlsx")]
    # A later file carrying a row for a month already counted, and a mode seen only now.
    late = [_row(2020, 1, "Aérea", 5.0, "c.xlsx"), _row(2020, 1, None, 1.0, "c.xlsx")]
    _land(spark, landing, "00000", first)
    _land(spark, landing, "00001", second)
    got = _totals(monthly_totals.run(spark, f"{landing}/*", ARRIVALS_SCHEMA, checkpoint, table))
    jan, feb, mar = (datetime.date(2020, m, 1) for m in (1, 2, 3))
    assert got[(jan, "Aérea")] == (20.0, 2)
    assert got[(feb, "Terrestre")] == (0.0, 1)
    assert got[(feb, "Aérea")] == (0.0, 1)
    assert got[(mar, "Aérea")] == (-2.5, 1)

    # Restart on the same checkpoint and table after another file lands.
    _land(spark, landing, "00002", late)
    got = _totals(monthly_totals.run(spark, f"{landing}/*", ARRIVALS_SCHEMA, checkpoint, table))
    assert got[(jan, "Aérea")] == (25.0, 3)
    assert got[(jan, None)] == (1.0, 1)
    assert got[(mar, "Aérea")] == (-2.5, 1)

    whole = spark.createDataFrame(first + second + late, ARRIVALS_SCHEMA)
    want = _totals(
        whole.groupBy(F.make_date("year", "month_no", F.lit(1)).alias("month"), "entry_mode").agg(
            F.coalesce(F.sum(F.when(~F.isnan("travellers"), F.col("travellers"))), F.lit(0.0)).alias(
                "travellers_total"
            ),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    assert set(got) == set(want)
    for k, (total, rows) in want.items():
        assert math.isclose(got[k][0], total) and got[k][1] == rows, k

    # A rerun with nothing new changes nothing.
    again = _totals(monthly_totals.run(spark, f"{landing}/*", ARRIVALS_SCHEMA, checkpoint, table))
    assert again == got


def test_readers_keep_each_groups_latest_batch_and_ignore_replays(spark, tmp_path):
    table = str(tmp_path / "totals")
    jan, feb = datetime.date(2020, 1, 1), datetime.date(2020, 2, 1)
    schema = "month date, entry_mode string, travellers_total double, rows long, batch_id long"
    # Made-up result rows: batch 1 is written twice, as a replayed batch would be.
    batches = [
        [(jan, "Aérea", 10.0, 1, 0), (feb, "Aérea", 3.0, 1, 0)],
        [(jan, "Aérea", 15.0, 2, 1)],
        [(jan, "Aérea", 15.0, 2, 1)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(table)
    got = _totals(monthly_totals.current_totals(spark, table))
    assert got == {(jan, "Aérea"): (15.0, 2), (feb, "Aérea"): (3.0, 1)}
