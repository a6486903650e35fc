"""Text exports and the snapshot stay small on disk and complete."""

import os

from pyspark.sql import functions as F

from almanac.sources import ingest, roundtrip


def test_exact_text_is_compressed_in_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(roundtrip, "FILE_ROWS", 40)
    rows = spark.range(100).coalesce(1).select("id", (F.col("id") / 7).alias("x"), F.lit(" é\n%0A\t").alias("s"))
    roundtrip.write_exact_csv(rows, f"{tmp_path}/out")
    files = [f for f in os.listdir(tmp_path / "out") if f.startswith("part-")]
    assert len(files) == 3 and all(f.endswith(".csv.gz") for f in files)
    back = roundtrip.read_exact_csv(spark, f"{tmp_path}/out", rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_appending_by_year_keeps_every_row_and_the_setting(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    rows = spark.range(30).coalesce(1).select((F.lit(2020) + F.col("id") % 3).cast("int").alias("year"), "id")
    for _ in range(2):
        ingest._append_by_year(rows, f"{tmp_path}/out")
    back = spark.read.parquet(f"{tmp_path}/out").select("year", "id").collect()
    assert sorted(back) == sorted(2 * rows.collect()) and len(os.listdir(tmp_path / "out" / "year=2021")) > 1
    assert spark.conf.get(name, None) == before
