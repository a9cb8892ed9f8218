"""Table reading, versioned outputs and the command-line runner."""

import os

from retailflow.__main__ import main
from retailflow.sources import tables
from retailflow.sources.files import read_latest_parquet, replace_parquet
from tests.support import scale_dir


def test_unsplittable_table_is_spread_only_when_large(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    spark.range(50000).selectExpr("id", "repeat('x', 40) AS pad").coalesce(1) \
        .write.parquet(os.path.join(root, "big.parquet"))
    spark.range(10).coalesce(1).write.parquet(os.path.join(root, "small.parquet"))
    monkeypatch.setattr(tables, "REBALANCE_BYTES", 1000)
    monkeypatch.setattr(tables, "REBALANCE_BYTES_PER_PARTITION", 1000)
    big = tables.read_table(spark, root, "big")
    assert big.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert big.count() == 50000
    monkeypatch.setattr(tables, "REBALANCE_BYTES", 1 << 30)
    assert tables.read_table(spark, root, "big").rdd.getNumPartitions() == 1
    assert tables.read_table(spark, root, "small").count() == 10


def test_replaced_output_reads_the_newest_version(spark, tmp_path):
    out = str(tmp_path / "table")
    replace_parquet(spark.range(3), out)
    replace_parquet(spark.range(5), out)
    assert read_latest_parquet(spark, out).count() == 5
    assert len([p for p in os.listdir(out) if p.startswith("version=")]) == 2


def test_command_line_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "result")
    main(["loyalty.days_visited", scale_dir("0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_csv_upload_round_trips_awkward_text(spark, tmp_path):
    from retailflow.jobs.loads import csv_to_table
    from retailflow.sources.files import write_csv
    from retailflow.sources.jdbc import TableSink
    # Awkward review texts, made up for the test: commas, quotes, line breaks,
    # padding, empty strings and NULLs.
    rows = [("1", "a, b", 'say "hi"'), ("2", "", None), ("3", "  padded  ", "line\nbreak"),
            ("R-4", None, "é 😀"), ("5", "\\", "tab\there")]
    df = spark.createDataFrame(rows, "review_id string, product_name string, review_text string")
    upload = str(tmp_path / "upload")
    write_csv(df, upload)
    table = csv_to_table(spark, upload, TableSink.warehouse(str(tmp_path / "db")), "reviews")
    assert sorted(map(tuple, table.collect()), key=str) == sorted(rows, key=str)


def test_csv_keeps_the_null_marker_as_text_and_takes_more_rows(spark, tmp_path):
    from retailflow.sources.files import append_csv, read_csv_raw, read_csv_typed, write_csv
    # Texts that look like the marker for NULL, made up for the test.
    rows = [("1", "\\N"), ("2", "\\\\N"), ("3", None), ("4", "\\N\n"), ("5", "a\\N")]
    path = str(tmp_path / "texts")
    write_csv(spark.createDataFrame(rows[:3], "id string, text string"), path)
    append_csv(spark.createDataFrame(rows[3:], "id string, text string"), path)
    assert sorted(map(tuple, read_csv_raw(spark, path).collect())) == rows
    typed = read_csv_typed(spark, path, "id int, text string")
    assert sorted(map(tuple, typed.collect())) == [(int(i), text) for i, text in rows]


def test_csv_without_line_breaks_can_be_split(spark, tmp_path):
    from retailflow.sources.files import read_csv_raw, write_csv
    path = str(tmp_path / "numbers")
    write_csv(spark.range(1000).selectExpr("cast(id AS string) AS id").coalesce(1), path)
    assert read_csv_raw(spark, path, multi_line=False).distinct().count() == 1000


def test_star_tables_are_read_back(spark, tmp_path):
    from retailflow.sources.files import read_star, write_parquet
    paths = {name: str(tmp_path / name) for name in ("fact_reviews", "dim_date")}
    for rows, path in enumerate(paths.values(), 1):
        write_parquet(spark.range(rows), path)
    assert {name: df.count() for name, df in read_star(spark, paths).items()} == {
        "fact_reviews": 1, "dim_date": 2}


def test_folder_tables_have_the_declared_types(spark, tmp_path):
    from retailflow.sources.jdbc import TableSink
    sink = TableSink.warehouse(str(tmp_path))
    sink.write(spark.range(2), "t", "id STRING")
    assert sink.read(spark, "t").schema.simpleString() == "struct<id:string>"
