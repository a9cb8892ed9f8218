"""Full, incremental and bronze loads: marks, retries and reruns."""

import datetime as dt

import pytest

from retailflow.jobs import loads as jobs
from retailflow.plans import loads as plan
from retailflow.plans.reviews import RAW_REVIEW_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in RAW_REVIEW_COLUMNS)
UTC_MARCH_1 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _source(spark, stamps):
    # Review rows with chosen timestamp texts, made up for the test.
    rows = [(str(i), "P", "U", "5", "T", "C", "S", "B", "10.00", "2024-01-01", ts)
            for i, ts in enumerate(stamps)]
    return spark.createDataFrame(rows, SCHEMA)


def test_full_load_types_and_sets_mark(spark, tmp_path):
    src = _source(spark, ["2024-01-01 10:00:00", "2024-03-01T00:00:00Z", None, "yesterday"])
    out = str(tmp_path)
    landed = jobs.review_full_load(spark, "", out=out, source=src)
    assert landed.count() == 4
    assert plan.MarkStore(spark, f"{out}/state").read()[0] == UTC_MARCH_1
    again = jobs.review_full_load(spark, "", out=out, source=src)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, landed.collect()))


def test_incremental_appends_only_newer_rows(spark, tmp_path):
    out = str(tmp_path)
    first = jobs.review_incremental_load(spark, "", out=out, source=_source(
        spark, ["2024-01-01 10:00:00", "2024-01-02 10:00:00", None, "bad"]))
    assert first.count() == 2
    same = jobs.review_incremental_load(spark, "", out=out, source=_source(
        spark, ["2024-01-01 10:00:00", "2024-01-02 10:00:00", None, "bad"]))
    assert same.count() == 0
    later = _source(spark, ["2024-01-01 10:00:00", "2024-01-02 10:00:00", "2024-01-02 09:00:00",
                            "2024-01-05 00:00:00"])
    third = jobs.review_incremental_load(spark, "", out=out, source=later)
    assert [r.review_timestamp for r in third.collect()] == [dt.datetime(2024, 1, 5)]
    assert plan.MarkStore(spark, f"{out}/state").read() == (
        dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc), None)


def test_retry_after_failed_mark_adds_no_duplicates(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    src = _source(spark, ["2024-01-01 10:00:00", "2024-01-02 10:00:00"])
    real_write = plan.MarkStore.write
    calls = []

    def failing_write(self, mark, pending=None):
        calls.append(pending)
        if pending is None:
            raise RuntimeError("lost before the mark advanced")
        return real_write(self, mark, pending)

    monkeypatch.setattr(plan.MarkStore, "write", failing_write)
    with pytest.raises(RuntimeError):
        jobs.review_incremental_load(spark, "", out=out, source=src)
    monkeypatch.setattr(plan.MarkStore, "write", real_write)
    # New data arrives before the retry; the retry still finishes its own range first.
    grown = _source(spark, ["2024-01-01 10:00:00", "2024-01-02 10:00:00", "2024-02-01 00:00:00"])
    retried = jobs.review_incremental_load(spark, "", out=out, source=grown)
    assert retried.count() == 2
    landed = spark.read.parquet(f"{out}/landing/increments/*/*")
    assert landed.count() == 2
    assert jobs.review_incremental_load(spark, "", out=out, source=grown).count() == 1


def test_bronze_runs_never_overwrite(spark, tmp_path):
    src = _source(spark, ["2023-10-01 12:34:56", "2023-10-02 12:34:56"])
    out = str(tmp_path)
    a = jobs.review_bronze_ingest(spark, "", run_id="a", out=out, source=src)
    jobs.review_bronze_ingest(spark, "", run_id="b", out=out, source=src)
    assert a.count() == 2 and a.columns == RAW_REVIEW_COLUMNS
    with pytest.raises(Exception):
        jobs.review_bronze_ingest(spark, "", run_id="a", out=out, source=src)


def test_incremental_bronze_keeps_text(spark, tmp_path):
    out = str(tmp_path)
    src = _source(spark, ["2024-01-01 10:00:00Z", None, "2024-01-03"])
    got = jobs.review_incremental_bronze(spark, "", out=out, source=src)
    assert sorted(r.review_timestamp for r in got.collect()) == ["2024-01-01 10:00:00Z",
                                                                 "2024-01-03"]
    assert jobs.review_incremental_bronze(spark, "", out=out, source=src).count() == 0


def test_empty_state_reads_as_the_epoch(spark, tmp_path):
    assert plan.read_high_water(spark, str(tmp_path / "none")) == plan.EPOCH
    store = plan.MarkStore(spark, str(tmp_path / "state"))
    store.write(dt.datetime(2024, 5, 6, 7, 8, 9, 123456, tzinfo=dt.timezone.utc),
                dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    assert store.read() == (dt.datetime(2024, 5, 6, 7, 8, 9, 123456, tzinfo=dt.timezone.utc),
                            dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))


def test_backfill_appends_what_loads_missed(spark, tmp_path):
    out = str(tmp_path)
    arrived = ["2024-01-03 10:00:00", None, "2024-01-01 10:00:00"]
    jobs.review_incremental_load(spark, "", out=out, source=_source(spark, arrived))
    # Late rows, one of them twice, and one without a readable time.
    arrived += ["2024-01-02 10:00:00", "2024-01-04 10:00:00", "soon"]
    source = _source(spark, arrived).union(_source(spark, arrived).filter("review_id = 3"))
    jobs.review_incremental_load(spark, "", out=out, source=source)
    newer = source.union(_source(spark, ["2025-01-01 00:00:00"]))  # not loaded yet, so not missed
    missed = jobs.review_backfill(spark, "", out, newer)
    assert sorted(r.review_id for r in missed.collect()) == ["1", "3", "3", "5"]
    assert jobs.review_backfill(spark, "", out, newer).count() == 0
    landed = plan.landed_rows(spark, f"{out}/landing")
    assert sorted(map(str, landed.collect())) == sorted(map(str, plan.normalize_temporal(source).collect()))
    jobs.review_incremental_load(spark, "", out=out, source=newer)
    assert plan.landed_rows(spark, f"{out}/landing").count() == newer.count()


def test_backfill_before_any_load_takes_rows_without_time(spark, tmp_path):
    missed = jobs.review_backfill(spark, "", str(tmp_path), _source(spark, ["2024-01-01 10:00:00", None]))
    assert [r.review_id for r in missed.collect()] == ["1"]
