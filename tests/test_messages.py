"""Review message codec and run metrics."""

import pytest

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from retailflow.functions.messages import decode_messages
from retailflow.plans import messages as plan

RECORDS = "msg_offset long, topic_partition int, value string, produced_at timestamp, " \
          "consumed_at timestamp"
T0 = dt.datetime(2025, 1, 1, 10, 5, tzinfo=dt.timezone.utc)
GOOD = '{"product_id":7,"user_id":3,"date_id":20250101,"rating":4,' \
       '"review_text":"It\'s fine, déjà vu 😀","review_timestamp":"2025-01-01 10:05:00.123"}'
# Malformed messages, made up for the test.
BAD = ["not json", "", '{"product_id":7', "{}", "[1,2]",
       '{"product_id":7,"user_id":3,"date_id":20250101,"review_text":"x","review_timestamp":"t"}',
       '{"product_id":7,"user_id":3,"date_id":20250101,"rating":"4","review_text":"x",'
       '"review_timestamp":"t"}',
       '{"product_id":7,"user_id":3,"date_id":20250101,"rating":4.0,"review_text":"x",'
       '"review_timestamp":"t"}',
       '{"product_id":7,"user_id":3,"date_id":20250101,"rating":null,"review_text":"x",'
       '"review_timestamp":"t"}',
       '{"product_id":7,"user_id":3,"date_id":20250101,"rating":4,"review_text":5,'
       '"review_timestamp":"t"}',
       '{"product_id":99999999999999999999,"user_id":3,"date_id":1,"rating":4,'
       '"review_text":"x","review_timestamp":"t"}']


def _records(spark, values):
    return spark.createDataFrame([(i, i % 4, v, T0, T0) for i, v in enumerate(values)], RECORDS)


def test_decode_all_or_nothing(spark):
    extra = ' {"rating":-3,"extra":[1],"product_id":1,"user_id":2,"date_id":3,' \
            '"review_text":"","review_timestamp":""} '
    df = _records(spark, [GOOD, None, extra] + BAD)
    rows = plan.decode_reviews(df).orderBy("msg_offset").collect()
    assert (rows[0].product_id, rows[0].rating, rows[0].review_text) == (
        7, 4, "It's fine, déjà vu 😀")
    assert (rows[2].product_id, rows[2].rating) == (1, -3)
    for r in [rows[1]] + rows[3:]:
        assert (r.product_id, r.user_id, r.date_id, r.rating, r.review_text,
                r.review_timestamp) == (0, 0, 0, 0, "", "")
    flagged = decode_messages(df.select("value"), status="ok").collect()
    assert [r.ok for r in flagged] == [True, False, True] + [False] * len(BAD)


def test_encode_then_decode_returns_the_fields(spark):
    facts = spark.createDataFrame(
        [(5, 6, 0, 3, 'quote " backslash \\ newline \n tab \t é', dt.datetime(
            2024, 2, 29, 23, 59, 58, 123456, tzinfo=dt.timezone.utc))],
        "product_id long, user_id long, date_id long, rating int, review_text string, "
        "review_timestamp timestamp")
    encoded = plan.encode_reviews(facts)
    value = encoded.first().value
    assert " " not in value.split('"review_text"')[0]
    assert list(json.loads(value)) == ["product_id", "user_id", "date_id", "rating",
                                       "review_text", "review_timestamp"]
    decoded = decode_messages(encoded).first()
    assert (decoded.product_id, decoded.user_id, decoded.date_id, decoded.rating) == (
        5, 6, 20240229, 3)
    assert decoded.review_text == 'quote " backslash \\ newline \n tab \t é'
    assert decoded.review_timestamp == "2024-02-29T23:59:58.123456"


def test_wide_message_reads_back(spark):
    rows = spark.createDataFrame(
        [(1, 2, 3, 4, "t", dt.datetime(2024, 1, 1, 12, 0, 0, 999000, tzinfo=dt.timezone.utc),
          "P", None, "U", "C", "S", dt.date(2024, 1, 1), 2024, 1, 1, 99.5)],
        "product_id long, user_id long, date_id long, rating int, review_text string, "
        "review_timestamp timestamp, product_name string, product_brand string, "
        "user_name string, user_city string, user_state string, review_date date, year int, "
        "month int, day int, product_price double")
    value = plan.encode_wide_reviews(rows).first().value
    msg = json.loads(bytes(value).decode("utf-8"))
    assert msg["product_id"] == "1" and msg["date_id"] == "3" and msg["product_brand"] is None
    assert msg["review_timestamp"] == "2024-01-01T12:00:00" and msg["product_price"] == 99.5


def _runs(spark):
    producer = spark.createDataFrame([
        ("r1", ["2025-01-01T10:05:00.100", "2025-01-01 11:05:59.900", "bad"],
         ["1", "5", "n/a"], ["10", None, "30"]),
        ("r2", ["2025-01-01 10:06:00.000"], ["6"], ["12", "40"]),
        ("r3", None, None, None)],
        "run_id string, producer_timestamps array<string>, ratings array<string>, "
        "message_sizes array<string>")
    consumer = spark.createDataFrame([
        ("r1", ["2025-01-01 10:05:02.000"], ["2.0"]), ("r2", ["x", "y"], ["1.5", "n/a"])],
        "run_id string, consumer_timestamps array<string>, time_lags array<string>")
    return producer, consumer


def test_message_metrics_and_timeline(spark):
    producer, consumer = _runs(spark)
    metrics = {(r.run_id, r.message_index): (r.produced_at, r.rating, r.message_size)
               for r in plan.message_metrics(producer).collect()}
    assert metrics[("r1", 0)] == (dt.datetime(2025, 1, 1, 10, 5, 0, 100000), 1, 10)
    assert metrics[("r1", 2)] == (None, None, 30)
    assert metrics[("r2", 1)] == (None, None, 40)
    assert len(metrics) == 5
    timeline = {(r.run_id, r.message_index): (r.consumed_at, r.lag_seconds)
                for r in plan.message_timeline(producer, consumer).collect()}
    assert timeline[("r1", 0)] == (dt.datetime(2025, 1, 1, 10, 5, 2), 2.0)
    assert timeline[("r1", 1)] == (None, None)
    assert timeline[("r2", 0)] == (None, 1.5)
    by_minute = {r.minute: r.avg_rating for r in
                 plan.rating_by_minute(plan.message_metrics(producer)).collect()}
    assert by_minute == {5: 3.0, 6: 6.0}
    hist = {r.bin_start: (r.bin_end, r.message_count)
            for r in plan.rating_histogram(plan.message_metrics(producer)).collect()}
    assert hist == {1: (2, 1), 2: (3, 0), 3: (4, 0), 4: (5, 0), 5: (6, 2)}
    lags = {r.run_id: (r.consumed_count, r.mean_lag, r.max_lag)
            for r in plan.lag_summary(consumer).collect()}
    assert lags == {"r1": (1, 2.0, 2.0), "r2": (1, 1.5, 1.5)}


def test_box_stats_brute_force(spark):
    rng = np.random.default_rng(1)
    values = [int(v) for v in rng.integers(5, 60, 200)] + [400, 500, 1]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "message_size int")
    row = plan.box_stats(df).first()
    arr = np.array(values, dtype=float)
    q1, med, q3 = np.quantile(arr, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (row.q1, row.median, row.q3) == (q1, med, q3)
    assert row.lower_whisker == arr[arr >= lo].min() and row.upper_whisker == arr[arr <= hi].max()
    assert row.outlier_count == int(((arr < lo) | (arr > hi)).sum())
    empty = plan.box_stats(df.filter(F.lit(False))).first()
    assert empty.q1 is None and empty.outlier_count == 0


def test_approx_quartiles_rank_error(spark):
    values = list(range(1, 5001))
    df = spark.createDataFrame([(v,) for v in values], "message_size int")
    row = plan.approx_quartiles(df).first()
    for got, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        assert abs(got - p * len(values)) <= 0.01 * len(values)


def test_metric_documents_from_json(spark, tmp_path):
    from retailflow.sources.files import read_metrics_json
    path = tmp_path / "run.json"
    path.write_text(json.dumps({"run_id": "r9", "producer_timestamps": ["2025-01-01 00:00:01.5"],
                                "ratings": ["3"], "message_sizes": ["17"]}))
    docs = read_metrics_json(spark, str(path))
    row = plan.message_metrics(docs).first()
    assert (row.run_id, row.rating, row.message_size) == ("r9", 3, 17)


@pytest.mark.parametrize("tail, good", [("", True), (" \n", True), (" junk", False), ("}", False), ("]", False), ("{}", False),
                                        (',"x"', False)])
def test_text_behind_a_message_makes_it_unreadable(spark, tail, good):
    # A made-up message with and without something behind it.
    value = ('{"product_id":5,"user_id":6,"date_id":20250101,"rating":4,"review_text":"ok",'
             '"review_timestamp":"2025-01-01 10:00:00.000"}') + tail
    row = decode_messages(spark.createDataFrame([(value,)], "value string")).first()
    assert (row.product_id == 5) == good
