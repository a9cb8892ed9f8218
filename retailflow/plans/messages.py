"""Review messages and run metrics: decoding, encoding, lag and producer statistics.

``review_messages`` holds broker records (msg_offset, topic_partition, value,
produced_at, consumed_at). ``producer_runs`` and ``consumer_runs`` hold one
document per run with parallel text lists: position i is message i of the run.
Lists are expanded per row with generators, and runs are lined up by joining
the two documents on run_id (one row each) before expanding, so no
message-level join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.messages import (MESSAGE_FIELDS, decode_messages, encode_message,
                                           utc_text)
from retailflow.functions.parsing import (floor_seconds_between, parse_decimal_double,
                                          parse_event_time, parse_signed_int, trim_spaces)
from retailflow.operators.quantiles import exact_quantile_values
from retailflow.plans.reviews import CLEAN_REVIEWS_CTE

MESSAGE_COLUMNS = ["msg_offset", "topic_partition", "product_id", "user_id", "date_id",
                   "rating", "review_text", "review_timestamp"]

# Rating histogram edges: bins [1,2), [2,3), [3,4), [4,5) and the closed [5,6].
RATING_EDGES = (1, 2, 3, 4, 5, 6)


def decode_reviews(messages: DataFrame) -> DataFrame:
    """Every record decoded; malformed messages become the default row."""
    return decode_messages(messages.select("msg_offset", "topic_partition", "value")) \
        .select(*MESSAGE_COLUMNS)


def consumer_lag(messages: DataFrame) -> DataFrame:
    """Whole seconds (floored) from production to consumption; NULL when not consumed."""
    return messages.select("msg_offset", "topic_partition", "produced_at", "consumed_at",
                           floor_seconds_between("produced_at", "consumed_at")
                           .alias("lag_seconds"))


def decoded_ok(messages: DataFrame) -> DataFrame:
    """Records whose value decodes, with the decoded fields.

    The fields are unpacked from a list of one or no element, and what had none goes after
    that. A filter on the message itself would be pushed below the decoding and parse every
    message once more for each condition in it."""
    decoded = decode_messages(messages, status="__ok")
    rest = [c for c in decoded.columns if c not in (*MESSAGE_FIELDS, "__ok")]
    found = F.filter(F.array(F.struct(*MESSAGE_FIELDS)), lambda _: F.col("__ok"))
    return decoded.select(*rest, found.alias("__found")).select(*rest, F.inline_outer("__found")).filter("rating IS NOT NULL")


def producer_metrics(messages: DataFrame) -> DataFrame:
    """Per decoded message: send time, rating and size (characters of the review text)."""
    return decoded_ok(messages).select(
        "msg_offset", "produced_at", "rating",
        F.length("review_text").cast("int").alias("message_size"))


def _element(arr: str, idx: Column) -> Column:
    return F.get(F.coalesce(F.col(arr), F.array().cast("array<string>")), idx)


def _int_text(c: Column) -> Column:
    return parse_signed_int(trim_spaces(c))


def _positions(*arrays: str) -> Column:
    n = F.greatest(*[F.size(F.coalesce(F.col(a), F.array().cast("array<string>")))
                     for a in arrays])
    return F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)))


def message_metrics(producer_runs: DataFrame) -> DataFrame:
    """One typed row per run and message position (up to the longest list)."""
    lists = ("producer_timestamps", "ratings", "message_sizes")
    expanded = producer_runs.select("run_id", *lists, _positions(*lists).alias("i"))
    return expanded.select(
        "run_id", F.col("i").cast("int").alias("message_index"),
        parse_event_time(_element("producer_timestamps", F.col("i"))).alias("produced_at"),
        _int_text(_element("ratings", F.col("i"))).alias("rating"),
        _int_text(_element("message_sizes", F.col("i"))).alias("message_size"))


def message_timeline(producer_runs: DataFrame, consumer_runs: DataFrame) -> DataFrame:
    """Send time, receive time and lag per run and message position.

    Runs are joined on run_id first (one document each), then expanded."""
    lists = ("producer_timestamps", "ratings", "message_sizes")
    runs = producer_runs.join(consumer_runs, "run_id", "left")
    expanded = runs.select("run_id", "producer_timestamps", "consumer_timestamps",
                           "time_lags", _positions(*lists).alias("i"))
    i = F.col("i")
    return expanded.select(
        "run_id", i.cast("int").alias("message_index"),
        parse_event_time(_element("producer_timestamps", i)).alias("produced_at"),
        parse_event_time(_element("consumer_timestamps", i)).alias("consumed_at"),
        parse_decimal_double(trim_spaces(_element("time_lags", i))).alias("lag_seconds"))


def rating_histogram(metrics: DataFrame, col: str = "rating",
                     edges=RATING_EDGES) -> DataFrame:
    """Values counted in the bins between consecutive ``edges`` (half-open, the last
    one closed), empty bins included; values outside the edges are not counted."""
    spark = metrics.sparkSession
    r = F.col(col)
    pairs = list(zip(edges, edges[1:]))
    bin_start = None
    for i, (lo, hi) in enumerate(pairs):
        inside = (r >= lo) & ((r <= hi) if i == len(pairs) - 1 else (r < hi))
        bin_start = F.when(inside, F.lit(lo)) if bin_start is None \
            else bin_start.when(inside, F.lit(lo))
    counts = (metrics.select(bin_start.cast("int").alias("bin_start"))
                     .filter(F.col("bin_start").isNotNull())
                     .groupBy("bin_start").agg(F.count(F.lit(1)).alias("message_count")))
    # One row per bin; the counts side has at most that many rows.
    bins = spark.createDataFrame(pairs, "bin_start INT, bin_end INT")
    return (bins.join(F.broadcast(counts), "bin_start", "left")
                .select("bin_start", "bin_end",
                        F.coalesce(F.col("message_count"), F.lit(0)).cast("bigint")
                        .alias("message_count")))


def box_stats(values: DataFrame, col: str = "message_size", k: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation), whiskers (extreme values within k*IQR of the
    box) and the number of values outside the whiskers, as one row."""
    v = F.col(col).cast("double")
    q1, median, q3 = exact_quantile_values(values, col, [0.25, 0.5, 0.75])
    if q1 is None:
        lo = hi = None
    else:
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    inside_lo = v >= F.lit(lo).cast("double")
    inside_hi = v <= F.lit(hi).cast("double")
    return (values.filter(F.col(col).isNotNull())
                  .agg(F.min(F.when(inside_lo, v)).alias("lower_whisker"),
                       F.max(F.when(inside_hi, v)).alias("upper_whisker"),
                       F.count_if(~inside_lo | ~inside_hi).alias("outlier_count"))
                  .select(F.lit(q1).cast("double").alias("q1"),
                          F.lit(median).cast("double").alias("median"),
                          F.lit(q3).cast("double").alias("q3"),
                          "lower_whisker", "upper_whisker",
                          F.coalesce(F.col("outlier_count"), F.lit(0)).cast("bigint")
                          .alias("outlier_count")))


def approx_quartiles(values: DataFrame, col: str = "message_size",
                     accuracy: int = 10_000) -> DataFrame:
    """Sketch estimates of q1, median and q3 (rank error at most n / accuracy), one row."""
    q = F.percentile_approx(F.col(col), [0.25, 0.5, 0.75], accuracy)
    return values.agg(q.alias("q")).select(
        F.col("q")[0].cast("int").alias("q1"), F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"))


def rating_by_minute(metrics: DataFrame) -> DataFrame:
    """Mean rating per minute of the hour (UTC), merging all hours and days."""
    minute = F.pmod(F.floor(F.unix_seconds(F.col("produced_at")) / 60), F.lit(60))
    return (metrics.filter(F.col("produced_at").isNotNull() & F.col("rating").isNotNull())
                   .groupBy(minute.cast("int").alias("minute"))
                   .agg(F.avg("rating").alias("avg_rating")))


def lag_summary(consumer_runs: DataFrame) -> DataFrame:
    """Per consumer run: lags that parse as numbers, their mean and maximum."""
    lags = F.filter(F.transform(F.coalesce(F.col("time_lags"), F.array().cast("array<string>")),
                                lambda x: parse_decimal_double(trim_spaces(x))),
                    lambda x: x.isNotNull())
    n = F.size(lags)
    total = F.aggregate(lags, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return consumer_runs.select(
        "run_id", n.cast("bigint").alias("consumed_count"),
        F.when(n > 0, total / n).alias("mean_lag"),
        F.array_max(lags).alias("max_lag"))


def encode_reviews(fact: DataFrame) -> DataFrame:
    """The compact JSON message of every fact."""
    return fact.select("product_id", encode_message("product_id", "user_id", "review_timestamp",
                                                    "rating", "review_text").alias("value"))


def encode_wide_reviews(denormalized: DataFrame) -> DataFrame:
    """UTF-8 JSON of each denormalised review: string ids, product and user attributes,
    the timestamp to the second in UTC and the price as a number; NULL is JSON null."""
    record = F.struct(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("date_id").cast("string").alias("date_id"),
        "product_name", "product_brand", "user_name", "user_city", "user_state", "review_text",
        utc_text(F.col("review_timestamp"), "yyyy-MM-dd'T'HH:mm:ss").alias("review_timestamp"),
        F.col("product_price").cast("double").alias("product_price"))
    return denormalized.select(
        "product_id",
        F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


# SQL stating the expected result (DuckDB) over review_messages, producer_runs and consumer_runs.
DECODE_CTE = """
checked AS (
  SELECT msg_offset, topic_partition, produced_at, consumed_at, value,
         CASE WHEN coalesce(json_valid(value), false) THEN
           CASE WHEN json_type(value) = 'OBJECT'
                 AND coalesce(json_type(value, '$.product_id') IN ('BIGINT', 'UBIGINT')
                              AND TRY_CAST(json_extract(value, '$.product_id') AS BIGINT) IS NOT NULL,
                              false)
                 AND coalesce(json_type(value, '$.user_id') IN ('BIGINT', 'UBIGINT')
                              AND TRY_CAST(json_extract(value, '$.user_id') AS BIGINT) IS NOT NULL,
                              false)
                 AND coalesce(json_type(value, '$.date_id') IN ('BIGINT', 'UBIGINT')
                              AND TRY_CAST(json_extract(value, '$.date_id') AS BIGINT) IS NOT NULL,
                              false)
                 AND coalesce(json_type(value, '$.rating') IN ('BIGINT', 'UBIGINT')
                              AND TRY_CAST(json_extract(value, '$.rating') AS BIGINT) IS NOT NULL,
                              false)
                 AND coalesce(json_type(value, '$.review_text') = 'VARCHAR', false)
                 AND coalesce(json_type(value, '$.review_timestamp') = 'VARCHAR', false)
                THEN CAST(json_extract(value, '$.rating') AS BIGINT)
                       BETWEEN -2147483648 AND 2147483647
                ELSE false END
         ELSE false END AS ok
  FROM review_messages
),
decoded AS (
  SELECT msg_offset, topic_partition, produced_at, consumed_at, ok,
         CASE WHEN ok THEN CAST(json_extract(value, '$.product_id') AS BIGINT) ELSE 0 END
           AS product_id,
         CASE WHEN ok THEN CAST(json_extract(value, '$.user_id') AS BIGINT) ELSE 0 END AS user_id,
         CASE WHEN ok THEN CAST(json_extract(value, '$.date_id') AS BIGINT) ELSE 0 END AS date_id,
         CASE WHEN ok THEN CAST(json_extract(value, '$.rating') AS INTEGER) ELSE 0 END AS rating,
         CASE WHEN ok THEN json_extract_string(value, '$.review_text') ELSE '' END AS review_text,
         CASE WHEN ok THEN json_extract_string(value, '$.review_timestamp') ELSE '' END
           AS review_timestamp
  FROM checked
)"""

DECODE_REVIEWS_SQL = "WITH " + DECODE_CTE + """
SELECT msg_offset, topic_partition, product_id, user_id, date_id, rating, review_text,
       review_timestamp FROM decoded"""

CONSUMER_LAG_SQL = """
SELECT msg_offset, topic_partition, produced_at, consumed_at,
       floor((epoch_us(consumed_at) - epoch_us(produced_at)) / 1000000) AS lag_seconds
FROM review_messages"""

PRODUCER_METRICS_SQL = "WITH " + DECODE_CTE + """
SELECT msg_offset, produced_at, rating, CAST(length(review_text) AS INTEGER) AS message_size
FROM decoded WHERE ok"""

_SQL_EVENT_TIME = r"""CASE WHEN regexp_full_match({x},
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?')
  THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END"""
_SQL_INT_TEXT = r"""CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+')
  THEN TRY_CAST(trim({x}, ' ') AS INTEGER) END"""
_SQL_NUMBER_TEXT = r"""CASE WHEN regexp_full_match(trim({x}, ' '),
    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  THEN TRY_CAST(trim({x}, ' ') AS DOUBLE) END"""

MESSAGE_METRICS_CTE = """
positions AS (
  SELECT p.*, unnest(range(0, greatest(len(coalesce(producer_timestamps, [])),
                                       len(coalesce(ratings, [])),
                                       len(coalesce(message_sizes, []))))) AS i
  FROM producer_runs p
),
metrics AS (
  SELECT run_id, CAST(i AS INTEGER) AS message_index,
         """ + _SQL_EVENT_TIME.format(x="producer_timestamps[i + 1]") + """ AS produced_at,
         """ + _SQL_INT_TEXT.format(x="ratings[i + 1]") + """ AS rating,
         """ + _SQL_INT_TEXT.format(x="message_sizes[i + 1]") + """ AS message_size
  FROM positions
)"""

MESSAGE_METRICS_SQL = "WITH " + MESSAGE_METRICS_CTE + "\nSELECT * FROM metrics"

MESSAGE_TIMELINE_SQL = "WITH " + MESSAGE_METRICS_CTE + """
SELECT m.run_id, m.message_index, m.produced_at,
       """ + _SQL_EVENT_TIME.format(x="c.consumer_timestamps[m.message_index + 1]") + """
         AS consumed_at,
       """ + _SQL_NUMBER_TEXT.format(x="c.time_lags[m.message_index + 1]") + """ AS lag_seconds
FROM metrics m LEFT JOIN consumer_runs c USING (run_id)"""

RATING_HISTOGRAM_SQL = "WITH " + MESSAGE_METRICS_CTE + """,
bins AS (SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6)) AS b(bin_start, bin_end)),
binned AS (
  SELECT CASE WHEN rating >= 1 AND rating < 5 THEN floor(rating)
              WHEN rating >= 5 AND rating <= 6 THEN 5 END AS bin_start
  FROM metrics)
SELECT b.bin_start, b.bin_end, count(x.bin_start) AS message_count
FROM bins b LEFT JOIN binned x ON x.bin_start = b.bin_start
GROUP BY b.bin_start, b.bin_end"""

MESSAGE_SIZE_BOX_SQL = "WITH " + MESSAGE_METRICS_CTE + """,
v AS (SELECT CAST(message_size AS DOUBLE) AS v FROM metrics WHERE message_size IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.q1, f.median, f.q3,
       (SELECT min(v) FROM v WHERE v >= f.lo) AS lower_whisker,
       (SELECT max(v) FROM v WHERE v <= f.hi) AS upper_whisker,
       (SELECT count(*) FROM v WHERE v < f.lo OR v > f.hi) AS outlier_count
FROM f"""

RATING_BY_MINUTE_SQL = "WITH " + MESSAGE_METRICS_CTE + """
SELECT CAST(minute(produced_at) AS INTEGER) AS minute, avg(rating) AS avg_rating
FROM metrics WHERE produced_at IS NOT NULL AND rating IS NOT NULL
GROUP BY minute(produced_at)"""

LAG_SUMMARY_SQL = """
WITH lags AS (
  SELECT run_id, list_filter(list_transform(coalesce(time_lags, []),
           lambda x: """ + _SQL_NUMBER_TEXT.format(x="x") + """), lambda y: y IS NOT NULL) AS l
  FROM consumer_runs)
SELECT run_id, CAST(len(l) AS BIGINT) AS consumed_count,
       CASE WHEN len(l) > 0 THEN list_sum(l) / len(l) END AS mean_lag, list_max(l) AS max_lag
FROM lags"""

ENCODE_REVIEWS_SQL = ("WITH " + CLEAN_REVIEWS_CTE + """
SELECT product_id,
       '{"product_id":' || product_id || ',"user_id":' || product_id
       || ',"date_id":' || strftime(review_timestamp, '%Y%m%d')
       || ',"rating":' || rating || ',"review_text":' || to_json(review_text)
       || ',"review_timestamp":"' || strftime(review_timestamp, '%Y-%m-%dT%H:%M:%S.%f') || '"}'
         AS value
FROM keyed""")

# The streamed fact rows: decoded fields, typed timestamp and lag.
STREAM_INGEST_SQL = "WITH " + DECODE_CTE + """
SELECT msg_offset, topic_partition, product_id, user_id, date_id, rating, review_text,
       """ + _SQL_EVENT_TIME.format(x="review_timestamp") + """ AS review_timestamp,
       floor((epoch_us(consumed_at) - epoch_us(produced_at)) / 1000000) AS lag_seconds
FROM decoded"""

STREAM_PRODUCT_RATINGS_SQL = "WITH " + DECODE_CTE + """
SELECT product_id, count(*) AS message_count, avg(rating) AS avg_rating
FROM decoded WHERE ok GROUP BY product_id"""

STREAM_REVIEWS_OVER_TIME_SQL = "WITH " + DECODE_CTE + """
SELECT date_id, count(*) AS review_count, avg(rating) AS avg_rating
FROM decoded WHERE ok GROUP BY date_id"""

STREAM_LATEST_RATINGS_SQL = "WITH " + DECODE_CTE + """,
messages AS (
  SELECT DISTINCT c.msg_offset, c.topic_partition, c.produced_at, c.value,
         CAST(json_extract(value, '$.product_id') AS BIGINT) AS product_id,
         CAST(json_extract(value, '$.user_id') AS BIGINT) AS user_id,
         CAST(json_extract(value, '$.rating') AS INTEGER) AS rating,
         json_extract_string(value, '$.review_text') AS review_text,
         json_extract_string(value, '$.review_timestamp') AS sent
  FROM checked c WHERE ok),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY product_id, user_id) AS message_count,
         row_number() OVER (PARTITION BY product_id, user_id
           ORDER BY produced_at DESC NULLS LAST, msg_offset DESC NULLS LAST,
                    topic_partition DESC NULLS LAST, value DESC) AS n
  FROM messages WHERE rating BETWEEN 1 AND 5)
SELECT product_id, user_id, rating, review_text,
       """ + _SQL_EVENT_TIME.format(x="sent") + """ AS review_timestamp, produced_at, message_count
FROM ranked WHERE n = 1"""

STREAM_DELIVERY_REPORT_SQL = "WITH " + DECODE_CTE + """,
lagged AS (SELECT *, floor((epoch_us(consumed_at) - epoch_us(produced_at)) / 1000000) AS lag FROM decoded)
SELECT CAST(produced_at AS DATE) AS sent_on, topic_partition, count(*) AS deliveries,
       count(DISTINCT msg_offset) AS messages,
       count(*) FILTER (product_id = 0 AND user_id = 0 AND date_id = 0 AND rating = 0 AND review_text = ''
                        AND review_timestamp = '') AS unreadable,
       avg(lag) AS mean_lag, CAST(max(lag) AS BIGINT) AS max_lag
FROM lagged GROUP BY ALL"""

REVIEW_STREAM_PUBLISH_SQL = "SELECT value FROM (" + ENCODE_REVIEWS_SQL + ")"
