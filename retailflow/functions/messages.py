"""Review messages: the compact JSON record sent to the review topic.

A message is a JSON object with the integer fields product_id, user_id,
date_id and rating and the string fields review_text and review_timestamp.
Decoding is all-or-nothing: a message that is not such an object (junk,
truncated, a field missing, null or of another type, an integer beyond 64 bits)
decodes to the default row (0, 0, 0, 0, '', ''). The JSON is parsed once into a
VARIANT and each field's JSON type is checked before it is read, so quoted
numbers, fractions and nulls are told apart from integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.parsing import utc_wall_clock

INT_FIELDS = ("product_id", "user_id", "date_id", "rating")
TEXT_FIELDS = ("review_text", "review_timestamp")
MESSAGE_FIELDS = INT_FIELDS + TEXT_FIELDS
# JSON integers that fit 64 bits parse to these variant types.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
DEFAULT_MESSAGE = {"product_id": 0, "user_id": 0, "date_id": 0, "rating": 0,
                   "review_text": "", "review_timestamp": ""}
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def decode_messages(df: DataFrame, value: str = "value", status: str | None = None) -> DataFrame:
    """Replace ``value`` with the six decoded fields.

    With ``status`` set, also adds a boolean column of that name telling whether
    the message decoded (so a genuine all-default message is not mistaken for a
    failure)."""
    # The parser stops behind the first complete value. Parsed as a list with a digest of the
    # message behind it, anything that follows the object breaks the list or moves the digest.
    digest = F.md5(F.col(value))
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(listed, "$[1]", "string") == digest
    parsed = df.withColumn("__v", F.when(whole, F.try_variant_get(listed, "$[0]", "variant")))
    fields = parsed.withColumns({
        f"__f_{name}": F.try_variant_get(F.col("__v"), f"$.{name}", "variant")
        for name in MESSAGE_FIELDS})
    checks = []
    for name in INT_FIELDS:
        checks.append(F.schema_of_variant(F.col(f"__f_{name}")).isin(*_INTEGER_TYPES))
    for name in TEXT_FIELDS:
        checks.append(F.schema_of_variant(F.col(f"__f_{name}")) == F.lit("STRING"))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    rating = F.variant_get(F.col("__f_rating"), "$", "bigint")
    ok = F.coalesce(ok & rating.between(_INT_MIN, _INT_MAX), F.lit(False))
    typed = fields.withColumn("__ok", ok)
    out = {}
    for name in INT_FIELDS:
        kind = "int" if name == "rating" else "bigint"
        out[name] = F.when(F.col("__ok"), F.variant_get(F.col(f"__f_{name}"), "$", kind)) \
                     .otherwise(F.lit(DEFAULT_MESSAGE[name]).cast(kind))
    for name in TEXT_FIELDS:
        out[name] = F.when(F.col("__ok"), F.variant_get(F.col(f"__f_{name}"), "$", "string")) \
                     .otherwise(F.lit(""))
    keep = [c for c in df.columns if c != value]
    cols = [F.col(c) for c in keep] + [out[n].alias(n) for n in MESSAGE_FIELDS]
    if status:
        cols.append(F.col("__ok").alias(status))
    return typed.select(*cols)


def utc_date_key(ts) -> Column:
    """The yyyyMMdd integer of a timestamp's UTC date."""
    d = F.to_date(utc_wall_clock(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def utc_text(ts, pattern: str) -> Column:
    """A timestamp formatted in UTC."""
    return F.date_format(utc_wall_clock(ts), pattern)


def encode_message(product_id, user_id, ts, rating, review_text) -> Column:
    """The compact six-field JSON message (no white space, keys in fixed order).

    date_id is the yyyyMMdd of the timestamp in UTC and the timestamp is written
    as yyyy-MM-ddTHH:mm:ss.SSSSSS in UTC."""
    return F.to_json(F.struct(
        F.col(product_id).cast("bigint").alias("product_id"),
        F.col(user_id).cast("bigint").alias("user_id"),
        utc_date_key(F.col(ts)).alias("date_id"),
        F.col(rating).cast("int").alias("rating"),
        F.col(review_text).alias("review_text"),
        utc_text(F.col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("review_timestamp")))
