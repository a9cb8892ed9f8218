"""For each request, the row of its group that is closest in value and has enough of something.

Comparing every request with every row would cost the product of their numbers in a large group.
"Has at least the wanted amount" is split by binary digits instead: an amount is larger than a
wanted one exactly if both agree down to some digit where the amount has a 1 and the other a 0.
So a row is listed under each of its ones and a request under each of its zeros, and one sort of
every list gives each request its neighbours in value. A row is listed 33 times at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 32
_OFFSET = 2 ** 31  # makes every INT amount non-negative and keeps the order


def _lists(amount: Column, digit: int) -> Column:
    """The lists of an amount: one for each binary digit equal to ``digit``, and one for itself."""
    def entry(bit: int) -> Column:
        prefix = F.shiftright(amount, bit) + F.lit(1 - digit)
        return F.when(F.getbit(amount, F.lit(bit)) == digit, F.struct(F.lit(bit).alias("bit"), prefix.alias("prefix")))

    own = F.struct(F.lit(-1).alias("bit"), amount.alias("prefix"))
    return F.explode(F.array_compact(F.array(own, *[entry(bit) for bit in range(_BITS)])))


def nearest_with_enough(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """(id, wanted, nearest_id, nearest_value) for every request that some other row can serve.

    ``rows`` has group, id, value and amount (INT), ``requests`` has group, id, value and wanted:
    a row ``id`` asks for another of its group with an amount of at least ``wanted``. Of equally
    close rows the one with the lower value, then the lower id, is taken. NULLs match nothing."""
    listed = (rows.dropna(subset=["group", "id", "value", "amount"])
              .select("group", "id", "value", F.lit(None).cast("int").alias("wanted"),
                      _lists(F.col("amount").cast("bigint") + _OFFSET, 1).alias("list")))
    asked = (requests.dropna(subset=["group", "id", "value", "wanted"])
             .select("group", "id", "value", "wanted").distinct()
             .select("*", _lists(F.col("wanted").cast("bigint") + _OFFSET, 0).alias("list")))
    row = F.when(F.col("wanted").isNull(), F.struct("value", "id"))
    own_list = Window.partitionBy("group", "list")
    # Of rows with the same value, the lowest id stands next to the requests on either side.
    upward = own_list.orderBy(F.col("value"), F.col("wanted").isNotNull(), F.col("id").desc())
    downward = own_list.orderBy(F.col("value").desc(), F.col("wanted").isNull(), F.col("id").desc())
    so_far = (Window.unboundedPreceding, Window.currentRow)
    # A request must pass over its own row, so each row also knows the one before it.
    chained = F.when(row.isNotNull(), F.struct(row.alias("row"), F.col("__previous").alias("previous")))
    found = (listed.union(asked)
             .withColumn("__previous", F.last(row, True).over(upward.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("__below", F.last(chained, True).over(upward.rowsBetween(*so_far)))
             .withColumn("__above", F.last(row, True).over(downward.rowsBetween(*so_far)))
             .filter(F.col("wanted").isNotNull()))
    below = F.when(F.col("__below.row.id") == F.col("id"), F.col("__below.previous")).otherwise(F.col("__below.row"))

    def ranked(neighbour: Column) -> Column:
        return F.when(neighbour.isNotNull(), F.struct(F.abs(neighbour["value"] - F.col("value")).alias("distance"),
                                                      neighbour["value"].alias("value"), neighbour["id"].alias("id")))

    best = F.min(F.least(ranked(below), ranked(F.col("__above")))).alias("best")
    return (found.groupBy("id", "wanted").agg(best).filter(F.col("best").isNotNull())
            .select("id", "wanted", F.col("best.id").alias("nearest_id"), F.col("best.value").alias("nearest_value")))
