"""Credentials in text, with weak candidates confirmed by the parts they belong to.

Assignments to names like ``password``, access keys and long hexadecimal strings are
reported on their own. A random-looking string, a user name or an address is not a leak by
itself, but together they are. So such parts are joined by place. Secrets are random-looking
strings, assigned values and hexadecimal strings. A secret and an access identifier within
``SCOPE`` characters of it confirm each other, and an endpoint counts when such a secret is
in its scope. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import stored

SCOPE = 400
# Matches whose places are summed up in one go.
PIECE = 128

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
# Runs this long only, which are the runs of any length that are long enough.
HEX = r"[0-9a-f]{32,}"
IDENTIFIER = (r"""(?i)\b(?:client_?id|access_?key(?:_?id)?|user_?(?:name|id)?|login|account)["']?\x20*[:=]\x20*["']?"""
              r"""[A-Za-z0-9+/_.@-]{3,}""")
RANDOM = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
          r"[A-Za-z0-9+/_-]{20,}")
ENDPOINT = r"""(?:https?|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""
BASE_KINDS = ("assign", "access", "hex")
SECRET_KINDS = ("random", "assign", "hex")

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """The places of a pattern's matches whose ``group`` has ``least`` characters or more.
    Splitting at the matches gives the lengths between them, and so every start."""
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(matches, F.length).alias("size"),
                         F.transform(groups, F.length).alias("worth"))
    none = F.array().cast(_SPAN)

    def step(so_far, part):
        start = so_far["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(part["worth"] >= least, F.concat(so_far["found"], F.array(span)))
                        .otherwise(so_far["found"]).alias("found"))

    def moved(span, by):
        return F.struct((span["start"] + by).alias("start"), span["rank"].alias("rank"), (span["end"] + by).alias("end"),
                        span["kind"].alias("kind"))

    def join(so_far, piece):
        spans = F.transform(piece["found"], lambda span: moved(span, so_far["at"]))
        return F.struct((so_far["at"] + piece["at"]).alias("at"), F.concat(so_far["found"], F.array(spans)).alias("found"))

    # Every step copies the list so far, so it works on pieces of the matches, which are then joined.
    # The list around the parts keeps them from being made again for every piece.
    pieces = F.flatten(F.transform(F.array(parts), lambda parts: F.transform(
        F.sequence(F.lit(1), F.size(parts), F.lit(PIECE)), lambda at: F.aggregate(
            F.slice(parts, at, PIECE), F.struct(F.lit(0).alias("at"), none.alias("found")), step))))
    whole = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found")), join)
    return F.when(text.rlike(pattern), F.flatten(whole["found"])).otherwise(none)


def _linked(parts: DataFrame) -> DataFrame:
    """The parts (row, start, rank, end, kind) that have their complement in scope.

    A part stands in the scope-sized bin of its start. A secret looks into
    the bins that its surroundings touch, so a join on row and bin finds every partner, and
    a bin cannot hold more parts than its characters allow."""
    reach = F.sequence(F.greatest(F.col("start") - SCOPE, F.lit(0)).cast("int"), F.col("end") + SCOPE, F.lit(SCOPE))
    bins = F.array_distinct(F.transform(F.concat(reach, F.array(F.col("end") + SCOPE)),
                                        lambda at: F.floor(at / SCOPE)))
    near = (F.col("start") <= F.col("secret.end") + SCOPE) & (F.col("start") >= F.col("secret.start") - SCOPE)
    secrets = parts.filter(F.col("kind").isin(*SECRET_KINDS)).select(
        "row", F.explode(bins).alias("bin"), F.struct("start", "rank", "end", "kind").alias("secret"))
    others = parts.filter(~F.col("kind").isin(*SECRET_KINDS)).withColumn("bin", F.floor(F.col("start") / SCOPE))
    pairs = others.join(secrets, ["row", "bin"]).filter(near)
    complete = pairs.filter("kind != 'endpoint'").select("row", "secret").distinct()
    linked = pairs.join(complete, ["row", "secret"])
    return linked.select("row", F.struct("start", "rank", "end", "kind").alias("span")).union(complete)


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: id, ``base`` and ``linked``, both arrays of (start, rank,
    end, kind) in order of place, in characters with the end exclusive.

    Null and empty texts have none. Rows that repeat an id are judged by their own texts.
    Other columns of ``docs`` play no part."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.array_sort(F.concat(_spans(text, ASSIGN, "assign", 0, 2, 8), _spans(text, ACCESS, "access", 1, 0, 16),
                                 _spans(text, HEX, "hex", 2)))
    weak = F.concat(_spans(text, IDENTIFIER, "identifier", 3), _spans(text, RANDOM, "random", 4),
                    _spans(text, ENDPOINT, "endpoint", 5))
    found = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("row"),
                               base.alias("base"), weak.alias("weak")), "credentials")
    # What is found on its own also confirms the parts around it: an access key as an
    # identifier, the others as secrets.
    parts = found.select("row", F.explode(F.concat("weak", "base")).alias("span")).select("row", "span.*").distinct()
    linked = (_linked(parts).filter(~F.col("span.kind").isin(*BASE_KINDS)).groupBy("row")
              .agg(F.sort_array(F.collect_set("span")).alias("linked")))
    return found.join(linked, "row", "left").select(
        F.col("id").alias(id_col), "base", F.coalesce("linked", F.array().cast(_SPAN)).alias("linked"))
