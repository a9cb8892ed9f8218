"""Reviews for readers outside: places that many share, and tokens for reviewers."""

import hashlib
import hmac
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from retailflow.jobs.reviews import shareable_reviews as job
from retailflow.plans.sharing import SHAREABLE_REVIEWS_SQL, keyed_digest, shareable_reviews
from tests.support import assert_same_rows, duck, scale_dir

COLUMNS = "user_name string, user_city string, user_state string, product_name string, rating int, review_date date"


def _reviews(spark, people):
    return spark.createDataFrame([(*p, "Lamp", 4, date(2024, 5, 17)) for p in people], COLUMNS)


def test_shows_only_places_that_k_reviewers_share(spark):
    # Made-up reviewers: a city of two, a state whose small towns hold two, and lone ones.
    people = [("a", "Big", "X"), ("b", "Big", "X"), ("c", "Town", "X"), ("d", "Town 1", "Y"), ("e", "Town 2", "Y"),
              ("f", None, "Z"), ("a", "Big", "X")]
    got = shareable_reviews(_reviews(spark, people), "made-up secret", k=2).collect()
    assert sorted((r.user_state or "", r.user_city or "") for r in got) == (
        [("", "")] * 2 + [("X", "Big")] * 3 + [("Y", "")] * 2)
    assert {r.review_month for r in got} == {date(2024, 5, 1)}
    # One lone reviewer with any number of reviews is left out.
    alone = shareable_reviews(_reviews(spark, people[:2] + [people[2]] * 5), "made-up secret", k=2).collect()
    assert [r.user_city for r in alone] == ["Big", "Big"]


def test_tokens_follow_reviewers_and_secret(spark):
    people = [("a", None, "X"), ("a", "", "X"), ("a", "null", "X"), ("a", None, "X")]
    tokens = [r.reviewer for r in shareable_reviews(_reviews(spark, people), "one", k=1).collect()]
    assert len(tokens) == 4 and len(set(tokens)) == 3
    assert not set(tokens) & {r.reviewer for r in shareable_reviews(_reviews(spark, people), "two", k=1).collect()}


@pytest.mark.parametrize("secret", ["k", "ä" * 32, "x" * 65])
def test_digest_is_hmac(spark, secret):
    got = spark.range(1).select(keyed_digest(F.lit("täxt"), secret)).first()[0]
    assert got == hmac.new(secret.encode(), "täxt".encode(), hashlib.sha256).hexdigest()


def test_needs_a_secret():
    with pytest.raises(ValueError):
        keyed_digest(None, "")


def test_matches_result_sql(spark):
    root = scale_dir("0.001")
    got = job(spark, root)
    assert_same_rows(got.drop("reviewer"), duck(root).execute(SHAREABLE_REVIEWS_SQL).fetchall())
    shared = defaultdict(set)
    for r in got.collect():
        shared[r.user_state, r.user_city].add(r.reviewer)
    assert min(map(len, shared.values())) >= 10
