"""Every job with result SQL matches DuckDB on the sf0.001 tables."""

import pytest

from retailflow.jobs import catalogue, loads, loyalty, messages, quality, reviews, sensors, shop
from retailflow.jobs import streams
from retailflow.plans import baskets as baskets_sql
from retailflow.plans import bursts as bursts_sql
from retailflow.plans import catalogue as catalogue_sql
from retailflow.plans import demand as demand_sql
from retailflow.plans import loads as loads_sql
from retailflow.plans import loyalty as loyalty_sql
from retailflow.plans import messages as messages_sql
from retailflow.plans import quality as quality_sql
from retailflow.plans import reviews as reviews_sql
from retailflow.plans import sensors as sensors_sql
from retailflow.plans import shop as shop_sql
from retailflow.plans import terms as terms_sql
from tests.support import assert_same_rows, duck, scale_dir

CASES = [
    (reviews.clean_reviews, reviews_sql.CLEAN_REVIEWS_SQL),
    (reviews.review_surrogate_keys, reviews_sql.REVIEW_SURROGATE_KEYS_SQL),
    (reviews.fact_reviews, reviews_sql.FACT_REVIEWS_SQL),
    (reviews.dim_product, reviews_sql.DIM_PRODUCT_SQL),
    (reviews.dim_user, reviews_sql.DIM_USER_SQL),
    (reviews.dim_date, reviews_sql.DIM_DATE_SQL),
    (reviews.build_star_schema, reviews_sql.DENORMALIZED_STAR_SQL),
    (reviews.star_rejects, reviews_sql.STAR_REJECTS_SQL),
    (reviews.rating_distribution, reviews_sql.RATING_DISTRIBUTION_SQL),
    (reviews.product_summary, reviews_sql.PRODUCT_SUMMARY_SQL),
    (reviews.reviews_over_time, reviews_sql.REVIEWS_OVER_TIME_SQL),
    (reviews.top_reviewers, reviews_sql.TOP_REVIEWERS_SQL),
    (reviews.chronological_review_ids, reviews_sql.CHRONOLOGICAL_REVIEW_IDS_SQL),
    (reviews.product_feature_scores, reviews_sql.PRODUCT_FEATURE_SCORES_SQL),
    (reviews.product_review_terms, terms_sql.PRODUCT_REVIEW_TERMS_SQL),
    (loads.review_full_load, loads_sql.REVIEW_FULL_LOAD_SQL),
    (loads.review_incremental_load, loads_sql.REVIEW_INCREMENTAL_LOAD_SQL),
    (loads.review_bronze_ingest, loads_sql.REVIEW_BRONZE_INGEST_SQL),
    (loads.review_incremental_bronze, loads_sql.REVIEW_INCREMENTAL_BRONZE_SQL),
    (quality.check_completeness, quality_sql.CHECK_COMPLETENESS_SQL),
    (quality.check_types, quality_sql.CHECK_TYPES_SQL),
    (quality.check_uniqueness, quality_sql.CHECK_UNIQUENESS_SQL),
    (quality.check_ranges, quality_sql.CHECK_RANGES_SQL),
    (quality.check_date_format, quality_sql.CHECK_DATE_FORMAT_SQL),
    (quality.mean_rating, quality_sql.MEAN_RATING_SQL),
    (quality.review_quality_report, quality_sql.REVIEW_QUALITY_REPORT_SQL),
    (loyalty.total_spent, loyalty_sql.TOTAL_SPENT_SQL),
    (loyalty.days_visited, loyalty_sql.DAYS_VISITED_SQL),
    (loyalty.first_item_purchased, loyalty_sql.FIRST_ITEM_PURCHASED_SQL),
    (loyalty.most_purchased_item, loyalty_sql.MOST_PURCHASED_ITEM_SQL),
    (loyalty.most_popular_item, loyalty_sql.MOST_POPULAR_ITEM_SQL),
    (loyalty.first_item_after_member, loyalty_sql.FIRST_ITEM_AFTER_MEMBER_SQL),
    (loyalty.item_before_member, loyalty_sql.ITEM_BEFORE_MEMBER_SQL),
    (loyalty.total_items_before_member, loyalty_sql.TOTAL_ITEMS_BEFORE_MEMBER_SQL),
    (loyalty.points_per_customer, loyalty_sql.POINTS_PER_CUSTOMER_SQL),
    (loyalty.points_after_membership, loyalty_sql.POINTS_AFTER_MEMBERSHIP_SQL),
    (loyalty.nearest_purchase_after_joining, loyalty_sql.NEAREST_PURCHASE_AFTER_JOINING_SQL),
    (loyalty.nearest_purchase_before_joining, loyalty_sql.NEAREST_PURCHASE_BEFORE_JOINING_SQL),
    (loyalty.loyalty_reports, loyalty_sql.LOYALTY_REPORTS_SQL),
    (loyalty.loyalty_statement, loyalty_sql.LOYALTY_STATEMENT_SQL),
    (loyalty.member_cohort_retention, loyalty_sql.MEMBER_COHORT_RETENTION_SQL),
    (loyalty.dish_demand_forecast, demand_sql.DISH_DEMAND_FORECAST_SQL),
    (catalogue.product_distinct_dimensions, catalogue_sql.PRODUCT_DISTINCT_DIMENSIONS_SQL),
    (catalogue.product_dimension_stats, catalogue_sql.PRODUCT_DIMENSION_STATS_SQL),
    (catalogue.clean_products, catalogue_sql.CLEAN_PRODUCTS_SQL),
    (catalogue.outliers_by_bounds, catalogue_sql.OUTLIERS_BY_BOUNDS_SQL),
    (catalogue.outliers_iqr, catalogue_sql.OUTLIERS_IQR_SQL),
    (catalogue.product_size_classes, catalogue_sql.PRODUCT_SIZE_CLASSES_SQL),
    (catalogue.category_size_pivot, catalogue_sql.CATEGORY_SIZE_PIVOT_SQL),
    (catalogue.second_longest_per_category, catalogue_sql.SECOND_LONGEST_PER_CATEGORY_SQL),
    (sensors.parse_sensor_readings, sensors_sql.PARSE_SENSOR_READINGS_SQL),
    (sensors.max_sensor_reading, sensors_sql.MAX_SENSOR_READING_SQL),
    (sensors.sensor_readings_above, sensors_sql.SENSOR_READINGS_ABOVE_SQL),
    (sensors.sensor_hot_spells, sensors_sql.SENSOR_HOT_SPELLS_SQL),
    (sensors.sensor_quarantine, sensors_sql.SENSOR_QUARANTINE_SQL),
    (shop.seed_stock_items, shop_sql.STOCK_ITEMS_SQL),
    (shop.delivery_fees, shop_sql.DELIVERY_FEES_SQL),
    (shop.cart_line_details, shop_sql.CART_LINE_DETAILS_SQL),
    (shop.item_availability, shop_sql.ITEM_AVAILABILITY_SQL),
    (shop.allocate_stock, shop_sql.ALLOCATE_STOCK_SQL),
    (shop.closing_stock, shop_sql.CLOSING_STOCK_SQL),
    (shop.order_bills, shop_sql.ORDER_BILLS_SQL),
    (shop.shop_checkout, shop_sql.ORDER_BILLS_SQL),
    (shop.substitute_items, shop_sql.SUBSTITUTE_ITEMS_SQL),
    (shop.basket_item_pairs, baskets_sql.BASKET_ITEM_PAIRS_SQL),
    (shop.stock_reconciliation, shop_sql.STOCK_RECONCILIATION_SQL),
    (messages.decode_reviews, messages_sql.DECODE_REVIEWS_SQL),
    (messages.consumer_lag, messages_sql.CONSUMER_LAG_SQL),
    (messages.producer_metrics, messages_sql.PRODUCER_METRICS_SQL),
    (messages.message_metrics, messages_sql.MESSAGE_METRICS_SQL),
    (messages.message_timeline, messages_sql.MESSAGE_TIMELINE_SQL),
    (messages.rating_histogram, messages_sql.RATING_HISTOGRAM_SQL),
    (messages.message_size_box, messages_sql.MESSAGE_SIZE_BOX_SQL),
    (messages.rating_by_minute, messages_sql.RATING_BY_MINUTE_SQL),
    (messages.lag_summary, messages_sql.LAG_SUMMARY_SQL),
    (messages.encode_reviews, messages_sql.ENCODE_REVIEWS_SQL),
    (streams.review_stream_ingest, messages_sql.STREAM_INGEST_SQL),
    (streams.stream_product_ratings, messages_sql.STREAM_PRODUCT_RATINGS_SQL),
    (streams.stream_reviews_over_time, messages_sql.STREAM_REVIEWS_OVER_TIME_SQL),
    (streams.stream_delivery_report, messages_sql.STREAM_DELIVERY_REPORT_SQL),
    (streams.stream_latest_ratings, messages_sql.STREAM_LATEST_RATINGS_SQL),
    (streams.stream_review_bursts, bursts_sql.STREAM_REVIEW_BURSTS_SQL),
    (streams.review_stream_publish, messages_sql.REVIEW_STREAM_PUBLISH_SQL),
]


@pytest.fixture(scope="module")
def con():
    return duck(scale_dir("0.001"))


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}"
                                                for j, _ in CASES])
def test_matches_result_sql(spark, con, job, sql):
    assert_same_rows(job(spark, scale_dir("0.001")), con.execute(sql).fetchall())


def _odd_dir():
    import os
    from tests.support import data_root
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_con():
    import os
    if not os.path.isdir(_odd_dir()):
        pytest.skip("no odd tables")
    return duck(_odd_dir())


# The odd reviews have users without a city, which these do not accept.
NEED_USERS = (reviews.dim_user, reviews.top_reviewers, reviews.build_star_schema)
ODD_CASES = [case for case in CASES if case[0] not in NEED_USERS]


@pytest.mark.parametrize("job", NEED_USERS)
def test_missing_user_city_fails_the_job(spark, odd_con, job):
    with pytest.raises(Exception, match="dim_user"):
        job(spark, _odd_dir()).collect()


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[f"odd-{j.__module__.split('.')[-1]}.{j.__name__}"
                                                    for j, _ in ODD_CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_con, job, sql):
    assert_same_rows(job(spark, _odd_dir()), odd_con.execute(sql).fetchall())
