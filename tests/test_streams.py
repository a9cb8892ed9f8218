"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

import os

from pyspark.sql import functions as F

from retailflow.jobs import streams as jobs
from retailflow.plans.messages import decode_reviews
from retailflow.streaming.sources import FolderSource
from tests.support import scale_dir


def _split_messages(spark, folder, parts=3):
    """Write the sf0.001 messages as ``parts`` files, the way a topic delivers them over time."""
    msgs = spark.read.parquet(os.path.join(scale_dir("0.001"), "review_messages.parquet"))
    chunks = msgs.withColumn("__part", F.pmod(F.col("msg_offset"), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        chunks.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return msgs, paths


def test_ingest_restart_is_exactly_once(spark, tmp_path):
    msgs, parts = _split_messages(spark, str(tmp_path / "staged"))
    source_dir = tmp_path / "topic"
    source_dir.mkdir()
    out = str(tmp_path / "ingest")
    for i, part in enumerate(parts):
        # One more file arrives before each run; every run resumes from the checkpoint.
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), source_dir / f"batch{i}-{f}")
        source = FolderSource(path=str(source_dir), max_files=1)
        fact = jobs.review_stream_ingest(spark, "", source=source, out=out)
    assert fact.count() == msgs.count()
    got = sorted((r.msg_offset, r.product_id, r.review_text) for r in fact.collect())
    want = sorted((r.msg_offset, r.product_id, r.review_text)
                  for r in decode_reviews(msgs).collect())
    assert got == want


def test_running_ratings_survive_restart(spark, tmp_path):
    msgs, parts = _split_messages(spark, str(tmp_path / "staged"), parts=2)
    source_dir = tmp_path / "topic"
    source_dir.mkdir()
    out = str(tmp_path / "ratings")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), source_dir / f"batch{i}-{f}")
        result = jobs.stream_product_ratings(spark, "", source=FolderSource(str(source_dir)),
                                             out=out)
    whole = jobs.stream_product_ratings(spark, "", source=FolderSource(str(source_dir)),
                                        out=str(tmp_path / "whole"))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, whole.collect()))


def test_publish_has_one_record_per_fact(spark, tmp_path):
    root = scale_dir("0.001")
    published = jobs.review_stream_publish(spark, root, out=str(tmp_path / "pub"))
    values = [r.value for r in published.collect()]
    assert len(values) == len(set(values))
    archived = jobs.publish_and_archive(spark, root, out=str(tmp_path / "arch"))
    assert archived.count() == published.count()


def test_archive_is_taken_from_what_was_sent(spark, tmp_path):
    from retailflow.streaming import reviews as streams
    from retailflow.streaming.sources import FolderSink
    staged, sent = str(tmp_path / "staged"), str(tmp_path / "sent")
    spark.range(20).write.parquet(staged)
    # The texts differ whenever the batch is computed.
    messages = (spark.readStream.schema("id long").parquet(staged)
                .select(F.col("id").alias("product_id"), F.encode(F.expr("uuid()"), "UTF-8").alias("value")))
    for run in ("stopped before archiving", "again"):
        archive = str(tmp_path / run / "archive")
        streams.start_publish_and_archive(messages, FolderSink(sent), archive,
                                          str(tmp_path / run / "checkpoint")).awaitTermination()
        delivered = spark.read.parquet(*streams.completed_batches(spark, sent))
        assert sorted(map(tuple, jobs.read_archive(spark, archive).collect())) \
            == sorted((r.product_id, r.value.decode()) for r in delivered.collect())


def test_bounded_consumption_is_per_run(spark):
    root = scale_dir("0.001")
    for limit in (0, 7, 10**9):
        got = jobs.consume_bounded(spark, root, limit=limit)
        total = spark.read.parquet(os.path.join(root, "review_messages.parquet")).count()
        assert got.count() == min(limit, total)
    assert jobs.consume_bounded(spark, root, limit=5).count() == 5


def test_compacted_log_gives_the_same_values(spark, tmp_path):
    from retailflow.streaming import reviews as streams
    msgs, parts = _split_messages(spark, str(tmp_path / "staged"), parts=3)
    source_dir = tmp_path / "topic"
    source_dir.mkdir()
    out = str(tmp_path / "ratings")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), source_dir / f"batch{i}-{f}")
        jobs.stream_product_ratings(spark, "", source=FolderSource(str(source_dir)), out=out)
        if i == 1:
            before = sorted(map(tuple, streams.current_values(spark, f"{out}/changes",
                                                              "product_id").collect()))
            streams.compact_changes(spark, f"{out}/changes", "product_id")
            after = sorted(map(tuple, streams.current_values(spark, f"{out}/changes",
                                                             "product_id").collect()))
            assert after == before
    final = streams.current_values(spark, f"{out}/changes", "product_id")
    whole = jobs.stream_product_ratings(spark, "", source=FolderSource(str(source_dir)),
                                        out=str(tmp_path / "whole"))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, whole.collect()))


def test_jobs_compact_a_long_change_log(spark, tmp_path, monkeypatch):
    from retailflow.streaming import reviews as streams
    msgs, parts = _split_messages(spark, str(tmp_path / "staged"), parts=3)
    source_dir = tmp_path / "topic"
    source_dir.mkdir()
    out = str(tmp_path / "days")
    monkeypatch.setattr(jobs, "COMPACT_AFTER_BATCHES", 2)
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), source_dir / f"batch{i}-{f}")
        result = jobs.stream_reviews_over_time(spark, "", source=FolderSource(str(source_dir)),
                                               out=out)
    assert streams.batches_since_base(spark, f"{out}/changes") < 2
    whole = jobs.stream_reviews_over_time(spark, "", source=FolderSource(str(source_dir)),
                                          out=str(tmp_path / "whole"))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, whole.collect()))


def test_the_topic_may_be_a_file_or_a_folder(spark, tmp_path):
    from retailflow.jobs.streams import consume_bounded, stream_product_ratings
    table = spark.read.parquet(f"{scale_dir()}/review_messages.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "review_messages.parquet"))
    for job in (consume_bounded, stream_product_ratings):
        assert job(spark, str(tmp_path)).count() == job(spark, scale_dir()).count() > 0


def test_delivery_report_in_any_order_and_after_a_restart(spark, tmp_path):
    """The same messages in other batches, in reverse and with a stop in between."""
    table = spark.read.parquet(f"{scale_dir()}/review_messages.parquet")
    expected = sorted(map(tuple, jobs.stream_delivery_report(spark, scale_dir()).collect()))
    topic = str(tmp_path / "topic")
    table.filter("msg_offset % 3 = 0").orderBy(F.desc("produced_at")).repartition(3).write.parquet(topic)
    source, out = FolderSource(topic, max_files=1), str(tmp_path / "report")
    part = jobs.stream_delivery_report(spark, "", source=source, out=out)
    assert part.agg(F.sum("deliveries")).first()[0] == table.filter("msg_offset % 3 = 0").count()
    table.filter("msg_offset % 3 > 0").repartition(2).write.mode("append").parquet(topic)
    whole = jobs.stream_delivery_report(spark, "", source=source, out=out)
    assert sorted(map(tuple, whole.collect())) == expected


def test_messages_are_parsed_once(spark):
    from retailflow.plans import messages
    from retailflow.streaming.reviews import product_ratings
    table = spark.read.parquet(f"{scale_dir()}/review_messages.parquet")
    parses = lambda df: df._jdf.queryExecution().executedPlan().toString().count("parseJson")
    assert parses(messages.producer_metrics(table)) <= parses(messages.decode_reviews(table))
    assert parses(product_ratings(table)) <= parses(messages.decode_reviews(table))


def test_latest_ratings_ignore_order_and_repeats(spark, tmp_path):
    """Latest messages first, every message delivered twice, and a restart between all files."""
    msgs, parts = _split_messages(spark, str(tmp_path / "staged"))
    source_dir = tmp_path / "topic"
    source_dir.mkdir()
    out = str(tmp_path / "latest")
    for i, part in enumerate([*reversed(parts), *parts]):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), source_dir / f"batch{i}-{f}")
        result = jobs.stream_latest_ratings(spark, "", source=FolderSource(str(source_dir)), out=out)
    whole = jobs.stream_latest_ratings(spark, scale_dir("0.001"), out=str(tmp_path / "whole"))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, whole.collect()))
