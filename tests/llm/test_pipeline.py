"""Every stage of the corpus pipeline alone, on made-up documents with null, empty, repeated and
very long texts, rows that repeat an id or have none, and columns named like those of the stages."""

import os
from collections import Counter

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, removed string, contamination string"
LONG = " ".join(f"word{n % 7919}" for n in range(60_000))
ODD = [(900, None), (901, ""), (902, LONG), (903, "once"), (903, "twice"), (None, "nobody"), (None, None)]
BENCHMARK = " ".join(f"question{n}" for n in range(20))


def _docs(spark, texts):
    rows = [(i, text, "en", "made up", None if text is None else len(text), "a", "b", "c") for i, text in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def _rows(frame):
    return Counter((row.doc_id, row.text) for row in frame.collect())


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(150)] + [(None, 1, 1), (3, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name,stage", pipeline.STAGES)
def test_stages_take_an_empty_table(spark, root, name, stage):
    docs = _docs(spark, [])
    kept = stage(spark, docs, root)
    assert kept.collect() == []
    assert name == "tokens" or kept.columns == docs.columns


def test_toxic_documents_go(spark, root):
    plain = [(i, f"A note about thing{i % 9} and thing{i % 7} in the garden") for i in range(150) if i % 4]
    toxic = [(i, f"You are a moron and thing{i % 9} knows it") for i in range(0, 150, 4)]
    kept = pipeline.drop_toxic(spark, _docs(spark, plain + toxic + ODD), root)
    assert _rows(kept) == Counter(plain + ODD)


def test_repeated_lines_go(spark, root):
    shared = "first shared line\nsecond shared line\nthird shared line"
    texts = [(1, f"{shared}\nown end"), (2, f"own start\n{shared}"), (3, shared), (4, "first shared line\nother")]
    docs = _docs(spark, texts + ODD)
    kept = pipeline.cut_repeated_lines(spark, docs, root)
    rows = _rows(kept)
    assert rows[texts[0]] == rows[texts[3]] == 1 and not rows - Counter({row: n for row, n in rows.items() if row[0] != 3})
    assert [text.strip() for i, text in rows if i == 2] == ["own start"]
    assert all(rows[row] == 1 for row in ODD)
    assert all(row.n_chars == len(row.text) for row in kept.filter("text is not null").collect())
    # The number of characters is kept right where there is one, and not needed.
    assert _rows(pipeline.cut_repeated_lines(spark, docs.drop("n_chars"), root)) == rows


def test_one_of_each_group_of_near_copies_stays(spark, root):
    base = [f"w{n}" for n in range(100)]
    texts = [(5, " ".join(base)), (6, " ".join(base)), (7, " ".join([*base[:-1], "new"])), (8, " ".join(base[:40])), (910, LONG)]
    kept = _rows(pipeline.drop_near_copies(spark, _docs(spark, texts + ODD), root))
    assert kept == Counter([texts[0], texts[3], *ODD])


def test_benchmark_passages_go(spark, root):
    texts = [(1, f"Look: {BENCHMARK.upper()}."), (2, BENCHMARK[:60]), (3, f"{LONG} {BENCHMARK}")]
    kept = _rows(pipeline.drop_contaminated(spark, _docs(spark, texts + ODD), root))
    assert kept == Counter([texts[1], texts[2], *ODD])


def test_tokens_decode_to_the_text(spark, root):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary")
    got = pipeline.tokenize(spark, _docs(spark, ODD), root).collect()
    assert Counter((row.doc_id, row.decoded) for row in got) == Counter((i, text or "") for i, text in ODD)
    assert all(bool(row.token_ids) == bool(row.decoded) for row in got)
