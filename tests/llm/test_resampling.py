"""Importance resampling against a plain count of features, with odd texts among them."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from retailflow.llm import crc, resampling


def test_crcs_of_parts():
    data = random.Random(1).randbytes(70_000)
    running = crc.running_crcs(data)
    assert all(running[n] == crc32(data[:n]) for n in (0, 1, 127, 128, 129, 70_000))
    rng = random.Random(2)
    parts = [sorted(rng.choices(range(len(data) + 1), k=2)) for _ in range(300)] + [[5, 5], [0, 70_000], [9, 265]]
    starts, ends = (crc.np.array(side) for side in zip(*parts))
    assert crc.part_crcs(running, starts, ends).tolist() == [crc32(data[a:b]) for a, b in parts]
    assert crc.running_crcs(b"").tolist() == [0]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def features(text, width):
    found = words(text)
    return [crc32(" ".join(found[i:i + n]).encode()) % 100 for n in range(1, width + 1) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("width", [1, 3])
def test_drawn_documents_equal_a_plain_count(spark, width):
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices(["Ab", "c", "Éa!", "x-9", "...", "\n"], k=rng.randrange(40)))) for i in range(150)]
    texts += [(200, None), (201, ""), (202, "?! "), (203, "long " * 40_000), (204, "y" * 300_000)]
    target = ["ab c", "AB x", None, "éa c c"]
    docs = spark.createDataFrame([(i, text, 0) for i, text in texts], "doc_id long, text string, weight int").repartition(3)
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    source, wanted = (Counter(b for text in side for b in features(text, width)) for side in (dict(texts).values(), target))
    s, t = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 100) / ((source[b] + 1) * (t + 100)))) for b in range(100)]
    expected = {}
    for i, text in texts:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(text, width))
        expected[i] = [len(features(text, width)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    allowed = sorted((i for i, text in texts if len(words(text)) >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(allowed[:len(allowed) // 10], 1):
        expected[i][3] = rank
    got = resampling.resample(docs, benchmark, width=width, buckets=100).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == expected


def test_empty_tables_and_repeated_rows(spark):
    kind = "doc_id long, text string"
    none, some = spark.createDataFrame([], kind), spark.createDataFrame([(1, "a " * 30)] * 20 + [(None, None)], kind)
    assert resampling.resample(none, some).count() == 0
    got = resampling.resample(some, none).collect()
    assert len(got) == 21 and sorted(r.rank for r in got if r.rank) == [1, 2]
