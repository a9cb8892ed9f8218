"""The figures and digests of the text jobs, worked out again in plain Python from the same
made-up tables."""

import hashlib
import os
import random
import re

import pytest

from retailflow.llm import queries

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ITEM = " ".join(f"Question{n}" for n in range(15))
TEXTS = {
    1: None, 2: "", 3: " \n\t", 5: "Café ünïcode 😀 text. " * 3, 8: f"Well, {_ITEM.upper()}! And more.",
    9: _ITEM.replace(" ", " - ", 3), 10: "short item", 11: "short items", 12: "long " * 30_000 + "Short. Item",
    # Made-up credentials.
    20: 'PassWord: "hunter2-hunter2" token=short api_key = abcdefgh12345678',
    21: "😀 AKIA" + "Z9" * 8 + " AKIASHORT " + "0123456789abcdef" * 2 + " deadbeef", 22: "secret=" + "ab12" * 10}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(30, _ITEM), (4, "Short item"), (5, None), (6, "?!")], "item_id long, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_contamination(spark, root):
    windows = {}
    for item, text in ((30, _ITEM), (4, "Short item")):
        found = _WORD.findall(_lower(text))
        for at in range(max(1, len(found) - 12)):
            windows.setdefault(tuple(found[at:at + 13]), set()).add(str(item))
    for row in queries.benchmark_contamination(spark, root).collect():
        found = _WORD.findall(_lower(TEXTS[row.doc_id]))
        hit, items = set(), set()
        for window, owners in windows.items():
            for at in range(len(found) - len(window) + 1):
                if tuple(found[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    items |= owners
        assert tuple(row)[:6] == (row.doc_id, len(found), len(hit), len(items), _sha(",".join(sorted(items))),
                                  bool(hit) and 20 * len(hit) >= len(found))


def test_credentials(spark, root):
    kinds = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
              lambda m: len(m[2]) >= 8),
             ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
             ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)]
    rows = queries.leaked_credentials(spark, root).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        spans = sorted((m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, valid) in enumerate(kinds)
                       for m in pattern.finditer(TEXTS[row.doc_id] or "") if valid(m))
        counts = tuple(sum(order == n for _, order, _ in spans) for n in range(3))
        assert tuple(row)[:5] == (row.doc_id, *counts, _sha(",".join(span for *_, span in spans)))
        assert {span for *_, span in spans} <= set(row.spans.split(","))


def test_tokens(spark, root):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in queries.token_round_trip(spark, root).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert tuple(row) == (row.doc_id, len(ids), _sha(",".join(map(str, ids))), _sha(TEXTS[row.doc_id] or ""))


def test_edited_texts(spark, root):
    rows = {row.doc_id: row for row in queries.edited_fingerprints(spark, root).collect()}
    order = sorted(TEXTS, reverse=True)
    for at, i in enumerate(order):
        text, following = TEXTS[i] or "", order[(at + 1) % len(order)]
        third = len(text) // 3
        edited = text[:len(text) - third] + (TEXTS[following] or "")[:third]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), _sha(edited))
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        same = rows[i].fingerprint == rows[following].fingerprint
        assert (rows[i].near_next == 1) == same
    assert rows[1].fingerprint == rows[2].fingerprint == rows[3].fingerprint


def test_chat_texts(spark):
    rng = random.Random(2)
    # Made-up turns with pieces that look like the markup of a template.
    pieces = ["### Assistant:", "\\", "</turn>", "<turn>", "\n", " ", "hello", "ß😀", "\\### User:", ""]
    turns = [(conv, turn, rng.choice(["user", "assistant"]), "".join(rng.choices(pieces, k=rng.randrange(6))) or None)
             for conv in range(20) for turn in range(rng.randrange(1, 6))]
    table = spark.createDataFrame(rng.sample(turns, len(turns)), "conv_id long, turn long, role string, text string")
    rows = queries.chat_texts(table).collect()
    assert len(rows) == 20
    for row in rows:
        own = [(role, text or "") for conv, _, role, text in turns if conv == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert tuple(row)[:5] == (row.conv_id, len(own), _sha("".join(f"{role}\n{text}\n" for role, text in own)),
                                  len(learned), _sha(learned))
