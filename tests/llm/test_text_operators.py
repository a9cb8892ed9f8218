"""Each text operator against brute force, an exact round trip, or worked examples, with
null, empty, repeated and very long texts. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import pytest

from retailflow.llm import bpe, chat, contamination, credentials, licences, lines, neardup, passages, simhash, toxicity
from retailflow.llm.components import components

DOCS = "doc_id long, text string, component string"


def docs(spark, texts):
    return spark.createDataFrame([(i, text, "other") for i, text in texts], DOCS).repartition(3)


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]


def edited(words, seed, changes):
    words, rng = list(words), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 120)
    texts = [(i, " ".join(edited(base, i, i % 8))) for i in range(60)]
    texts += [(100 + i, " ".join(prose(i, 40))) for i in range(20)]
    texts += [(200, None), (201, ""), (202, " \n"), (203, "Two Words"), (204, "two  words"), (205, "x " * 30_000),
              (206, "X " * 30_000)]
    sets = {}
    for i, text in texts:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in component):
            break
    got = {r.doc_id: r for r in neardup.near_duplicates(docs(spark, texts)).collect()}
    assert {i: r.component_id for i, r in got.items()} == component
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == component[i]) for i, r in got.items())
    assert neardup.near_duplicates(docs(spark, [])).count() == 0


def test_near_duplicate_keys_are_made_of_shared_collections_only(spark):
    apart = [(i, 9, [100 * i + place for place in range(neardup.COLLECTIONS)]) for i in range(1, 6)]
    # 7 has collections 0, 1 and 2 of 1, and 8 has 2 and 3 of 2; two sets may have one id.
    rows = apart + [(7, 9, [100, 101, 102, *range(-16, -3)]), (8, 9, [-50, -51, 202, 203, *range(-40, -28)]),
                    (8, 9, [-60 - place for place in range(neardup.COLLECTIONS)])]
    nodes = lambda some: spark.createDataFrame(some, "id long, n long, c array<int>")
    keys = lambda some: neardup._keys(neardup._with_common(nodes(some)))
    assert keys(apart).count() == 0
    made = keys(rows).collect()
    assert {(r.id, neardup.TABLES[r.table]) for r in made} == {
        *[(i, pair) for i in (1, 7) for pair in ((0, 1), (0, 2), (1, 2))], (2, (2, 3)), (8, (2, 3))}
    holders = Counter(r.key for r in made)
    assert sorted(r.id for r in made if holders[r.key] > 1) == [1, 1, 1, 2, 7, 7, 7, 8]


def test_near_duplicates_at_a_lower_limit(spark):
    assert neardup._least_agreeing(75) == 851 and neardup._rows(75) == 3 and neardup._least_agreeing(50) < 768
    texts = []
    for i in range(0, 60, 2):
        words = prose(i, 200)
        texts += [(i, " ".join(words)), (i + 1, " ".join(words[:135] + prose(1000 + i, 65)))]
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs(spark, texts), percent=50).collect()}
    assert got == {i: i - i % 2 for i in range(60)}
    with pytest.raises(ValueError):
        neardup.near_duplicates(docs(spark, texts), percent=42)


@pytest.mark.parametrize("links_a_task", [50_000, 20])
def test_components_of_a_long_chain(spark, monkeypatch, links_a_task):
    monkeypatch.setattr("retailflow.llm.components.LINKS_A_TASK", links_a_task)
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_repeated_passages_go_but_short_sentences_stay(spark):
    passage = " ".join(prose(3, 12)) + ". " + " ".join(prose(4, 14)) + "! Yes."
    texts = [(1, f"Start here. {passage} More."), (2, f"Something else. {passage} Yes."), (3, "Yes. Alone."), (4, None),
             (5, "")]
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs(spark, texts)).collect()}
    assert [got[i].text for i in (1, 3, 4, 5)] == [texts[0][1], "Yes. Alone.", None, ""]
    assert got[2].text == "Something else. Yes. Yes." and got[2].repeats_of == [1]
    (span,) = got[2].removed
    assert texts[1][1][:span.start] + texts[1][1][span.end:] == got[2].text


def test_every_later_copy_of_a_sentence_goes(spark):
    texts = [(1, "We ship on all days. Thank you."), (2, "New here. We ship on all days. Really new."),
             (3, "Thank you. Other words. We ship on all days.")]
    got = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs(spark, texts)).collect()}
    assert got == {1: texts[0][1], 2: "New here. Really new.", 3: "Thank you. Other words. "}


def test_short_sentences_go_by_their_own_length(spark):
    texts = [(1, "We ship on all days. Yes. No thanks. OK."), (2, "Thank you. Now here."),
             (3, "Thank you. Other words here. We ship on all days."), (4, "Yes. No thanks. OK.")]
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs(spark, texts)).collect()}
    assert got[3].text == "Thank you. Other words here. " and got[3].repeats_of == [1]
    assert got[4].text == texts[3][1] and got[4].repeats_of == []
    every = {r.doc_id: r for r in passages.drop_repeated_passages(docs(spark, texts), min_words=1).collect()}
    assert (every[3].text, every[3].repeats_of, every[4].text) == ("Other words here. ", [1, 2], "")


@pytest.mark.parametrize("min_words", [1, 4])
def test_passages_equal_brute_force(spark, min_words):
    rng = random.Random(9)
    said = [" ".join(prose(i, rng.randrange(1, 8))).capitalize() + rng.choice(".!?") for i in range(40)]
    texts = [(i, rng.choice([" ", "\n"]).join(rng.choices(said, k=rng.randrange(12)))) for i in range(80)] + [(90, None)]
    first, expected = {}, {}
    for i, text in texts:
        left, of = "", set()
        for start, end in passages.units(text or ""):
            words = text[start:end].lower().split()
            if len(words) >= min_words and tuple(words) in first:
                of.add(first[tuple(words)])
            else:
                left += text[start:end]
                first.setdefault(tuple(words), i)
        expected[i] = (None if text is None else left, sorted(of))
    got = passages.drop_repeated_passages(docs(spark, texts), min_words=min_words).collect()
    assert {r.doc_id: (r.text, r.repeats_of) for r in got} == expected


def test_repeated_lines_keep_the_first_occurrence(spark):
    texts = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "b\nc"), (4, None), (5, ""), (6, "s\nt\nu\ns\nt\nu"),
             (7, "q\nq\nq\nq\nq")]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert {i: r.text for i, r in got.items()} == {
        1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc", 4: None, 5: "", 6: "s\nt\nu", 7: "q\nq\nq"}
    assert [tuple(s) for s in got[2].removed] == [(2, 8)] and got[2].component == "other"


@pytest.mark.parametrize("seed", range(30))
def test_chat_texts_read_back(seed):
    rng = random.Random(seed)
    bits = ["\\", "###", "</turn>", "\n", ": ", "### user: ", "é", "ok", "</turn>\n"]
    turns = [("".join(rng.choices(["user", ":", "\\", "\n", "a"], k=rng.randrange(4))),
              "".join(rng.choices(bits, k=rng.randrange(9)))) for _ in range(6)]
    assert [turn[:2] for turn in chat.parse(chat.render(turns))] == turns


def test_conversations_with_nulls(spark):
    rows = [(1, 2, "assistant", "b</turn>"), (1, 1, "user", None), (1, None, None, "first"), (2, 1, "assistant", "c")]
    df = chat.read_back(chat.format_conversations(spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string")))
    got = {r.conv_id: r.back for r in df.collect()}
    assert [tuple(t) for t in got[1].turns] == [("", "first"), ("user", ""), ("assistant", "b</turn>")]
    assert got[1].learned == "b</turn>" and got[2].learned == "c"


def test_contamination_by_blocks_and_whole(spark, monkeypatch):
    question = prose(5, 20)
    benchmark = spark.createDataFrame([(1, " ".join(question)), (2, "Short, item"), (3, None), (4, "")],
                                      "item_id long, text string")
    texts = [(1, "Intro " + ", ".join(question[3:18]).upper() + " end"), (2, "a short-item here"), (3, None),
             (4, " ".join(question[:12])), (5, "")]
    for size in (contamination.BLOCK_BYTES, 40):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", size)
        got = {r.doc_id: r.contamination for r in
               contamination.find_contamination(docs(spark, texts), benchmark).collect()}
        assert {i: (c.n_words, c.n_hit, c.items) for i, c in got.items()} == {
            1: (17, 15, ["1"]), 2: (4, 2, ["2"]), 3: (0, 0, []), 4: (12, 0, []), 5: (0, 0, [])}
        assert texts[1][1][got[2].spans[0].start:got[2].spans[0].end] == "short-item"


def test_toxicity_grammar_and_held_out_accuracy(spark):
    kinds = {"You are an idiot.": ["aimed_insult"], "Not an idiot": ["denied"], "They said idiot": ["reported"],
             "I will hurt you": ["threat"], "hurt": [], "What trash!": ["insult"], None: []}
    assert {text: toxicity.judge_clauses(text, toxicity.Lexicon({}))[0] for text in kinds} == kinds
    texts = [(i, " ".join(prose(i, 30) + (["moron"] if i % 4 == 0 else []))) for i in range(200)] + [(900, None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs(spark, texts), labels).collect()}
    assert all(got[i].predicted == (i % 4 == 0) for i in range(200)) and 0 < got[900].score < 0.5
    unlabelled = toxicity.score_toxicity(docs(spark, texts[:8]), labels.filter("false"))
    assert {r.doc_id for r in unlabelled.filter("predicted = 1").collect()} == {0, 4}


def test_toxic_words_are_learned(spark):
    """Invented words with changing ends, which no list has, mark the toxic texts."""
    rng = random.Random(8)
    ends = ["an", "il", "os", "ex", "ur"]
    texts = [(i, " ".join(rng.choices(["wenib", "torla", "miseg", "kadun"], k=40) + ["zorgle" + rng.choice(ends)] * (2 if i % 5 == 0 else 0)))
             for i in range(400)] + [(900, ""), (901, None)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs(spark, texts), labels).collect()}
    assert {i for i, r in got.items() if r.predicted} == set(range(0, 400, 5))
    lexicon = toxicity.Lexicon({b"zorgle": 4.0})
    (plain, much, words), (denied, less, _) = (toxicity.judge_clauses(text, lexicon) for text in ("You zorglex", "Not a zorglex"))
    assert (plain, much, words) == (["aimed_insult"], 8.0, 2) and (denied, less) == (["denied"], 1.0)


def test_reported_speech_covers_only_what_the_verb_governs():
    kinds = {"As I said, I will kill you": ["threat"], "he called and you are a worthless idiot": ["aimed_insult"],
             "He said that you are a stupid and worthless fool": ["reported"], "You, sir, are an idiot": ["aimed_insult"],
             "he said it again when we met at the old station you are an idiot": ["aimed_insult"],
             "They called him stupid, but I will hurt you": ["reported", "threat"],
             "Not now, you idiot": ["aimed_insult"], "You are not an idiot": ["denied"]}
    assert {text: toxicity.judge_clauses(text, toxicity.Lexicon({}))[0] for text in kinds} == kinds


def test_credentials_need_their_complement(spark):
    # Invented strings in the shape of credentials.
    lone = "x" * 10 + " Zk4Jw8Qm2Rt6Yp0Lc3Vb7 " + "y" * 10
    texts = [(1, 'password = "short" Token: abcdefgh1'), (2, lone), (3, "user_name=anna" + lone + "https://db.example/x"),
             (4, "user_name=anna" + " " * 900 + lone), (5, None), (6, "AKIA" + "Q" * 12 + " " + "0af" * 11)]
    got = {r.doc_id: r for r in credentials.find_credentials(docs(spark, texts)).collect()}
    base = {i: [(s.kind, texts[i - 1][1][s.start:s.end]) for s in r.base] for i, r in got.items() if r.base}
    assert base == {1: [("assign", "Token: abcdefgh1")], 6: [("access", "AKIA" + "Q" * 12), ("hex", "0af" * 11)]}
    assert {i: [s.kind for s in r.linked] for i, r in got.items() if r.linked} == {3: ["identifier", "random", "endpoint"]}


def test_places_of_credentials_equal_a_plain_search(spark):
    # Invented strings in the shape of credentials.
    rng = random.Random(10)
    bits = ["token=", "password: ", "AKIA", "Q" * 13, "0af" * 11, "abcd1234", " ", "\n", "é😀", "=", '"', "api_key = '"]
    texts = [(i, "".join(rng.choices(bits, k=40))) for i in range(60)] + [(100, "token=abcdefgh1 é " * 1500), (101, None)]
    kinds = [("assign", credentials.ASSIGN, 2, 8), ("access", credentials.ACCESS, 0, 16), ("hex", credentials.HEX, 0, 32)]
    expected = {i: sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(kinds)
                          for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least) for i, text in texts}
    got = credentials.find_credentials(docs(spark, texts)).collect()
    assert {r.doc_id: [tuple(span) for span in r.base] for r in got} == expected


def test_assigned_and_hexadecimal_secrets_confirm_their_surroundings(spark):
    # Invented strings in the shape of credentials.
    texts = [(1, "user_name=anna password=hunter2222 https://db.example/x"), (2, "login: anna " + "0af" * 11),
             (3, "password=hunter2222 https://db.example/x"), (4, "user_name=anna https://db.example/x")]
    got = {r.doc_id: r for r in credentials.find_credentials(docs(spark, texts)).collect()}
    assert {i: [s.kind for s in r.base] for i, r in got.items()} == {1: ["assign"], 2: ["hex"], 3: ["assign"], 4: []}
    assert {i: [s.kind for s in r.linked] for i, r in got.items()} == {
        1: ["identifier", "endpoint"], 2: ["identifier"], 3: [], 4: []}


def test_licences_by_canonical_text(spark):
    mit = next(text for name, text in licences.KNOWN if name == "MIT" and len(text) > 200)
    texts = [(1, "Copyright (c) 2020 A. Body\n" + mit.upper().replace(",", " ,")), (2, "Words. All  rights reserved!\nMore"),
             (3, "all rights"), (4, None), (5, "")]
    got = {r.doc_id: (r.licences, r.is_licence) for r in
           licences.find_licences(docs(spark, texts), licences.known_licences(spark)).collect()}
    assert got == {1: (["MIT"], True), 2: (["all-rights-reserved"], False)}


def test_complete_licences_with_titles_and_inside_other_text(spark):
    mit = next(text for name, text in licences.KNOWN if name == "MIT" and len(text) > 200)
    full = dict(reversed(licences.complete_licences()))
    bsd = full["BSD-3-Clause"].replace("the University", "Made Up Inc.").replace("THE REGENTS", "THE OWNERS")
    texts = [(1, "MIT License\n\nCopyright (c) 2020 A. Body\n\n" + mit), (2, "# Tool\nRun it.\n" + mit + "\nThanks to all."),
             (3, "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\n" + full["Apache-2.0"]),
             (4, "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n" + full["GPL-3.0"].split("How to Apply")[0]),
             (5, "Copyright (c) 2021, Made Up Inc.\nAll rights reserved.\n\n" + bsd), (6, mit.replace("free of charge", "for a fee")),
             (7, "Mozilla Public License Version 2.0\n=====\n\n" + full["MPL-2.0"]), (8, "ISC License\n\n" + full["ISC"])]
    got = {r.doc_id: (r.licences, r.is_licence) for r in
           licences.find_licences(docs(spark, texts), licences.known_licences(spark)).collect()}
    assert got == {1: (["MIT"], True), 2: (["MIT"], False), 3: (["Apache-2.0"], True), 4: (["GPL-3.0"], True),
                   5: (["BSD-3-Clause", "all-rights-reserved"], True), 7: (["MPL-2.0"], True), 8: (["ISC"], True)}


def test_bounded_lookahead_equals_merging_everything():
    rng = random.Random(2)
    for _ in range(40):
        tokens = {bytes([b]): i for i, b in enumerate(b"abc")}
        merges = []
        while len(merges) < 25:
            pair = tuple(rng.choices(list(tokens), k=2))
            if b"".join(pair) not in tokens and len(b"".join(pair)) < 9:
                merges.append(pair)
                tokens[b"".join(pair)] = len(tokens)
        vocabulary = bpe.Vocabulary(tokens, merges)
        text = bytes(rng.choices(b"abc", k=600))
        assert list(vocabulary.stream(text)) == vocabulary.merge(text)


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, library = random.Random(3), tokenizers.Tokenizer.from_file(path)
    letters = "abest ,.'!=\n\t\x1c\x85\xa0éß²½01Ⅷ一文😀Ж've <|endoftext|>"
    texts = [(i, "".join(rng.choices(letters, k=60)) + "<|endoftext|>" * (i % 3)) for i in range(200)]
    texts += [(500, None), (501, ""), (502, "=" * 20_000)]
    for row in bpe.encode_documents(docs(spark, texts), path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == (row.text or "") and row.component == "other"


def test_fingerprint_search_equals_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        near = rng.choice(rows)[1] if rows and i % 2 else [rng.getrandbits(63), rng.getrandbits(63)]
        rows.append((i, [near[0] ^ (1 << rng.randrange(63)), near[1]]))
    differ = lambda a, b: sum((x ^ y).bit_count() for x, y in zip(a, b))
    prints = spark.createDataFrame(rows, "id long, bits array<bigint>")
    got = {r.id: r.near for r in simhash.near_fingerprints(prints, prints["id"] % 10 == 0).collect()}
    assert got == {i: sum(differ(a, b) <= simhash.RADIUS for _, b in rows) - 1 for i, a in rows if i % 10 == 0}


def test_fingerprints_find_edited_copies(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(200):
        bits = [rng.getrandbits(64), rng.getrandbits(64)]
        for distance in (simhash.RADIUS, simhash.RADIUS + 1):
            flipped = sum(1 << bit for bit in rng.sample(range(128), distance))
            pairs.append((bits, [bits[0] ^ flipped >> 64, bits[1] ^ flipped % 2**64]))
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    rows = [(i, [signed(x) for x in bits]) for i, bits in enumerate(bits for pair in pairs[::2] for bits in pair)]
    rows += [(1000 + i, [signed(x) for x in pairs[2 * i + 1][1]]) for i in range(200)]
    prints = spark.createDataFrame(rows, "id long, bits array<bigint>")
    differ = lambda a, b: sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a, b))
    got = {r.id: r.near for r in simhash.near_fingerprints(prints, prints["id"] < 100).collect()}
    assert got == {i: sum(differ(a, b) <= simhash.RADIUS for _, b in rows) - 1 for i, a in rows[:100]}
    base = prose(6, 500)
    texts = docs(spark, [(1, " ".join(base)), (2, " ".join(edited(base, 1, 12))), (3, " ".join(prose(7, 500)))])
    prints = simhash.fingerprints(texts.withColumnRenamed("doc_id", "id"), ["id"])
    assert {r.id: r.near for r in simhash.near_fingerprints(prints, prints["id"] > 0).collect()} == {1: 1, 2: 1, 3: 0}


def test_next_document_across_ranges(spark):
    texts = [(i * i, f"text {i}") for i in range(50)]
    got = {r.id: (r.next_id, r.next_text) for r in simhash.with_next(docs(spark, texts)).collect()}
    assert got == {i * i: ((i - 1) % 50 * ((i - 1) % 50), f"text {(i - 1) % 50}") for i in range(50)}
    assert simhash.with_next(docs(spark, [])).count() == 0
