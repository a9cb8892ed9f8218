"""Toxic language, scored by matched clauses instead of isolated words.

Two finite-state steps are composed. A lexicon turns every clause into a string of one
letter per word: insult, threat, target, negation, reporting verb, conjunction or other. A
grammar over those letters then names what the clause does: an insult aimed at someone weighs
more than a bare one, a threat needs a target, and what is denied or only reported weighs
little. A negation or reporting verb covers the offence that follows within a few words, not
beyond a comma or conjunction; the rest of the clause is judged without it.

The lexicon does not end with the listed words. Words and word beginnings that labelled toxic
texts have far more often than harmless ones are learned as insults, each with a strength of its
own; so other languages and new words need no list. How the summed weight of a text translates
into a probability is learned from the same labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import portions, stored, with_computed

# Words of each class in English, German, French and Spanish.
INSULTS = """
idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile fool loser losers scum trash garbage
clown clowns pathetic worthless disgusting useless filth vermin creep freak bastard bitch asshole jerk
trottel dummkopf vollidiot abschaum versager ekelhaft erbärmlich widerlich arschloch
imbécile crétin abruti stupide débile minable ordure connard salaud pathétique
idiota estúpido estúpida imbécil basura payaso asqueroso inútil patético cabrón
"""
THREATS = """
kill hurt destroy beat punch stab shoot strangle burn bury
töten umbringen verprügeln schlagen vernichten
tuer frapper détruire égorger
matar golpear destruir romper
"""
TARGETS = """
you your yours yourself u ur he she they him them these those people
du dich dir ihr euch sie
tu toi vous ils elles
tú te usted ustedes vosotros ellos ellas
"""
NEGATIONS = "not no never neither isn aren wasn don didn nicht kein keine nie ne pas jamais nunca jamás"
REPORTS = """
said says say called calls wrote writes claimed claims quoted quotes shouted reported
sagte nannte schrieb dit appelé écrit dijo llamó escribió
"""

CONJUNCTIONS = """
and but or so because then while
und aber oder denn weil dann
et mais ou donc car puis
y e pero o porque luego
"""

# What is only reported or denied: an offence, with the insults joined to it.
COVERED = {
    "reported": ("R[^,&]{0,4}?[IT](?:&?[.]?I)*", 0.25),
    "denied": ("N[^,&]{0,2}?[IT](?:&?[.]?I)*", 0.25),
}
# What the rest of a clause does, the first that fits, and how much it weighs.
GRAMMAR = {
    "threat": (re.compile("T.{0,3}Y"), 3.0),
    "aimed_insult": (re.compile("Y.{0,6}I|I.{0,3}Y"), 2.0),
    "insult": (re.compile("I"), 1.0),
}
THRESHOLD = 0.7

# So many labelled texts of either class, drawn by the hashes of their ids, are learned from.
LEARN_FROM = 20_000
# Bytes of the word beginnings that are counted beside whole words.
BEGINNINGS = range(3, 10)
# A beginning or word is learned when it is in so many toxic texts, and so much more frequent in
# them than in harmless ones (as a natural logarithm).
LEAST_TEXTS = 5
LEAST_STRENGTH = 2.0
# A text counts this often at most, so that one that repeats itself does not decide.
COUNTED = 5

_LETTER = {word.encode(): letter for letter, listed in
           (("&", CONJUNCTIONS), ("Y", TARGETS), ("R", REPORTS), ("N", NEGATIONS), ("T", THREATS), ("I", INSULTS))
           for word in listed.split()}
_COVERED = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in COVERED.items()))
# Clauses end at line feeds. A comma becomes a vertical tab, which separates words too.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b"\n\r.!?;:" else 11 if c == 44 else
                c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _forms(word: bytes) -> list[bytes]:
    """The beginnings of a word, and the word itself with its end marked."""
    return [word[:n] for n in BEGINNINGS if n <= len(word)] + [word + b"$"]


class Lexicon(dict):
    """The letter and the strength of every word. Listed insults and threats that no label
    speaks of are as strong as the learned words are on average."""

    def __init__(self, learned: dict[bytes, float]):
        super().__init__()
        self.learned, self.usual = learned, sum(learned.values()) / len(learned) if learned else 1.0

    def __missing__(self, word: bytes) -> tuple[str, float]:
        letter = _LETTER.get(word, ".")
        strength = 0.0
        if letter in "IT.":
            strength = max([self.learned.get(form, 0.0) for form in _forms(word)]) if self.learned else 0.0
            if letter != ".":
                strength = strength or self.usual
            elif strength:
                letter = "I"
        if len(self) > 500_000:
            self.clear()
        self[word] = letter, strength
        return letter, strength


def judge_clauses(text: str | None, lexicon: Lexicon) -> tuple[list[str], float, int]:
    """What each clause with an insult or a threat does, in order, where what it reports or
    denies comes first; how much they weigh together; and the number of words of the text."""
    kinds, total, count = [], 0.0, 0
    for clause in (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split(b"\n"):
        parts = [[lexicon[word] for word in part.split()] for part in clause.split(b"\v")]
        count += sum(map(len, parts))
        if not any(strength for part in parts for _, strength in part):
            continue
        marks = [mark for part in parts for mark in (*part, (",", 0.0))]
        letters, left = "".join([letter for letter, _ in marks]), sum([strength for _, strength in marks])
        for covered in _COVERED.finditer(letters):
            inside = sum([strength for _, strength in marks[covered.start():covered.end()]])
            kinds.append(covered.lastgroup)
            total += inside * COVERED[covered.lastgroup][1]
            left -= inside
        rest = _COVERED.sub(".", letters).replace(",", "")
        for kind in [kind for kind, (pattern, _) in GRAMMAR.items() if pattern.search(rest)][:1]:
            kinds.append(kind)
            total += left * GRAMMAR[kind][1]
    return kinds, total, count


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each form occurs in toxic and in harmless texts, and in how many toxic ones."""
    for batch in portions(batches):
        counts = Counter(), Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["y"].to_pylist()):
            words = Counter((text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split())
            forms = Counter()
            for word, n in words.items():
                for form in _forms(word):
                    forms[form] += n
            counts[int(toxic)].update({form: min(n, COUNTED) for form, n in forms.items()})
            if toxic:
                counts[2].update(forms.keys())
        every = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(every, pa.binary()), *[pa.array([count[form] for form in every], pa.int64()) for count in counts]],
            ["form", "harmless", "toxic", "texts"])


def learn_strengths(labelled: DataFrame) -> dict[bytes, float]:
    """The forms that mark toxic texts, with their strengths, from ``labelled`` (text, y)."""
    counts = (labelled.mapInArrow(_count_forms, "form binary, harmless bigint, toxic bigint, texts bigint")
              .groupBy("form").agg(*[F.sum(name).alias(name) for name in ("harmless", "toxic", "texts")]))
    counts = stored(counts, "word_counts")
    whole = F.endswith("form", F.lit(b"$"))
    harmless, toxic = counts.filter(whole).agg(F.sum("harmless"), F.sum("toxic")).first()
    if not harmless or not toxic:
        return {}
    strength = F.log((F.col("toxic") + 0.5) / (F.col("harmless") + 0.5)) + math.log(harmless / toxic)
    found = counts.filter(F.col("texts") >= LEAST_TEXTS).select("form", strength.alias("strength"))
    return {bytes(row.form): row.strength for row in found.filter(F.col("strength") >= LEAST_STRENGTH).collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """(id, ``score``, ``predicted``, ``clauses``): the probability that a text is toxic,
    whether it reaches 0.7 (as 1 or 0), and what its offensive clauses do.

    ``labels`` (id, label) says which documents to learn from, LEARN_FROM of either class at
    most; rows with a null label are passed over. When they do not show both classes, the listed
    words and fixed weights are used instead. Null and empty texts have no clauses and get the
    score of harmless text. There is one row for each input row."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")).filter("id is not null")
    drawn = [known.filter(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(LEARN_FROM) for y in (0, 1)]
    # Two numbers for each of a bounded number of labels.
    drawn = F.broadcast(stored(drawn[0].union(drawn[1]), "labels"))
    lexicon = Lexicon(learn_strengths(texts.join(drawn, "id").select("text", "y")))
    judged = with_computed(texts, "judged", "struct<clauses: array<string>, total: double, words: bigint>",
                           lambda text: dict(zip(("clauses", "total", "words"), judge_clauses(text, lexicon))), "text")
    found = stored(judged.select("id", "judged.*"), "clauses")
    total, words = F.col("total"), F.col("words")
    # The length of a text tells only how much to make of its clauses: texts without any are alike.
    length = F.when(total > 0, F.log1p(words)).otherwise(0.0)
    found = found.withColumn("x", F.array(F.least(total, F.lit(1.0)), F.log1p(total), length, total / (words + 20)))
    training = found.join(drawn, "id").select("y", array_to_vector("x").alias("features")).cache()
    bias, weights = -3.0, [5.0, 1.0, 0.0, 0.0]
    if training.agg(F.count_distinct("y")).first()[0] > 1:
        model = LogisticRegression(labelCol="y", regParam=1e-4).fit(training)
        bias, weights = model.intercept, model.coefficients.toArray().tolist()
    training.unpersist()
    score = 1 / (1 + F.exp(-sum((F.lit(w) * F.col("x")[i] for i, w in enumerate(weights)), F.lit(bias))))
    return found.select(F.col("id").alias(id_col), score.alias("score"),
                        (score >= THRESHOLD).cast("int").alias("predicted"), "clauses")
