"""Byte-level BPE as a streaming transducer, and its decoder.

A merge can only be undone by text to its right that takes part of it first, with an
earlier rule, and that text can in turn be taken by an earlier rule still. Ranks fall along
such a chain, so it is finite, and the merge list alone says how many bytes it can span:
the *sufficient lookahead*. Once that many bytes after a token have been read, the token is
final. A long run of text is therefore encoded in windows of fixed size, emitting the final
tokens of each and starting the next window behind them.

The vocabulary is a byte-level BPE file of the ``tokenizers`` format. It is read where the
job starts and sent to the executors; its size does not depend on the texts.
"""

from __future__ import annotations

import codecs
import json
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from retailflow.llm.storage import portions

# Distinct words whose tokens a worker remembers before it starts afresh.
WORD_MEMORY = 300_000

_NEVER = 1 << 62

# How text is cut into words before merging; white space is Unicode's.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"""
_ANY = regex.compile(_WORDS.format(L=r"\p{L}", N=r"\p{N}", S=r"\p{White_Space}"))
# The same for texts within Latin-1, where the standard module is twice as fast.
_LATIN = re.compile(_WORDS.format(L="A-Za-zªµºÀ-ÖØ-öø-ÿ", N="0-9²³¹¼½¾", S="\t-\r \x85\xa0"))


def _byte_letters() -> dict[str, int]:
    """The printable letter that the vocabulary file writes for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes, merge rules and special tokens of one vocabulary."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]],
                 special: dict[str, int] | None = None):
        self.special = special or {}
        self.bytes_of = {i: token for token, i in tokens.items()}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.single = [tokens.get(bytes([b]), -1) for b in range(256)]
        self.merged = [tokens[left + right] for left, right in merges]
        self.rank_of = {}
        for rank, (left, right) in enumerate(merges):
            self.rank_of.setdefault((tokens[left], tokens[right]), rank)
        self.lookahead = self._sufficient_lookahead()

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        special = {}
        for token in stored["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError(f"unsupported options of the special token {token['content']!r}")
            special[token["content"]] = token["id"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        return cls({as_bytes(t): i for t, i in stored["model"]["vocab"].items() if t not in special},
                   [(as_bytes(a), as_bytes(b)) for a, b in merges], special)

    def _sufficient_lookahead(self) -> int:
        """The most bytes after a token that can still change where it ends.

        ``taken[t]`` is the longest chain that starts with a rule taking token t to the
        right, over the rules seen so far; ``inside[t]`` is the longest that can take a
        right end of t before t is complete. Going through the rules by rank, a rule (s, x)
        can be forced or prevented by whatever takes x, or a right end of x, earlier."""
        taken, inside, longest = {}, {}, 0
        for (left, right), rank in self.rank_of.items():
            merged = self.merged[rank]
            beyond = max(taken.get(right, 0), inside.get(right, 0))
            chain = len(self.bytes_of[right]) + beyond
            inside[merged] = max(inside.get(merged, 0), beyond)
            taken[left] = max(taken.get(left, 0), chain)
            longest = max(longest, chain)
        return longest

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a short run of bytes: apply the earliest rule until none applies."""
        ids, rank_of = [self.single[b] for b in data], self.rank_of
        ranks = [rank_of.get(pair, _NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != _NEVER:
            i = ranks.index(rank)
            ids[i:i + 2] = [self.merged[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of.get((ids[i - 1], ids[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = rank_of.get((ids[i], ids[i + 1]), _NEVER)
        return ids

    def stream(self, data: bytes, window: int | None = None) -> Iterator[int]:
        """Tokens of a run of any length, from windows of bounded size."""
        window = max(window or 0, 2 * self.lookahead + max(map(len, self.bytes_of.values())))
        at = 0
        while at < len(data):
            part = data[at:at + window]
            final = len(part) if at + len(part) == len(data) else len(part) - self.lookahead
            end = 0
            for token in self.merge(part):
                if end + len(self.bytes_of[token]) > final:
                    break
                end += len(self.bytes_of[token])
                yield token
            at += end


class _Words(dict):
    """The tokens of each word met so far, as packed 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        data = word.encode("utf-8", "replace")
        if len(data) > 64:
            return np.fromiter(self.vocabulary.stream(data), np.int32).tobytes()
        if len(self) >= WORD_MEMORY:
            self.clear()
        packed = self[word] = np.array(self.vocabulary.merge(data), np.int32).tobytes()
        return packed


class Encoder:
    """Encodes texts with one vocabulary, remembering frequent words."""

    def __init__(self, vocabulary: Vocabulary):
        self.words = _Words(vocabulary)
        self.special = {text: np.int32(i).tobytes() for text, i in vocabulary.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if longest_first else None

    def packed(self, text: str) -> bytes:
        if self.split and any(token in text for token in self.special):
            return b"".join([self.special.get(part) or self._plain(part) for part in self.split(text)])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            words = _LATIN.findall(text)
        except UnicodeEncodeError:
            words = _ANY.findall(text)
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()


def decode(ids: Iterable[int], bytes_of: dict[int, bytes], block: int = 1 << 16) -> str:
    """Text of the tokens. Bytes are turned into text block by block; a character cut by a
    block's end waits in the decoder, and bytes that are no text become U+FFFD."""
    ids, turn, out = list(ids), codecs.getincrementaldecoder("utf-8")("replace").decode, []
    for at in range(0, len(ids), block):
        out.append(turn(b"".join(map(bytes_of.__getitem__, ids[at:at + block]))))
    return "".join([*out, turn(b"", True)])


_encoders: dict[str, Encoder] = {}


def _encoder(key: str, shared: Broadcast) -> Encoder:
    """This worker's encoder for a broadcast vocabulary, kept from task to task."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(shared.value)
    return _encoders[key]


def _transcribe(shared: Broadcast, key: str, text_col: str, ids_col: str, decoded_col: str):
    """Adds the ids of each text and the text decoded from them to Arrow batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        bytes_of = shared.value.bytes_of
        for batch in portions(batches):
            ids = [np.frombuffer(encoder.packed(text) if text else b"", np.int32)
                   for text in batch[text_col].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            decoded = [decode(row.tolist(), bytes_of) for row in ids]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                 pa.array(decoded, pa.string())], [*batch.schema.names, ids_col, decoded_col])
    return run


def encode_documents(docs: DataFrame, vocabulary_path: str, text_col: str = "text",
                     ids_col: str = "token_ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with two more columns: the token ids of each whole text, and the text that
    those ids decode to. A null text counts as empty. Existing columns of the two names are
    replaced."""
    rest = docs.drop(ids_col, decoded_col)
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_path))
    schema = StructType([*rest.schema, StructField(ids_col, ArrayType(IntegerType())),
                         StructField(decoded_col, StringType())])
    return rest.mapInArrow(_transcribe(shared, uuid.uuid4().hex, text_col, ids_col, decoded_col), schema)
