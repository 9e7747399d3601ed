"""Exact byte-level BPE by dynamic programming over prefixes.

Merging pairs step by step takes time that grows with the square of a long
word.  Here each prefix of a word stores the one token that can end its
encoding: the token is a suffix of the prefix, and merging would keep it apart
from the token that ends the prefix in front.  Back-pointers then give the ids.
"""

from __future__ import annotations

import json

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.text import batches_of
from fieldbook.llm.word_tokens import tokenizer_json
from fieldbook.sources.tables import read_table

REMEMBERED_WORDS = 600_000

#: White space as Unicode defines it, and the pattern that cuts text into words.
_WS = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WS}\p{{L}}\p{{N}}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class PrefixBpe(dict):
    """Encoder and decoder; remembers the ids of each word as bytes."""

    def __init__(self, json_text: str):
        spec = json.loads(json_text)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = regex.compile(WORDS)
        self.rank: dict[tuple[int, int], int] = {}
        self.born = {i: -1 for i in vocab.values()}  # the merge that makes a token
        self.halves: dict[int, tuple[int, int]] = {}
        for n, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.rank[pair] = n
            if whole not in self.halves:
                self.halves[whole], self.born[whole] = pair, n
        self.size = {i: len(t) for t, i in vocab.items()}
        self.suffixes = ahocorasick.Automaton()
        for token, i in vocab.items():
            if len(token) == 1 or i in self.halves:
                self.suffixes.add_word(token, i)
        self.suffixes.make_automaton()
        of = {c: b for b, c in enumerate(self.letters)}
        self.bytes_of = {i: bytes(of[c] for c in t) for t, i in vocab.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.pairs: dict[tuple[int, int], bool] = {}

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether merging leaves the tokens ``a`` and ``b`` side by side.

        Undoes merges at their seam, latest first.  At each moment the two
        tokens touching there must not be a pair that merges sooner than
        either is absorbed by its own side.
        """
        left_until = right_until = len(self.rank)
        while True:
            now = self.rank.get((a, b))
            if now is not None and now < left_until and now <= right_until:
                return False
            if self.born[a] > self.born[b]:
                left_until, a = self.born[a], self.halves[a][1]
            elif self.born[b] >= 0:
                right_until, b = self.born[b], self.halves[b][0]
            else:
                return True

    def __missing__(self, word: str) -> bytes:
        text = "".join(map(self.letters.__getitem__, word.encode()))
        last = [-1] * (len(text) + 1)
        for end, token in self.suffixes.iter(text):
            if last[end + 1] < 0:
                start = end + 1 - self.size[token]
                if start:
                    pair = (last[start], token)
                    fits = self.pairs.get(pair)
                    if fits is None:
                        fits = self.pairs[pair] = self.stay_apart(*pair)
                if not start or fits:
                    last[end + 1] = token
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= self.size[last[at]]
        self[word] = found = np.array(ids[::-1], "<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids; control strings become their own ids."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.pairs.clear()
        parts = self.cut.split(text) if self.cut else [text]
        return b"".join(
            self.special[p].to_bytes(4, "little") if i % 2 else b"".join(map(self.__getitem__, self.words.findall(p)))
            for i, p in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) of every whole text; null text is empty and has no ids.

    ``tokenizer`` is the text of a byte-level BPE tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])
    made: list[PrefixBpe] = []

    def make(doc_id: pa.Array, text: pa.Array) -> dict:
        if not made:
            made.append(PrefixBpe(shared.value))
        ids = [made[0].encode(t or "") for t in text.to_pylist()]
        return {"doc_id": doc_id, "ids": ids, "decoded": [made[0].decode(x) for x in ids]}

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(batches_of(["doc_id", "text"], make, schema), "doc_id long, ids binary, decoded string")


def bpe_report(spark: SparkSession, tables: str) -> DataFrame:
    """Length and digests of every document's ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, tables, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
