"""Toxicity scores from the nearest labelled examples.

Documents and labelled examples are TF-IDF vectors.  A word counts by its most
telling fragment, the one that is rarest among clean examples for how common
it is among toxic ones, so that unseen forms of a word are recognised too.
Every vector also has one common term of fixed weight.  It brings documents
with little to tell close to the clean examples, which are mostly like that.

Each document's most similar examples are found exactly with a block-max
inverted index: blocks of examples are visited by falling upper bound until no
unvisited block can hold a nearer one.  Their distance-weighted votes,
calibrated on the examples themselves, give the score, and the examples found
are its evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.llm.text import held_out, labelled_examples
from fieldbook.sources.tables import read_table

#: Labelled examples read per label, chosen by a hash of their id.
EXAMPLES_PER_LABEL = 2000
FRAGMENT_SIZES = (4, 5, 6)
#: The strongest terms of a text that make up its vector, and the weight of the term that all texts have.
STRONGEST, COMMON = 5, 2.0
BLOCK = 512
NEIGHBOURS = 7
TOXIC_FROM = 0.3
#: Words whose fragments a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def marked(word: str) -> str:
    """The word without outer punctuation, with marks at its start and end."""
    return f"^{word.strip('.,;:!?*#$%&|<>()')}$"


def fragments(word: str, size: int) -> list[str]:
    """Parts of the marked word that have this size; for size 0 the whole of it, where no other size yields that."""
    whole = marked(word)
    if size:
        return [whole[i : i + size] for i in range(len(whole) - size + 1)]
    return [] if len(whole) in FRAGMENT_SIZES else [whole]


def _texts_with(texts: list[str], size: int, numbers: dict[str, int], add: bool) -> np.ndarray:
    """How many texts hold each numbered fragment of ``size``; ``add`` numbers unseen ones too."""
    parts: dict[str, np.ndarray] = {}
    found = [np.empty(0, np.int32)]
    for text in texts:
        words = set(text.lower().split())
        for word in words - parts.keys():
            own = fragments(word, size)
            at = [numbers.setdefault(f, len(numbers)) for f in own] if add else [numbers[f] for f in own if f in numbers]
            parts[word] = np.array(at, np.int32)
        if words:
            found.append(np.unique(np.concatenate([parts[word] for word in words])))
    return np.bincount(np.concatenate(found), minlength=len(numbers))


def term_weights(examples: list[tuple[str, int]]) -> dict[str, float]:
    """Fragments of two or more toxic examples with their inverse document frequency.

    It is the logarithm of how much rarer a fragment is among clean examples
    than among toxic ones, less the standard error of that estimate.
    """
    toxic, clean = ([text for text, own in examples if own == label] for label in (1, 0))
    out = {}
    # One size at a time: the fragments of all sizes together take several times the memory.
    for size in (0, *FRAGMENT_SIZES):
        numbers: dict[str, int] = {}
        held = _texts_with(toxic, size, numbers, add=True)
        common = [(term, int(held[at])) for term, at in numbers.items() if held[at] > 1]
        against = _texts_with(clean, size, {term: at for at, (term, _) in enumerate(common)}, add=False)
        for (term, a), b in zip(common, against.tolist(), strict=True):
            a, b = a + 0.5, b + 0.5
            weight = math.log(a / (len(toxic) + 1)) - math.log(b / (len(clean) + 1)) - math.sqrt(1 / a + 1 / b)
            if weight > 0:
                out[term] = weight
    return out


class ExampleIndex:
    """Labelled examples as a block-max inverted index with calibrated votes."""

    def __init__(self, examples: list[tuple[str, int]], prior: float):
        """``prior``: the share of toxic documents among all labelled ones."""
        self.labels = np.array([label for _, label in examples], dtype=np.int8)
        toxic = max(1, int(self.labels.sum()))
        clean = max(1, len(examples) - int(self.labels.sum()))
        weights = term_weights(examples)
        # The most telling terms have the smallest numbers.
        self.terms = {term: at for at, term in enumerate(sorted(weights, key=lambda term: (-weights[term], term)))}
        self.idf = np.array([*(weights[term] for term in self.terms), COMMON])
        # A vote counts for as many documents as the example stands for.
        self.weight = np.where(self.labels == 1, prior / toxic, (1 - prior) / clean) * len(examples)
        reader = WordReader(self)
        vectors = [reader.vector(text) for text, _ in examples]
        self._index(vectors)
        self._calibrate(vectors)

    def vector(self, terms: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the strongest terms and of the common one, with weights of unit length."""
        ids = np.array([*sorted(terms)[:STRONGEST], len(self.terms)], dtype=np.int64)
        w = self.idf[ids]
        return ids, w / np.linalg.norm(w)

    def _index(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Postings by term and block, and the largest weight of each."""
        self.blocks = max(1, -(-len(vectors) // BLOCK))
        term = np.concatenate([ids for ids, _ in vectors] or [np.empty(0, np.int64)])
        weight = np.concatenate([w for _, w in vectors] or [np.empty(0)])
        doc = np.repeat(np.arange(len(vectors)), [len(ids) for ids, _ in vectors])
        order = np.lexsort((doc, term))
        term, self.post_doc, self.post_weight = term[order], doc[order], weight[order]
        cell = term * self.blocks + self.post_doc // BLOCK
        cells = len(self.idf) * self.blocks
        self.start = np.searchsorted(cell, np.arange(cells))
        self.size = np.bincount(cell, minlength=cells)
        top = np.zeros(cells)
        np.maximum.at(top, cell, self.post_weight)
        self.block_max = top.reshape(len(self.idf), self.blocks)

    def nearest(self, ids: np.ndarray, w: np.ndarray, k: int = NEIGHBOURS, skip: int = -1) -> list[tuple[float, int]]:
        """The ``k`` examples of largest cosine above 0, nearest first, ties to the smaller number."""
        at, score = np.empty(0, np.int64), np.empty(0)
        bound = w @ self.block_max[ids]
        for b in np.argsort(-bound, kind="stable").tolist():
            if bound[b] <= 0 or len(at) == k and bound[b] < score[-1] - 1e-9:
                break
            first, size = self.start[ids * self.blocks + b], self.size[ids * self.blocks + b]
            posts = np.repeat(first - np.append(0, size.cumsum()[:-1]), size) + np.arange(size.sum())
            own = np.bincount(self.post_doc[posts] - b * BLOCK, self.post_weight[posts] * np.repeat(w, size), BLOCK)
            hit = np.flatnonzero(own)
            at, score = np.append(at, hit + b * BLOCK), np.append(score, own[hit].round(12))
            order = np.lexsort((at, -score))
            order = order[at[order] != skip][:k]
            at, score = at[order], score[order]
        return list(zip(score.tolist(), at.tolist(), strict=True))

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Toxic share of the neighbours' votes, which fall with the fourth power of similarity; 0 without any."""
        votes = [(s**4 * self.weight[i], self.labels[i]) for s, i in near]
        return sum(v for v, label in votes if label) / sum(v for v, _ in votes) if votes else 0.0

    def _calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Logistic curve from votes to labels, each example judged by the others."""
        x = np.array([self.vote(self.nearest(*v, skip=i)) for i, v in enumerate(vectors)])
        y, a, b = self.labels.astype(float), 1.0, 0.0
        for _ in range(30):
            p = 1 / (1 + np.exp(-(a * x + b)))
            r, h = self.weight * (p - y), self.weight * p * (1 - p)
            grad = np.array([(r * x).sum() + 0.01 * a, r.sum() + 0.01 * b])
            hess = np.array([[(h * x * x).sum() + 0.01, (h * x).sum()], [(h * x).sum(), h.sum() + 0.01]])
            step = np.linalg.solve(hess, grad)
            a, b = a - np.clip(step[0], -4, 4), b - np.clip(step[1], -4, 4)
        self.curve = (float(a), float(b))

    def score(self, near: list[tuple[float, int]]) -> float:
        a, b = self.curve
        return 1 / (1 + math.exp(-(a * self.vote(near) + b)))


class WordReader(dict):
    """The most telling fragment of each word, remembered within a task; -1 for words without any."""

    def __init__(self, index: ExampleIndex):
        self.index = index
        self.finder = ahocorasick.Automaton()
        for term, at in index.terms.items():
            self.finder.add_word(term, at)
        self.finder.make_automaton()

    def __missing__(self, word: str) -> int:
        self[word] = best = min(map(itemgetter(1), self.finder.iter(marked(word))), default=-1) if self.index.terms else -1
        return best

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return self.index.vector(set(map(self.__getitem__, set((text or "").lower().split()))) - {-1})


def learn(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Index of a bounded number of labelled examples; held-out documents take no part."""
    examples, prior = labelled_examples(docs, labels, "toxic", EXAMPLES_PER_LABEL)
    # Alike examples share blocks, which makes the bounds tighter.
    return ExampleIndex(sorted(examples, key=lambda example: (example[1], len(example[0]))), prior)


def with_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """One row (row, toxicity, evidence) for each document, ``row`` holding its columns.

    ``evidence`` lists the nearest labelled examples as (similarity, toxic).
    Null text counts as empty; texts without any known fragment get the score
    of no evidence.  Equal texts get equal scores.
    """
    model = docs.sparkSession.sparkContext.broadcast(index)
    evidence = "array<struct<similarity:double,toxic:int>>"
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    schema = T.StructType([packed.schema["row"], T.StructField("toxicity", T.DoubleType()), T.StructField("evidence", T._parse_datatype_string(evidence))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        reader = WordReader(known)
        # Many texts hold nothing telling, or just the same.
        nearest = lru_cache(4096)(lambda ids: known.nearest(*known.vector(set(ids[:-1]))))
        kind = pa.list_(pa.struct([("similarity", pa.float64()), ("toxic", pa.int32())]))
        for batch in batches:
            near = [nearest(tuple(reader.vector(t)[0].tolist())) for t in batch.column(1).to_pylist()]
            seen = [[{"similarity": s, "toxic": int(known.labels[i])} for s, i in x] for x in near]
            scores = pa.array([known.score(x) for x in near], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores, pa.array(seen, kind)], ["row", "toxicity", "evidence"])

    return packed.mapInArrow(run, schema)


def drop_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the toxic threshold, columns unchanged.

    Null and empty texts stay, and rows that repeat a text stay or go together.
    """
    return with_toxicity(docs, learn(docs, labels)).where(F.col("toxicity") < TOXIC_FROM).select("row.*")


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the nearest examples as evidence."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, learn(docs, read_table(spark, tables, "labels")))
    doc_id = F.col("row.doc_id")
    return scored.select(
        doc_id.alias("doc_id"),
        held_out(doc_id).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        "evidence",
    )
