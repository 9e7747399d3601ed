"""Quality scores from how well good and bad examples help to compress a text.

Two zstandard dictionaries are trained, one on good and one on bad labelled
text.  Text that resembles good examples comes out smaller with the good
dictionary.  The size difference, relative to the total, becomes a score
through a logistic curve fitted on examples that trained neither dictionary.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.text import batches_of, held_out, labelled_examples
from fieldbook.sources.tables import read_table

#: Labelled examples kept per label; more are left out by a hash of their id.
EXAMPLES_PER_LABEL = 2000
DICTIONARY_BYTES = 32_768
#: Texts are compressed in pieces of this size, so that a long text can't serve as its own dictionary.
PIECE_BYTES = 256
GOOD_FROM = 0.7


def _pieces(text: str | None, size: int = PIECE_BYTES) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + size] for i in range(0, len(data), size)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the raw text itself where there is too little to train on."""
    samples = [p for t in texts for p in _pieces(t, 1024)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"no examples"


class CompressionClassifier:
    """Dictionaries of both kinds of text and the curve that turns sizes into scores."""

    def __init__(self, examples: list[tuple[str, int]], prior: float):
        """``prior``: the share of good documents among all labelled ones."""
        fits = [e for e in examples if zlib.crc32(e[0].encode()) % 3]
        self.dictionaries = [_dictionary([t for t, label in fits if label == side]) for side in (0, 1)]
        rest = [e for e in examples if not zlib.crc32(e[0].encode()) % 3]
        y = np.array([label for _, label in rest], dtype=float)
        x = self.differences([t for t, _ in rest]) * 100
        weight = np.where(y == 1, prior / max(1, y.sum()), (1 - prior) / max(1, (1 - y).sum())) * len(y)
        a, b = 0.0, math.log(prior / (1 - prior))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(a * x + b, -50, 50)))
            r, h = weight * (p - y), weight * p * (1 - p)
            hess = np.array([[(h * x * x).sum() + 0.1, (h * x).sum()], [(h * x).sum(), h.sum() + 0.1]])
            step = np.linalg.solve(hess, [(r * x).sum() + 0.1 * a, r.sum()])
            a, b = a - np.clip(step[0], -0.5, 0.5), b - np.clip(step[1], -1, 1)
        self.curve = (float(a), float(b))

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        frame = dict(write_content_size=False, write_checksum=False, write_dict_id=False)
        return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), **frame) for d in self.dictionaries]

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """(bad - good) / (bad + good) of the compressed sizes; 0 for empty texts."""
        bad, good = self._compressors()
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            pieces = _pieces(text)
            b, g = (sum(len(c.compress(p)) for p in pieces) for c in (bad, good))
            out[i] = (b - g) / (b + g) if pieces else 0.0
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        a, b = self.curve
        return 1 / (1 + np.exp(-np.clip(a * self.differences(texts) * 100 + b, -50, 50)))


def learn(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Classifier from a bounded number of labelled examples; held-out documents take no part."""
    return CompressionClassifier(*labelled_examples(docs, labels, "quality", EXAMPLES_PER_LABEL))


def quality_scores(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """(doc_id, score) of every document; null and empty texts get the score of no difference."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def make(doc_id: pa.Array, text: pa.Array) -> dict:
        return {"doc_id": doc_id, "score": shared.value.scores(text.to_pylist())}

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(batches_of(["doc_id", "text"], make, schema), "doc_id long, score double")


def compression_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, tables, "labels"))
    return quality_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
