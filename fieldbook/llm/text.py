"""Shared pieces of the text jobs: the word rule, label splits and column helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; a word is a longest run of anything else.
SPACE_CHARS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for null or blank text."""
    spaced = F.coalesce(text, F.lit(""))
    for other in SPACE_CHARS[1:]:
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no classifier may learn from."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2, F.lit(False))


def free_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of the labelled documents that a classifier may learn from; null labels are left out."""
    marks = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IS NOT NULL AND doc_id IS NOT NULL")
    return marks.where(~held_out(F.col("doc_id")))


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> tuple[list[tuple[str, int]], float]:
    """Distinct (text, label) examples a classifier may learn from, and the share of label 1.

    At most ``per_label`` documents of each label are read, chosen by a hash
    of their id, so that the choice depends neither on partitions nor on the
    table's size.  Equal texts count once.  Null labels are left out.
    """
    free = free_labels(labels, label)
    n, ones = free.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    order = F.xxhash64("doc_id")
    chosen = free.where("label = 0").orderBy(order, "doc_id").limit(per_label).union(free.where("label = 1").orderBy(order, "doc_id").limit(per_label))
    # The chosen ids are bounded by per_label, so they can be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")
    return sorted({(r["text"], r["label"]) for r in rows.collect()}), (ones + 0.5) / (n + 1)


def batches_of(columns: list[str], make: Callable[..., dict], schema: pa.Schema):
    """A ``mapInArrow`` function that calls ``make`` with the named columns of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = make(*(batch.column(batch.schema.get_field_index(c)) for c in columns))
                yield pa.RecordBatch.from_pydict(made, schema=schema)

    return run
