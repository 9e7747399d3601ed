"""From raw documents to training sequences, one filtering or packing step at a time.

Toxic documents go first, then those of poor quality, then all but one of each
group of near copies.  Personal data in what remains is redacted, and the
documents are packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.llm.packing import pack_documents
from fieldbook.llm.personal_data import learn as learn_personal_data
from fieldbook.llm.personal_data import redact
from fieldbook.llm.quality_rules import keep_good_documents
from fieldbook.llm.shingle_join import keep_one_of_each, run_keys
from fieldbook.llm.toxicity import drop_toxic_documents
from fieldbook.llm.word_tokens import tokenizer_json
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that don't resemble those labelled toxic."""
    return drop_toxic_documents(docs, read_table(spark, tables, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents within the quality limits of their language and source."""
    return keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose shingles of five words overlap by 80 % or more."""
    return keep_one_of_each(docs, words=5, percent=80, keys_of=run_keys)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact(docs, learn_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents, placed in training sequences."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
