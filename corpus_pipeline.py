"""From raw documents to packed training sequences, in five stages.

Each stage is ``(name, function)``; the function takes the session, the documents that the stage before
it kept and the folder of tables, and returns what it keeps.  Between stages the documents are written
as Parquet to the shared working folder and read again, so a lost executor costs one stage's work at
most.

All stages take null and empty texts, repeated rows and rows without doc_id as their operators state and return no
rows for an empty table.  All but the last pass on every column of the documents unchanged, whatever its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from shelfline.llm.tokens import tokenizer_file
from shelfline.session import scratch_path
from shelfline.tables import load


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, rejects."""
    labels = load(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, quality.train(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents up to its target, some twice."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in sequences of equal length."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_quality),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("source mixture", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences' pieces."""
    docs = load(spark, root, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
