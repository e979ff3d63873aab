"""Corpus pipeline: from raw documents to packed training sequences.

Stages run in order; each reads what the one before it wrote.  The first
filters toxic documents, then near duplicates go, personal data is removed,
sources are mixed to their target weights, and the rest is packed into token
sequences.

NULL texts count as empty and NULL ids as ids of their own; documents with either take part in
every stage.  Other columns are kept as they are up to the last stage, whatever
their names.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixing import mix_sources
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import remove_personal_data
from tessera.llm.simhash import keep_one_of_each_group
from tessera.llm.toxicity import drop_toxic
from tessera.session import fresh_path
from tessera.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.3 for toxicity, by models learned from the labelled ones."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return remove_personal_data(docs)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, up to three times."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    return (docs.select(F.struct("*").alias("row"), "doc_id")
            .join(copies.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("taken_id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces of sequences of at most 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("mixing", mixed_to_targets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored in the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
