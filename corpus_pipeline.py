"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Its result is
written before the next stage starts, so no stage computes an earlier one again.

``python corpus_pipeline.py TABLES TARGET`` runs it over ``TABLES/documents.parquet``
and keeps each stage's result beside ``TARGET``.  Started again after a stop, it
goes on with the stage that was not finished.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact, packing, quality, secrets, simhash
from tidemark.sources import checkpoint_root, exists


def reject_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the standard quality policy rejects."""
    return quality.keep_passing(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with close SimHash fingerprints."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace access tokens and keys in the texts; every document stays."""
    words = secrets.common_words(docs)
    forest = secrets.train(secrets.labelled_findings(docs, words))
    return docs.withColumn("text", secrets.mask(F.col("text"), forest, words))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of equal cost."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", reject_poor),
    ("exact deduplication", drop_copies),
    ("near-deduplication", drop_near_copies),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str, results: str | None = None) -> DataFrame:
    """Apply all stages to the documents table.

    Each result is kept under ``results``, where finished stages are taken as
    they are; by default in a new folder under the checkpoint folder.
    """
    results = results or f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = f"{results}/{number}"
        if not exists(spark, f"{result}/_SUCCESS"):
            stage(spark, docs, tables).write.mode("overwrite").parquet(result)
        docs = spark.read.parquet(result)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1], f"{sys.argv[2].rstrip('/')}__stages").write.parquet(sys.argv[2])
