"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept: toxic documents go, then
exact and near copies; the sources are mixed to their weights; what remains is
packed into sequences. All stages but the last return the columns of
``documents``. ``run`` writes every stage as Parquet in the session's shared
folder, so a lost executor costs at most the stage at hand.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitchside.llm.exact_dedup import drop_exact_duplicates
from pitchside.llm.mixture import mix_documents
from pitchside.llm.packing import pack_documents
from pitchside.llm.simhash import drop_near_duplicates
from pitchside.llm.toxicity import drop_toxic
from pitchside.session import shared_dir
from pitchside.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
