"""The corpus pipeline: from raw documents to files of token ids.

Each stage is a function of (session, documents, folder of tables) and returns a
DataFrame; what it returns is written as Parquet and read back as the next stage's
documents.  All stages but the last return the columns of ``documents``; mixing adds
the pass and block of each use, by which the token files are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakekit.llm.decontamination import drop_contaminated
from lakekit.llm.mixing import mixed_order, training_order
from lakekit.llm.quality import keep_good
from lakekit.llm.simhash import drop_near_duplicates
from lakekit.llm.storage import stored
from lakekit.llm.token_store import token_files
from lakekit.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier learnt from ``labels`` rates as good."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class with nearly equal fingerprints."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated by the weight of their source; each is used at least once."""
    return mixed_order(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where the ids of each document are in the token files, which keep the mixed order, and their checksum."""
    return token_files(docs, order=training_order())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last stage returns."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
