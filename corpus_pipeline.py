"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns a
DataFrame that is written as Parquet and read back as the next step's documents,
so a failed run can resume at any step and a lost executor costs tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaderwatch.llm import host_rules, jobs, mixing, phrase_index, simhash, tokens
from leaderwatch.llm.storage import read_table, stored
from leaderwatch.session import work_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, with their source as host."""
    return host_rules.good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.one_of_each(docs, jobs.SHINGLE, jobs.RADIUS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold benchmark text."""
    return phrase_index.clean_documents(docs, read_table(spark, folder, "benchmark"), jobs.WINDOW)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mixture: a row for each time that a document is taken."""
    weights = jobs.mixture_weights()
    placed = jobs.mixture_levels(docs.select(F.struct("*").alias("document"), "doc_id", "lang", "source", "text"))
    taken = mixing.with_copies(placed.drop("text"), mixing.mixture(placed, weights), list(weights))
    return taken.filter("copies > 0") \
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture's token ids, as read back from the token files."""
    path = work_path(spark, "tokens")
    tokens.write_tokens(docs, path, jobs.vocabulary_path(), jobs.END_ID)
    return tokens.read_tokens(spark, path)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("mixing", mixed),
    ("token output", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
