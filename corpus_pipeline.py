"""From raw documents to token records, in stages.

Each stage takes what its predecessor kept and passes on all columns of the
documents; the last returns where each document lies in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.llm import decontaminate, mixing, near_duplicates, quality, token_records
from lendstar.llm.queries import END_OF_DOCUMENT, language_rates, table, word_tokenizer_path
from lendstar.llm.staging import new_folder, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that the quality classifier scores too low."""
    return quality.good_documents(docs, quality.fit_on(docs, table(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return decontaminate.without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that the languages reach their target shares of tokens."""
    return mixing.mixed(docs, language_rates(docs, table(spark, sf_dir, "labels")))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token records and reads each document's place in them back."""
    written = token_records.write_records(docs, new_folder(spark, "token-records"), word_tokenizer_path(), END_OF_DOCUMENT)
    return token_records.read_documents(spark, written)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_targets),
    ("token records", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents, each written to the shared folder before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
