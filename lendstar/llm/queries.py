"""Corpus queries of (spark, sf_dir), where sf_dir is the folder holding the corpus tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.llm import (decontaminate, licenses, main_text, mixing, near_duplicates, quality, quality_rules, search,
                          token_records, toxicity)
from lendstar.llm.staging import new_folder

# Shares of all tokens by language.
LANGUAGE_WEIGHTS = {"de": 0.16, "en": 0.56, "es": 0.14, "fr": 0.14}
END_OF_DOCUMENT = 1


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def word_tokenizer_path() -> str:
    """A tokenizer file for texts in lower case, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates that bring the languages of ``docs`` to their target shares.

    The language of the documents listed in ``labels`` is taken as checked and
    trains the classifier; that of all others is inferred from their texts.
    """
    listed = labels.select("doc_id").distinct()
    labelled = docs.join(listed, "doc_id", "left_semi").select("doc_id", "text", F.col("lang").alias("domain"))
    return mixing.mixing_rates(docs, labelled, LANGUAGE_WEIGHTS)


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document should occur for the languages to reach their target shares of tokens."""
    return language_rates(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence texts and notices found in documents."""
    return licenses.license_matches(table(spark, sf_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = table(spark, sf_dir, "documents")
    return toxicity.score(docs, toxicity.fit_on(docs, table(spark, sf_dir, "labels")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = table(spark, sf_dir, "documents")
    return quality.score(docs, quality.fit_on(docs, table(spark, sf_dir, "labels")))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token records and returns each document's place, length and checksum from the files."""
    written = token_records.write_records(table(spark, sf_dir, "documents"), new_folder(spark, "token-records"),
                                          word_tokenizer_path(), END_OF_DOCUMENT)
    return token_records.read_documents(spark, written)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, sf_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group and representative of every document, by five-word shingles and a similarity of 0.75."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed quality rules and verdict of every document."""
    return quality_rules.judged(table(spark, sf_dir, "documents"))


def ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search.search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
