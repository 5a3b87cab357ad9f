"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and all but the last
return them with the same columns. What a stage returns is written as Parquet
and read again, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.llm import jobs, language, packing, quality, secret_scan, simhash
from retail_marts.llm.vocabulary import read_definition
from retail_marts.session import written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters stay, whatever their language; those that are null or have no letter go."""
    return language.drop_undetermined(docs, jobs.language_model(docs), "text")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than poor or abusive stay."""
    return quality.drop_low_grades(docs, jobs.grade_model(docs, jobs.table(spark, sf_dir, "labels")), "text")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id stays."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", shingle_words=4, most_bits=4)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents stay; secrets in their texts are replaced."""
    return secret_scan.redact_secrets(docs, "text", "n_chars")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids, placed in training sequences."""
    return packing.pack(docs, "text", "doc_id", packing.Tokenizing(read_definition(), jobs.END_OF_DOCUMENT))


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("one_of_each", one_of_each),
    ("without_secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs
