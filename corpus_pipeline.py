"""Clean a table of documents for training, one stage after another.

Each stage reads what the one before it wrote. All but the last return the columns of
`documents`; the last returns the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm import bpe, language, lines, near_duplicates, tiling
from riskstream.llm.tables import read_table, written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, as they have no letter."""
    model = language.fit_language_model(docs)
    if not model.languages:  # no document is labelled
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predicted_language(spark, model)["lang"] != language.UNDETERMINED)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat earlier passages; drop documents that lose all their text by it."""
    cleaned = lines.remove_repeated_lines(docs)
    return cleaned.where("n_removed = 0 or trim(row.text) != ''").select("row.*").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id."""
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = classes.where(F.col("row.doc_id").eqNullSafe(F.col("class_id")))
    return kept.dropDuplicates(["class_id", "text_key"]).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    matches = tiling.benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    # written first, so that Spark knows how few they are before it decides whether the texts have to move
    found = written(matches.select(F.col("id").alias("doc_id")).distinct(), "decontamination")
    return docs.join(found, "doc_id", "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    automaton = bpe.default_tokenizer()
    # written between, so that tasks don't hold a worker that encodes and one that decodes at once
    return bpe.decode_ids(written(bpe.encode_texts(docs, automaton), "tokens"), automaton)


STAGES = [
    ("language", known_language),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", one_of_each_class),
    ("decontamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
