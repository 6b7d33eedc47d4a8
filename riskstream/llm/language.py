"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of labelled texts per language. The counts become a matrix of
log probabilities, one row per hash bucket and one column per language, of a size that
depends on the number of languages alone; it is broadcast, and numpy sums the rows of
each text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.tables import read_table

BUCKETS = 1 << 15
LETTER = regex.compile(r"\p{L}")

#: Labelled texts of each language that a model learns from, on average; texts are taken whole.
TEXTS_PER_LANGUAGE = 5000

#: The answer for texts without a letter.
UNDETERMINED = "und"


def hashed_ngrams(text: str) -> np.ndarray:
    """Buckets of the 1-, 2- and 3-grams of a text: lower case, all but letters and marks as one space."""
    words = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
    x = np.frombuffer(words.encode("utf-32-le", "replace"), np.uint32)
    one = x * np.uint32(2654435761)
    two = (one[:-1] ^ (x[1:] + np.uint32(40503))) * np.uint32(2246822519)
    three = (two[:-1] ^ (x[2:] + np.uint32(30011))) * np.uint32(3266489917)
    return np.concatenate([one, two, three]) >> np.uint32(17)


@dataclass
class LanguageModel:
    """Languages in order of name, log probabilities by bucket and language, and log priors."""

    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ties go to the first by name."""
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        ngrams = hashed_ngrams(text)
        if len(ngrams) > BUCKETS:  # count first, so that memory doesn't grow with text length times languages
            scores = self.log_priors + np.bincount(ngrams, minlength=BUCKETS) @ self.log_probabilities.astype(np.float64)
        else:
            scores = self.log_priors + self.log_probabilities[ngrams].sum(axis=0, dtype=np.float64)
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def fit_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from a bounded sample of labelled texts; rows without text or language don't count.

    Each language gives about `texts_per_language` texts, or all if it has fewer, chosen by a
    hash of the id, so the same table gives the same model. Without any, every prediction is
    undetermined.
    """
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = labelled.where("lang is not null and text is not null")
    totals = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / totals[lang]))])
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                sums[languages.index(lang)] += np.bincount(hashed_ngrams(text), minlength=BUCKETS)
        for k in np.flatnonzero(sums.any(axis=1)):
            found = np.flatnonzero(sums[k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), k)), pa.array(found), pa.array(sums[k][found])], ["language", "bucket", "n"]
            )

    counted = labelled.where(drawn).select("lang", "text").mapInArrow(count, "language long, bucket long, n long")
    counts = np.zeros((BUCKETS, len(languages)))
    rows = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[rows["bucket"].to_numpy(), rows["language"].to_numpy()] = rows["n"].to_numpy()
    smoothed = counts + 0.5
    priors = np.array([totals[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), np.log(priors / priors.sum()))


def predicted_language(spark: SparkSession, model: LanguageModel, text: str | Column = "text") -> Column:
    """A column with the struct (lang, score) for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(x.as_py()) for x in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
            )

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has seen two thirds of the labelled ones.

    Documents are held out by a checksum of their id, so accuracy can be measured on them.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
