"""Removal of passages that repeat across documents, by windows of three lines.

Every three consecutive lines of a text are hashed. A window whose hash occurs at an
earlier place of the corpus is a repetition, and all lines that such windows cover go.
The first occurrence stays, so each removed line is still there at an earlier place.
Places are ordered by document id, then by a hash of the text, then by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.tables import read_table

WINDOW_LINES = 3


def _with_lines(text: Column, result) -> Column:
    """`result(lines)` for the lines of a text; they are split once, whatever `result` does with them."""
    return F.transform(F.array(F.split(text, "\n")), result)[0]


def _window_hashes(lines: Column) -> Column:
    """Two hashes of each window of a text, null where all three lines are blank."""

    def hashes(start: Column) -> Column:
        window = [lines[start + k] for k in range(WINDOW_LINES)]
        return F.when(F.trim(F.concat(*window)) != "", F.struct(F.xxhash64(*window).alias("a"), F.hash(*window).alias("b")))

    return F.when(F.size(lines) >= WINDOW_LINES, F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES), hashes))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to remove: `id`, `text_hash`, and `covered`, line numbers from 0, for texts that have any."""
    windows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.posexplode(_with_lines(F.col(text_col), _window_hashes)).alias("line", "window"),
    ).where("window is not null").select("id", "text_hash", "line", "window.a", "window.b")
    place = F.struct("id", "text_hash", "line")
    repeated = (
        windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    ).select("a", "b", "first")
    later = windows.join(repeated, ["a", "b"]).where(place != F.col("first"))
    covered = F.flatten(F.transform("starts", lambda x: F.array(*[x + k for k in range(WINDOW_LINES)])))
    return later.groupBy("id", "text_hash").agg(F.collect_set("line").alias("starts")).select("id", "text_hash", covered.alias("covered"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows as the struct `row`, with the text without its repeated lines, and `n_removed`.

    Texts of fewer than three lines, and null ones, stay as they are. Rows that agree in id
    and text count as one document and keep the same lines. A text may lose all its lines;
    it is then empty.
    """
    removed = repeated_lines(docs, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"))
    joined = rows.join(removed, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")

    def kept(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))
        return F.struct(
            F.array_join(F.transform(numbers, lambda k: lines[k]), "\n").alias("text"),
            (F.size(lines) - F.size(numbers)).cast("long").alias("n"),
        )

    text = F.col("row").getField(text_col)
    joined = joined.select("row", F.when(F.col("covered").isNotNull(), _with_lines(text, kept)).alias("kept"))
    return joined.select(
        F.col("row").withField(f"`{text_col}`", F.coalesce("kept.text", text)).alias("row"),
        F.coalesce("kept.n", F.lit(0).cast("long")).alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones, and how many went."""
    return remove_repeated_lines(read_table(spark, folder, "documents")).select("row.doc_id", "row.text", "n_removed")
