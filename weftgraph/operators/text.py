"""Word counts and top words over tables of text lines.

Tokenizing is a built-in ``split`` and counting a ``groupBy().count()``,
so everything stays in the JVM and frequent words are combined on each task
before the shuffle.  Top-k uses ``orderBy().limit()``, which Spark runs as a
per-task top-k followed by a single small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.tokens import non_word_pieces, whitespace_words


def unique_lines(lines: DataFrame, keys=("file_name", "line_no")) -> DataFrame:
    """Collapse delivered copies: one row per ``(file_name, line_no)``."""
    return lines.dropDuplicates(list(keys))


def count_tokens(lines: DataFrame, tokens: Column) -> DataFrame:
    """``(word, cnt)``: occurrences of every token produced by ``tokens``."""
    return (lines.select(F.explode(tokens).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Whitespace-separated words (space, tab, LF, CR, form feed), empty tokens dropped."""
    return count_tokens(lines, whitespace_words(line_col))


def top_k(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest counts, ties by word in binary order."""
    return counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)


def top_words(lines: DataFrame, k: int = 10, line_col: str = "line") -> DataFrame:
    """Top ``k`` pieces between runs of non-word characters, the empty piece included."""
    return top_k(count_tokens(lines, non_word_pieces(line_col)), k)


def word_index(lines: DataFrame) -> DataFrame:
    """``(word, file_name, cnt, line_nos)``: how often each file holds a word, and on which lines.

    Occurrences are counted per line first, so a frequent word reaches the last step as one row a line.
    """
    words = unique_lines(lines).select("file_name", "line_no", F.explode(non_word_pieces("line")).alias("word"))
    per_line = words.where("word <> ''").groupBy("word", "file_name", "line_no").agg(F.count("word").alias("n"))
    return per_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("cnt"), F.sort_array(F.collect_list(F.col("line_no").cast("int"))).alias("line_nos"))
