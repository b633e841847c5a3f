"""Batch word jobs over the ``text_lines`` table (one row per line of a text file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import text as TXT
from ..session import scratch_path, stored
from ..sources.store import write_tab_text
from ..sources.tables import read_table


def _lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return TXT.unique_lines(read_table(spark, table_dir, "text_lines").select("file_name", "line_no", "line"))


def text_word_count(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of white-space-separated words over all text files, also written as ``word<TAB>count``."""
    counts = TXT.word_count(_lines(spark, table_dir))
    write_tab_text(counts, out_dir or scratch_path(spark, "word_count"), "word", "cnt")
    return counts


TEXT_WORD_COUNT_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM text_lines)
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM l)
WHERE word <> '' GROUP BY word
"""


def top_words(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent pieces between non-word characters, the empty piece included."""
    return TXT.top_words(_lines(spark, table_dir), k)


TOP_WORDS_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM text_lines)
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(line, '[^\p{L}\p{N}_]+')) AS word FROM l)
GROUP BY word ORDER BY cnt DESC, word ASC LIMIT 10
"""


def word_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write a search index over all text files, word by word, and return it."""
    return stored(TXT.word_index(read_table(spark, table_dir, "text_lines")), "word-index")


WORD_INDEX_SQL = """
SELECT word, file_name, count(*) AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_name, line_no, unnest(regexp_extract_all(line, '[\\p{L}\\p{N}_]+')) AS word
      FROM (SELECT DISTINCT file_name, line_no, line FROM text_lines))
GROUP BY word, file_name
"""
