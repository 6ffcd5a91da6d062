"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_id_and_text(documents_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select inputs for Python tasks: ``doc_id`` as a long and ``text`` as non-null valid UTF-8."""
    text = make_valid_utf8(text_or_empty()).alias("text")
    return documents_df.select(col("doc_id").cast("long"), text, *extra_cols)


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text.

    Documents with duplicate or null IDs get distinct keys unless their text also matches.
    """
    content_hash = xxhash64(text_or_empty()).alias("content")
    return struct(col("doc_id").cast("long").alias("doc_id"), content_hash)
