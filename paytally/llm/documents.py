"""Column expressions shared by the operators. A documents table has an integer `doc_id` and a `text` column."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5
DOCUMENT_KEY_TYPE = "struct<anonymous: boolean, doc_id: long, text_hash: long>"


def doc_id() -> Column:
    """Return `doc_id` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def valid_utf8_text(col_name: str = "text") -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8, which Spark tolerates and Python does not, with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(col_name)).alias(col_name)


def document_key() -> Column:
    """Build a key that identifies a document even when ids are duplicated or null. Keys sort by id, nulls last.

    Rows with the same id and text are the same document. The key is never null, so it is safe to use as a join key.
    """
    fields = (
        F.col("doc_id").isNull().alias("anonymous"),
        doc_id(),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    # Cast to the type the key has once materialized. Otherwise joining it to a materialized key adds a shuffle.
    return F.struct(*fields).cast(DOCUMENT_KEY_TYPE).alias("key")


def has_other_whitespace(text: Column) -> Column:
    """Check for whitespace other than spaces and line feeds. This is much cheaper than running a regex."""
    return (
        text.contains("\t")
        | text.contains("\r")
        | text.contains("\x0b")
        | text.contains("\x0c")
    )


def split_words(text: Column) -> Column:
    """Split a text into words, in order. Splitting on one character is faster than matching each word."""
    normalized = F.when(
        has_other_whitespace(text), F.regexp_replace(text, r"[\x09-\x0D]", " ")
    )
    return F.array_remove(
        F.split(normalized.otherwise(F.array_join(F.split(text, "\n"), " ")), " "), ""
    )


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression in a text."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set excluded from training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Referenced inside a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), func)[0]
