from itertools import product

from pyspark.sql import functions as F

from paytally.llm.documents import split_words
from tests.llm.brute_force import words
from tests.llm.helpers import make_documents_df, get_executed_plan


def test_split_words_splits_on_ascii_whitespace_without_regexp_extract_all(spark):
    texts = [
        None,
        *map(
            "".join, product(["", "a", "é😀", *" \t\n\x0b\x0c\r\x1c\x85\xa0"], repeat=3)
        ),
    ]

    words_df = make_documents_df(spark, enumerate(texts)).select(
        split_words(F.col("text")).alias("words")
    )

    assert [row.words for row in words_df.collect()] == [None, *map(words, texts[1:])]
    assert "regexp_extract_all" not in get_executed_plan(words_df)
