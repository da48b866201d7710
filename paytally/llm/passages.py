"""Find and remove passages that already occurred earlier in the corpus, regardless of line boundaries.

A window is `min_words` consecutive words, separated by any whitespace. Its fingerprint is the phrase that starts at
its minimum word hash, so all of its duplicates share one. Only windows with a shared fingerprint are compared in full.

A span is a `first_word` and a `last_word`, as zero-based word indices. Everything is built from SQL functions. Spark
generates code for row expressions but interprets lambdas, so per-word and per-window work is done on exploded rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.documents import WORD_PATTERN, bind_once, text_or_empty, split_words
from paytally.storage import materialize

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Maximum fingerprint positions per window. More would make the generated code too long for the JVM to compile.
_MAX_CHOICES = 30


def find_repeated_passages(
    texts: DataFrame, deleted_spans: DataFrame, min_words: int
) -> DataFrame:
    """Return `removed_passages` per `key`: the spans of `text` covered by windows that also occur earlier.

    `deleted_spans` lists, in `gone`, the spans already being removed for each `key`. A window inside one of them
    counts as neither a duplicate nor a first occurrence.
    """
    candidates = materialize(_find_candidate_starts(texts, deleted_spans, min_words))
    hashed = texts.join(candidates.hint("shuffle_hash"), "key").select(
        "key", "starts", _hash_words()
    )
    # Join back only the first occurrence of each window, so duplicates of a very common one cannot skew a task.
    first_occurrences = (
        hashed.select("key", "hashes", F.explode("starts").alias("start"))
        .select(
            "key", "start", _hash_window(F.col("start"), min_words).alias("content")
        )
        .groupBy("content")
        .agg(F.min(F.struct("key", "start")).alias("place"))
        .groupBy(F.col("place.key").alias("key"))
        .agg(F.collect_list("place.start").alias("originals"))
    )

    def build_covering_spans(duplicate_starts: Column) -> Column:
        """Return spans covering all duplicate windows. A consecutive run needs only its ends and one in `min_words`."""

        def is_needed(start: Column, index: Column) -> Column:
            return (start % min_words == 0) | ~(
                F.get(duplicate_starts, index + 1) - F.get(duplicate_starts, index - 1)
            ).eqNullSafe(2)

        return F.transform(
            F.filter(duplicate_starts, is_needed),
            lambda start: stretch(start, start + min_words - 1),
        )

    passages = merge_spans(
        bind_once(
            F.array_except("starts", F.coalesce("originals", F.array())),
            build_covering_spans,
        )
    )
    return candidates.join(
        first_occurrences.hint("shuffle_hash"), "key", "left"
    ).select("key", passages.alias("removed_passages"))


def filter_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return the rows whose `hash` occurs more than once. The input is computed only once."""
    materialized = materialize(fingerprints)
    duplicate_hashes = (
        materialized.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    # Materialize so that both sides of the join are plain shuffles and Spark can split skewed partitions.
    return materialized.join(
        materialize(duplicate_hashes).hint("shuffle_hash"), "hash", "left_semi"
    )


def stretch(first: Column, last: Column) -> Column:
    """Build the span of words from `first` to `last`, inclusive."""
    return F.struct(first.alias("first_word"), last.alias("last_word"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in ascending order."""

    def merge_bounds(bounds: Column) -> Column:
        starts = bounds["first_word"]
        ends = bounds["last_word"]
        merged_starts = F.filter(
            starts,
            lambda first, i: F.coalesce(first > F.get(ends, i - 1) + 1, F.lit(True)),
        )
        merged_ends = F.filter(
            ends,
            lambda last, i: F.coalesce(F.get(starts, i + 1) > last + 1, F.lit(True)),
        )
        return F.zip_with(merged_starts, merged_ends, stretch)

    def sort_bounds(unsorted: Column) -> Column:
        return stretch(
            F.sort_array(unsorted["first_word"]), F.sort_array(unsorted["last_word"])
        )

    return bind_once(bind_once(spans, sort_bounds), merge_bounds)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove one or more word spans from `text`. Emptied lines are dropped, and each removal leaves one separator."""

    def join_remaining(tokens: Column, merged_spans: Column) -> Column:
        def join_tokens(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(tokens, start + 1, end - start), "")

        def get_text_after(span: Column, index: Column) -> Column:
            start = span["last_word"] + 1
            end = F.coalesce(
                F.get(merged_spans, index + 1)["first_word"], F.size(tokens)
            )
            separators = (
                F.regexp_extract(tokens[word_index], _WHITESPACE_PATTERN, 0)
                for word_index in (span["first_word"], start)
            )
            return F.concat(
                _merge_separators(*separators),
                F.regexp_replace(
                    join_tokens(start, end), f"^{_WHITESPACE_PATTERN}", ""
                ),
            )

        return F.concat(
            join_tokens(F.lit(0), merged_spans[0]["first_word"]),
            F.array_join(F.transform(merged_spans, get_text_after), ""),
        )

    # A token is a word with its leading whitespace. Pad the text with newlines so its ends behave like any line's.
    tokens = F.regexp_extract_all(
        F.concat(F.lit("\n"), text, F.lit("\n")),
        F.lit(f"{_WHITESPACE_PATTERN}(?:{WORD_PATTERN})?"),
        0,
    )
    padded = bind_once(
        tokens,
        lambda bound_tokens: bind_once(
            merge_spans(spans),
            lambda merged_spans: join_remaining(bound_tokens, merged_spans),
        ),
    )
    return bind_once(
        padded,
        lambda padded_text: padded_text.substr(F.lit(2), F.length(padded_text) - 2),
    )


def _merge_separators(before: Column, after: Column) -> Column:
    """Merge the whitespace on both sides of a removed span. A newline takes precedence over a space."""
    next_line = after.substr(F.instr(after, "\n") + 1, F.length(after))
    return (
        F.when(~after.contains("\n"), before)
        .when(~before.contains("\n"), after)
        .otherwise(F.concat(F.regexp_extract(before, r"(?s)^.*\n", 0), next_line))
    )


def _hash_words() -> Column:
    return F.transform(
        split_words(text_or_empty()), lambda word: F.xxhash64(word)
    ).alias("hashes")


def _hash_window(start: Column, size: int) -> Column:
    """Hash `size` consecutive elements of `hashes`. Do not use inside a lambda, where `slice` copies the whole array."""
    return F.xxhash64(F.slice("hashes", start + 1, size))


def _find_candidate_starts(
    texts: DataFrame, deleted_spans: DataFrame, min_words: int
) -> DataFrame:
    """Return each document's sorted `starts` of the windows that are not deleted and have a duplicate fingerprint."""

    def is_retained(first_start: Column, last_start: Column) -> Column:
        def covers_windows(span: Column) -> Column:
            return (span["first_word"] <= first_start) & (
                last_start + min_words - 1 <= span["last_word"]
            )

        return F.col("gone").isNull() | ~F.exists("gone", covers_windows)

    # Most fingerprints are unique, so only duplicates are checked against the deleted spans and then recounted.
    duplicates = filter_duplicate_fingerprints(
        _compute_window_fingerprints(texts, min_words)
    ).join(deleted_spans.hint("shuffle_hash"), "key", "left")
    candidates = filter_duplicate_fingerprints(
        duplicates.filter(is_retained(F.col("first"), F.col("last"))).drop("gone")
    )
    ranges = candidates.groupBy("key").agg(
        F.collect_set(F.struct("first", "last")).alias("ranges")
    )
    starts = F.flatten(
        F.transform(
            F.sort_array("ranges"),
            lambda bounds: F.sequence(bounds["first"], bounds["last"]),
        )
    )
    retained_starts = F.when(F.col("gone").isNull(), starts).otherwise(
        F.filter(starts, lambda start: is_retained(start, start))
    )
    return ranges.join(deleted_spans.hint("shuffle_hash"), "key", "left").select(
        "key", retained_starts.alias("starts")
    )


def _compute_window_fingerprints(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each fingerprint's `key` and `hash`, and the starts of the `first` and `last` window that has it."""
    num_choices = min(min_words - 2 * min_words // 5, _MAX_CHOICES)
    position = F.col("position")
    word_hash = F.col("own")

    def count_larger_neighbours(direction: int, limit: int = num_choices - 1) -> Column:
        """Count consecutive larger hashes on one side, with the leftmost of ties as smallest. Usually exits early."""
        neighbours = [
            F.get("hashes", position + direction * (offset + 1))
            for offset in range(limit)
        ]
        smaller_offsets = (
            F.when(other <= word_hash if direction < 0 else other < word_hash, offset)
            for offset, other in enumerate(neighbours)
        )
        return F.coalesce(*smaller_offsets, F.lit(limit))

    # With a non-outer generator Spark would add a filter for empty arrays, which would split every text again.
    words = texts.select("key", _hash_words()).select(
        "*", F.posexplode_outer("hashes").alias("position", "own")
    )
    # A window's minimum hash is also the minimum over at least half a window on one side.
    half_window = num_choices // 2
    ranges = words.filter(
        F.when(
            count_larger_neighbours(-1, half_window) == half_window,
            position.isNotNull(),
        ).otherwise(count_larger_neighbours(1, half_window) == half_window)
    )
    first = F.greatest(position - count_larger_neighbours(-1), F.lit(0))
    last = F.least(
        position + count_larger_neighbours(1) - (num_choices - 1),
        F.size("hashes") - min_words,
    )
    # Each generator gets its own method in the generated code, which keeps the methods short.
    ranges = ranges.withColumn("first", F.explode(F.array(first))).withColumn(
        "last", F.explode(F.array(last))
    )
    valid_ranges = ranges.filter(F.col("first") <= F.col("last"))
    return valid_ranges.select(
        "key",
        _hash_window(position, min_words - num_choices + 1).alias("hash"),
        "first",
        "last",
    )
