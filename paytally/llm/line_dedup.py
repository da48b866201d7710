"""Delete runs of lines that already occurred earlier in the corpus, found by winnowing over line hashes.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", SIGMOD 2003.

1. The shortest long run that starts at a line is that line's window, and the smallest hash in it is a fingerprint.
   Every long run contains a window, so all its copies are certain to share a fingerprint.
2. Positions are joined by fingerprint. Most fingerprints occur once, and their documents need no more work.
3. The positions of a shared fingerprint are extended to the left and to the right, and stay matched where their
   lines still agree. All positions are extended together, since pair by pair a common line would cost its square.
4. Each match is deleted everywhere but in its earliest place. Matches that touch merge into one run, so none has to
   reach further than the next fingerprint.

Later copies of very common lines go too, and `passages` finds the repeats that start or end inside a line.

Everything is built from SQL functions. Only hashes and positions move until the runs are joined to their texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.documents import (
    WORD_PATTERN,
    document_key,
    has_other_whitespace,
    bind_once,
    text_or_empty,
)
from paytally.llm.passages import (
    find_repeated_passages,
    filter_duplicate_fingerprints,
    stretch,
    remove_spans,
)
from paytally.operators.skew import join_lookup_table, with_group_aggregates
from paytally.storage import materialize


@dataclass(frozen=True)
class DuplicateThresholds:
    """A run of consecutive lines is long if it has `min_lines` lines, or fewer that hold `min_words` words.

    So is any passage of `min_words` words. A line that `min_documents` documents share counts as long by itself.
    """

    min_lines: int = 3
    min_words: int = 50
    min_documents: int = 100

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words, self.min_documents) < 1:
            raise ValueError(
                "min_lines, min_words and min_documents must be at least 1"
            )

    def holds(self, run: Column) -> Column:
        """Whether an array of lines is a long run."""
        words = sum(
            (
                F.zeroifnull(F.get(run, line)["words"])
                for line in range(self.min_lines - 1)
            ),
            F.lit(0),
        )
        return (F.size(run) >= self.min_lines) | (words >= self.min_words)


def deduplicate_lines(
    docs: DataFrame, long_run: DuplicateThresholds = DuplicateThresholds()
) -> DataFrame:
    """Each row's `doc_id`, its `text` without the repeats, and those as `removed_runs` and `removed_passages`.

    A line goes whole if it lies in a long run that also starts at an earlier place: in a document with a smaller
    id, or earlier in its own. Lines are equal if their words are. Blank lines neither count nor end a run, and go
    only from inside one. A removed run has its `first_line` and `last_line`, counted from 0, and the `source_doc_id`
    and `source_line` where its beginning first occurs.

    A word also goes if it lies in `min_words` consecutive words that start at an earlier place too, wherever their
    lines break. Places that lie wholly in a removed run are not counted. A removed passage has its `first_word` and
    `last_word`, counted from 0 through the given text, and may overlap a removed run. Nothing else goes.

    There is one row per input row. Null and empty texts stay as they are, and texts of any length are read whole.
    Rows with the same id and text are one document and get the same result. Null ids come last, and different
    texts under one id are ordered by their hash. Other columns are ignored.
    """
    return _with_removed_spans(docs, long_run, F.col("text")).select(
        "key.doc_id",
        _remove_duplicate_text(F.col("text")).alias("text"),
        "removed_runs",
        "removed_passages",
    )


def drop_repeated_lines(
    docs: DataFrame, long_run: DuplicateThresholds = DuplicateThresholds()
) -> DataFrame:
    """`docs` with the texts of `deduplicate_lines` and all other columns, less the documents that lost every word."""
    rows = _with_removed_spans(docs, long_run, F.struct("*").alias("document"))
    shortened = F.col("document").withField(
        "text", _remove_duplicate_text(F.col("document.text"))
    )
    untouched = (F.size("removed_runs") == 0) & (F.size("removed_passages") == 0)
    rows = rows.select(
        F.explode(F.array(shortened)).alias("document"), untouched.alias("untouched")
    )
    return rows.filter(
        F.col("untouched") | F.col("document.text").rlike(WORD_PATTERN)
    ).select("document.*")


def _with_removed_spans(
    docs: DataFrame, long_run: DuplicateThresholds, *carried: Column
) -> DataFrame:
    hashed = materialize(
        docs.select(document_key(), _hash_lines().alias("lines")).dropDuplicates(
            ["key"]
        )
    )
    seeds = _find_seed_positions(_compute_line_fingerprints(hashed, long_run))
    long_runs = _extend_seeds(hashed.join(seeds, "key"), long_run).unionByName(
        _find_common_lines(hashed, long_run)
    )
    # The runs grow with the corpus and are never broadcast. Hashing them per partition saves sorting the texts.
    runs = hashed.join(
        _merge_overlapping_runs(_find_repeat_occurrences(long_runs)).hint(
            "shuffle_hash"
        ),
        "key",
    )
    runs = materialize(
        runs.select(
            "key",
            "removed_runs",
            F.transform("removed_runs", _run_to_word_span).alias("gone"),
        )
    )
    # The passages are not stored, so that one shuffle of the texts can serve both to compare and to cut them.
    passages = find_repeated_passages(
        docs.select(document_key(), "text"),
        runs.select("key", "gone"),
        long_run.min_words,
    )
    rows = docs.select(document_key(), *carried)
    for found in (runs, passages):
        rows = rows.join(found.hint("shuffle_hash"), "key", "left")
    lists = "removed_runs", "gone", "removed_passages"
    return rows.withColumns({name: F.coalesce(name, F.array()) for name in lists})


def _hash_lines() -> Column:
    """The `hash`, the count of `words` and the line `number` of each line that has a word."""

    def describe(line: Column, number: Column) -> Column:
        gaps = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        words = F.when(line == "", 0).otherwise(gaps + 1)
        return F.struct(
            F.xxhash64(line).alias("hash"), words.alias("words"), number.alias("number")
        )

    # With one space between its words and none around them, a line can be hashed without being split.
    text = text_or_empty()
    uneven = has_other_whitespace(text) | text.contains("  ")
    spaced = F.when(
        uneven,
        F.regexp_replace(F.regexp_replace(text, r"[\t\x0B-\x0D]", " "), "  +", " "),
    ).otherwise(text)
    lines = F.transform(F.split(spaced, "\n"), lambda line: F.trim(line))
    return F.filter(F.transform(lines, describe), lambda line: line["words"] > 0)


def _compute_line_fingerprints(
    hashed: DataFrame, long_run: DuplicateThresholds
) -> DataFrame:
    """The `position` and `hash` of every line that is the minimum of a window."""

    def minimum(_: Column, start: Column) -> Column:
        window, words = [], F.lit(0)
        for step in range(long_run.min_lines):
            line = F.get("lines", start + step)
            window.append(F.when(words < long_run.min_words, line["hash"]))
            words += F.zeroifnull(line["words"])
        smallest = bind_once(
            F.array(*window),
            lambda hashes: F.array_position(hashes, F.array_min(hashes)).cast("int")
            - 1,
        )
        return F.when(
            (start + long_run.min_lines <= F.size("lines"))
            | (words >= long_run.min_words),
            start + smallest,
        )

    def fingerprint(position: Column) -> Column:
        return F.struct(
            position.alias("position"), F.col("lines")[position]["hash"].alias("hash")
        )

    positions = F.array_distinct(F.array_compact(F.transform("lines", minimum)))
    return hashed.select("key", F.inline(F.transform(positions, fingerprint)))


def _find_seed_positions(fingerprints: DataFrame) -> DataFrame:
    """Each document's `seeds`: the positions whose fingerprint also occurs at another."""
    return (
        filter_duplicate_fingerprints(fingerprints)
        .groupBy("key")
        .agg(F.collect_list("position").alias("seeds"))
    )


def _extend_seeds(seeded: DataFrame, long_run: DuplicateThresholds) -> DataFrame:
    """The long runs of at most `min_lines` lines that extending each seed to the left and right leads to."""
    lines = F.col("lines")
    first = F.col("first")
    length = F.col("length")
    last = first + length - 1
    run = F.slice(lines, first + 1, length)

    def extents(size: int) -> Column:
        firsts = F.array_distinct(
            F.flatten(
                F.transform("seeds", lambda seed: F.sequence(seed - size + 1, seed))
            )
        )
        return F.struct(F.lit(size).alias("length"), firsts.alias("firsts"))

    by_length = seeded.select(
        "key",
        "lines",
        F.array(*map(extents, range(1, long_run.min_lines + 1))).alias("extents"),
    )
    runs = by_length.select("key", "lines", F.inline_outer("extents")).withColumn(
        "first", F.explode("firsts")
    )
    return runs.filter(
        F.when((first >= 0) & (last < F.size(lines)), long_run.holds(run))
    ).select(
        F.xxhash64(run["hash"]).alias("content"),
        F.struct("key", lines[first]["number"].alias("line")).alias("place"),
        "first",
        last.alias("last"),
        lines[last]["number"].alias("last_line"),
    )


def _find_common_lines(hashed: DataFrame, long_run: DuplicateThresholds) -> DataFrame:
    """Every place of a line that `min_documents` documents share, as a run of one line."""
    counts = (
        hashed.select(F.explode(F.array_distinct("lines.hash")).alias("hash"))
        .groupBy("hash")
        .count()
    )
    common = materialize(counts.filter(F.col("count") >= long_run.min_documents))
    lines = hashed.select(
        "key", F.posexplode("lines").alias("position", "line")
    ).select("key", "position", "line.*")
    places = join_lookup_table(lines, common, "hash", "key").filter(
        F.col("count").isNotNull()
    )
    return places.select(
        F.xxhash64(F.array("hash")).alias("content"),
        F.struct("key", F.col("number").alias("line")).alias("place"),
        F.col("position").alias("first"),
        F.col("position").alias("last"),
        F.col("number").alias("last_line"),
    )


def _find_repeat_occurrences(runs: DataFrame) -> DataFrame:
    matched = with_group_aggregates(runs, ["content"], "place", source=(F.min, "place"))
    return matched.filter(F.col("place") > F.col("source"))


def _merge_overlapping_runs(matches: DataFrame) -> DataFrame:
    """Each document's matches as ascending `removed_runs` that neither overlap nor touch."""
    in_order = Window.partitionBy("key").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (
        matches.withColumn("key", F.col("place.key"))
        .withColumn("opens", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(in_order))
    )
    runs = numbered.groupBy("key", "run").agg(
        F.min("place.line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        F.min_by("source", F.struct("first", -F.col("last"))).alias("source"),
    )
    source = F.col("source.key.doc_id").alias("source_doc_id"), F.col(
        "source.line"
    ).alias("source_line")
    described = F.struct("first_line", "last_line", *source)
    return runs.groupBy("key").agg(
        F.sort_array(F.collect_list(described)).alias("removed_runs")
    )


def _run_to_word_span(run: Column) -> Column:
    """The stretch of words that a removed run covers."""

    def before(number: Column) -> Column:
        earlier = F.filter("lines", lambda line: line["number"] < number)
        return F.aggregate(earlier, F.lit(0), lambda total, line: total + line["words"])

    return stretch(before(run["first_line"]), before(run["last_line"] + 1) - 1)


def _remove_duplicate_text(text: Column) -> Column:
    """What lies outside the `removed_runs` and `removed_passages`. Only a text with a passage is split into words."""
    runs = F.col("removed_runs")
    passages = F.col("removed_passages")

    def outside_runs(lines: Column) -> Column:
        def before(run: Column) -> Column:
            start = F.coalesce(F.get(runs, run - 1)["last_line"] + 1, F.lit(0))
            return F.slice(
                lines,
                start + 1,
                F.coalesce(F.get(runs, run)["first_line"], F.size(lines)) - start,
            )

        return F.array_join(
            F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), before)), "\n"
        )

    return (
        F.when(F.size(passages) > 0, remove_spans(text, F.concat("gone", passages)))
        .when(F.size(runs) > 0, bind_once(F.split(text, "\n"), outside_runs))
        .otherwise(text)
    )
