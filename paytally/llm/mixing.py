"""Mix sources to target weights using hash-based sampling, without sorting or shuffling the documents.

Each document gets a sample key (`ticket`), a hash of its id and text. A source is repeated for as many full passes as
fit in its target, and documents whose key is below a threshold are included once more. The threshold comes from a
histogram of word counts by source and leading key bits; only the bucket containing the target is refined further.
All budgets use the same keys, so the mix for a smaller budget is a subset of the mix for any larger one.

Only built-in SQL functions are used, and only the table with one row per source is processed in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.documents import WORD_PATTERN, count_matches, doc_id, text_or_empty
from paytally.operators.skew import join_lookup_table
from paytally.storage import materialize

SAMPLE_KEY_BITS = 60
BUCKET_BITS = 12


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Return a column that looks up weights by source name. Sources with weight 0 are excluded from the mix."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Return a column that assigns weights round-robin to sources in code point order, with the null source last."""
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative ones")
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: the document sizes and each source's sampling cutoffs (`cuts`), one per budget."""

    sizes: DataFrame
    sources: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def decisions(self, budget: float = 1.0) -> DataFrame:
        """Return each planned row's source size, source `target`, sampled words (`taken`) and number of `copies`."""
        return self._with_copies(self.sizes, budget).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "stratum.source",
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Sample the `docs` this plan was built from, keeping all columns and emitting one row per planned copy."""
        df = self._with_copies(
            docs.select(
                F.struct("*").alias("document"), _stratum(), _sample_key(self.seed)
            ),
            budget,
        )
        return df.select(F.inline(F.array_repeat("document", F.col("copies"))))

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        cutoff = F.col("cuts")[self.budgets.index(budget)]
        copies = cutoff["passes"] + (F.col("ticket") < cutoff["threshold"]).cast("int")
        return join_lookup_table(df, self.sources, "stratum", "ticket").withColumns(
            {"target": cutoff["target"], "copies": copies}
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix of `docs`, stratified by `source`, for each of `budgets` (fractions of the total word count).

    Each budget is allocated in proportion to `weight`, an expression over `source` and `source_size`. Targets are
    capped at `max_repeats` times the source size, and the excess is redistributed to the other sources. Documents are
    never split, so a source misses its target by at most half a document. The result depends on `seed`, but not on
    row order or partitioning.

    A null source is its own stratum. Null or empty texts have size 0, and long texts are never truncated. Rows with
    the same id (including null) and text share a sample key: each counts toward the size, and they are sampled
    together. Other columns are ignored, and empty input produces an empty mix.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "give at least one budget, no negative ones, and max_repeats of at least 1"
        )
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    word_count = count_matches(text_or_empty(), WORD_PATTERN).alias("size")
    sizes = materialize(
        docs.select(doc_id(), _stratum(), _sample_key(seed), word_count)
    )
    targets = _find_sample_cutoffs(
        sizes, _compute_source_targets(sizes, weight, budgets, max_repeats)
    )

    include_boundary = (2 * F.col("wanted") > F.col("words")).cast("long")
    has_partial_pass = (
        F.col("lowest").isNotNull()
        & (F.col("passes") < max_repeats)
        & (F.col("target") > 0)
    )
    threshold = F.when(has_partial_pass, F.col("lowest") + include_boundary).otherwise(
        0
    )
    cutoff = F.struct("budget", "target", "passes", threshold.alias("threshold"))
    sources = targets.groupBy("stratum", "source_size").agg(
        F.sort_array(F.collect_list(cutoff)).alias("cuts")
    )
    return MixPlan(sizes, materialize(sources), budgets, seed)


def _stratum() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("stratum")


def _sample_key(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id(), text_or_empty()), 64 - SAMPLE_KEY_BITS
    ).alias("ticket")


def _compute_source_targets(
    sizes: DataFrame, weight: Column, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the `target`, the number of full `passes` and the remaining words (`wanted`) per source and budget.

    Uses water-filling: sources reach their cap in order of cap-to-weight ratio. For each source, `level` is the words
    per unit of weight left for it and later sources if all earlier ones are capped. The maximum is the final level.
    """
    cap = F.col("source_size") * max_repeats
    sources = (
        sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("stratum.source"))
        .withColumns(
            {
                "weight": weight.cast("double"),
                "corpus_size": F.sum("source_size").over(Window.partitionBy()),
            }
        )
        .withColumn("budget", F.explode(F.lit(list(budgets))))
    )
    asc_window = Window.partitionBy("budget").orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "stratum"
    )
    capped_words = F.coalesce(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    desc_window = Window.partitionBy("budget").orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("stratum")
    )
    level = F.try_divide(
        F.col("budget") * F.col("corpus_size") - capped_words,
        F.sum("weight").over(desc_window),
    )
    final_level = F.coalesce(
        F.max("level").over(Window.partitionBy("budget")), F.lit(0.0)
    )
    targets = sources.withColumn("level", level).withColumn(
        "target", F.least(final_level * F.col("weight"), cap)
    )
    return targets.selectExpr(
        "stratum",
        "source_size",
        "budget",
        "target",
        "int(bigint(round(target)) div greatest(source_size, 1)) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS wanted",
    )


def _find_sample_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each target's boundary sample key (`lowest`), its total `words`, and how many are needed (`wanted`)."""
    passthrough_cols = [name for name in targets.columns if name != "wanted"]
    candidates, targets = sizes.filter(F.col("size") > 0), targets.withColumn(
        "bucket", F.lit(0).cast("long")
    )
    for shift in range(SAMPLE_KEY_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        remaining = F.col("wanted") - F.col("before")
        join_condition = (
            F.expr("stratum = of AND bucket = parent")
            & (remaining >= 0)
            & (remaining < F.col("words"))
        )
        refined = targets.select(*passthrough_cols, "wanted", "bucket").join(
            _build_word_histogram(candidates, shift), join_condition, "left"
        )
        targets = materialize(
            refined.select(
                *passthrough_cols,
                remaining.alias("wanted"),
                F.col("child").alias("bucket"),
                "words",
                "lowest",
                "highest",
            )
        )
        if targets.filter(F.col("lowest") < F.col("highest")).isEmpty():
            break
        boundaries = targets.groupBy("stratum").agg(
            F.collect_set("bucket").alias("boundaries")
        )
        on_boundary = F.array_contains("boundaries", F.shiftright("ticket", shift))
        candidates = materialize(
            join_lookup_table(candidates, boundaries, "stratum", "ticket")
            .filter(on_boundary)
            .drop("boundaries")
        )
    return targets


def _build_word_histogram(df: DataFrame, shift: int) -> DataFrame:
    """Sum words per source and bucket, with an exclusive running total (`before`) within each `parent` bucket."""
    buckets = df.groupBy(
        F.col("stratum").alias("of"), F.shiftright("ticket", shift).alias("child")
    ).agg(
        F.sum("size").alias("words"),
        F.min("ticket").alias("lowest"),
        F.max("ticket").alias("highest"),
    )
    parent_window = Window.partitionBy("of", "parent").orderBy("child")
    buckets = buckets.withColumn("parent", F.shiftright("child", BUCKET_BITS))
    return buckets.withColumn(
        "before", F.sum("words").over(parent_window) - F.col("words")
    )
