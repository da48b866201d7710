"""From raw documents to packed training data: filter, deduplicate, mix and pack.

Every stage takes the SparkSession, the previous stage's output and the input data directory. All stages except the
last preserve their input columns, regardless of column names. Empty input produces empty output.

Run it with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.line_dedup import drop_repeated_lines
from paytally.llm.mixing import cyclic_weights, plan_mix
from paytally.llm.near_dedup import drop_near_duplicates
from paytally.llm.packing import assemble_sequences, pack_documents
from paytally.llm.quality import keep_passing
from paytally.llm.queries import SOURCE_WEIGHTS, load_word_vocabulary
from paytally.session import build_session
from paytally.sinks.commits import CommitTable
from paytally.storage import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the default quality policy, evaluated per row. Null and empty texts are dropped."""
    return keep_passing(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen long runs, passages and common lines, and update `n_chars` if the column exists.

    Documents that have all their words removed are dropped. Null and empty texts are kept, and duplicate rows are
    trimmed identically.
    """
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Null and empty texts never match other documents. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match source weights that cycle through 5, 2 and 1.

    The null source is ordered last, null and empty texts have zero weight, and duplicate rows are sampled together.
    """
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences and return the segments with their token ids.

    A null or empty text is encoded as just the end-of-document token.
    """
    return pack_documents(docs, load_word_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result as Parquet in shared scratch storage."""
    return run_pipeline_stages(spark, sf_dir, create_scratch_folder(spark))


def run_pipeline_stages(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run all stages, writing each stage's table under `output` and skipping those a previous run committed."""
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        table = CommitTable(spark, f"{output}/{name}")
        df = (
            table.read_latest()
            if table.latest()
            else table.write(stage(spark, df, data_dir))
        )
    return df


def write_sequences(spark: SparkSession, data_dir: str, output: str) -> str:
    """Run the pipeline, assemble the segments into padded sequences, and return the Parquet output path."""
    sequences_table = CommitTable(spark, f"{output}/sequences")
    sequences_table.write_once(
        assemble_sequences(run_pipeline_stages(spark, data_dir, output)), 0
    )
    return sequences_table.latest()[0].path


def main() -> None:
    """Parse the input and output directories, run the pipeline, and print the path of the sequences."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="folder for the stages' tables; give the same one again to resume a run",
    )
    args = parser.parse_args()
    print(f"sequences: {write_sequences(build_session(), args.data_dir, args.output)}")


if __name__ == "__main__":
    main()
