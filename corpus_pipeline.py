"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Stages preserve the input schema, except that the last adds ``copy_no``. Empty input produces
empty output. See the operator modules for details on how nulls, ties and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.frames import staged
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.mixing import compute_document_stats
from ledgerloom.llm.near_dedup import drop_near_duplicates
from ledgerloom.llm.quality import drop_low_quality, fit_quality_model
from ledgerloom.llm.queries import load_quality_training_labels, plan_standard_mix
from ledgerloom.llm.tables import read_corpus_table
from ledgerloom.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Null text is scored as empty; all rows are kept if there are no labels."""
    return drop_low_quality(
        docs, fit_quality_model(docs, load_quality_training_labels(spark, sf_dir))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each in the lowest-id document. Rows left with null or empty text are kept."""
    return dedup_lines(docs).documents


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the lowest id. Texts with no words are never near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to meet its source's share. Null counts as a source; skip texts with no words."""
    return plan_standard_mix(compute_document_stats(docs)).documents(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
