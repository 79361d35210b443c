"""One report per corpus operator, run over a full table in ``data_dir``. Texts and lists are summarised as hashes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.html_extraction import extract_main_text
from ledgerloom.llm.language import fit_language_model, identify_languages
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.mixing import (
    MixPlan,
    compute_document_stats,
    plan_mix,
    assign_cyclic_weights,
)
from ledgerloom.llm.near_dedup import find_near_duplicate_groups
from ledgerloom.llm.pii import find_pii, fit_pii_model
from ledgerloom.llm.pii_candidates import BASE_KINDS
from ledgerloom.llm.pii_examples import generate_synthetic_examples
from ledgerloom.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from ledgerloom.llm.secret_scan import ScanCache
from ledgerloom.llm.tables import read_corpus_table
from ledgerloom.llm.text import null_to_empty
from ledgerloom.llm.top_k import quantise, top_k
from ledgerloom.session import new_work_dir

BASE_SECRET_KINDS = ("assign", "access", "hex")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~is_holdout)))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the remaining text."""
    report = dedup_lines(read_corpus_table(spark, data_dir, "documents")).report
    return report.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint")
    return texts.select(
        "page_id", "url", "text", n_chars.alias("n_chars"), "n_repeated", "n_furniture"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches for every 50th embedding, excluding itself, after quantising to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_k(
        vectors,
        vectors.filter(F.col("vec_id") % 50 == 0).withColumnRenamed(
            "vec_id", "query_id"
        ),
        k=5,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality_score(
        fit_quality_model(docs, load_quality_training_labels(spark, data_dir))
    )
    scored_docs = docs.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, starting from an empty scan cache."""
    cache = ScanCache(spark, new_work_dir(spark, "blob-ledger"))
    findings = cache.scan(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span.kind.isin(*BASE_SECRET_KINDS))
    return _build_span_report(
        findings.withColumn("base_spans", base_spans), BASE_SECRET_KINDS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    doc_stats = compute_document_stats(read_corpus_table(spark, data_dir, "documents"))
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    assignments = plan_standard_mix(doc_stats).assign(doc_stats)
    return assignments.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "rate",
        "copies",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using a model trained on the synthetic examples."""
    model = fit_pii_model(generate_synthetic_examples(spark))
    return _build_span_report(
        find_pii(read_corpus_table(spark, data_dir, "documents"), model), BASE_KINDS
    )


def load_quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_quality_holdout())


def plan_standard_mix(doc_stats: DataFrame) -> MixPlan:
    """Plan a mix with cyclic source weights 3, 1, 2, a budget of 150% of all words and at most 2 copies per document."""
    return plan_mix(
        doc_stats, assign_cyclic_weights(doc_stats, (3, 1, 2)), budget=1.5, max_copies=2
    )


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return _array_size(
            F.filter("base_spans", lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    digest = F.sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_base_spans, base_kinds),
        digest,
        format_spans("spans").alias("spans"),
    )
