"""Incremental secret scanning across all revisions of all files.

A *blob* is a text identified by its SHA-256, regardless of how many paths and revisions contain it. The cache
records which rule versions have run on each blob, along with their findings. A scan processes only the
(blob, rule version) pairs missing from the cache, then joins all findings back to all paths. The cache stores
offsets, never the secrets themselves.

Null text is treated as the empty blob. Every row gets a result, including duplicates and rows with a null path,
and empty input gives empty output. Long texts are not truncated, and only the text and path columns are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import apply_bloom_filter, split_by_bloom_filter, staged
from ledgerloom.llm.spans import collect_spans, find_matches, spans_or_empty
from ledgerloom.llm.text import null_to_empty
from ledgerloom.sinks.store import Store

_ENTRY_SCHEMA = "blob_id binary, rules array<string>, findings array<struct<rule string, kind string, start int, end int>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports each leftmost non-overlapping match of ``pattern`` that also matches ``confirm``.

    If ``keywords`` are given, only texts containing one are scanned, since a substring check is much faster.
    """

    kind: str
    pattern: str
    confirm: str = ""
    keywords: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """A version derived from the rule's content hash, so editing a rule invalidates its cached results."""
        content = repr((self.pattern, self.confirm, *self.keywords))
        return f"{self.kind}@{hashlib.sha256(content.encode()).hexdigest()[:12]}"

    def may_match(self, text: Column) -> Column:
        return (
            reduce(or_, map(text.contains, self.keywords))
            if self.keywords
            else F.lit(True)
        )


# Credential assignments, cloud access key ids, long hex strings, and other publicly documented token formats.
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]+""",
        confirm=r"""^[^:=]*[:=] *+["']?[A-Za-z0-9+/_.=-]{6}""",
        keywords=(":", "="),
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", keywords=("AKIA",)),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]{11,31}-----)?",
        keywords=("PRIVATE KEY",),
    ),
    Rule(
        "web_token",
        r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        keywords=(".eyJ",),
    ),
    Rule(
        "service_token",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}",
        confirm=r"[0-9]",
        keywords=("_", "glpat-", "xox", "AIza"),
    ),
    Rule("url_login", r"://[^\s/:@]{1,64}+:[^\s/@]{3,128}+@", keywords=("://",)),
)


class ScanCache:
    """Scan results cached in ``folder``. Each scan is one commit; commits are compacted on reaching ``max_commits``."""

    def __init__(
        self, spark: SparkSession, folder: str, max_commits: int | None = None
    ) -> None:
        self.store = Store(spark, folder)
        self.max_commits = max_commits

    def entries(self) -> DataFrame:
        """Return one row per scan of a blob, with the versions of the ``rules`` that ran and their ``findings``."""
        if self.store.latest():
            return self.store.read("entries")
        return self.store.spark.range(0).select(
            F.inline(F.array().cast(f"array<struct<{_ENTRY_SCHEMA}>>"))
        )

    def scan(
        self,
        files: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Return the ``path_cols``, hex ``blob_id`` and ``spans`` found by ``rules`` for each row of ``files``.

        Spans are sorted by start, then by rule. Cached findings from rule versions not in ``rules`` are excluded.

        Args:
            path_cols: columns that identify the source of the row's ``text``, such as repository, file and revision.
        """
        texts = files.select(
            F.struct(*path_cols).alias("path"), "text", _blob_id().alias("blob_id")
        )
        texts = texts.withColumn("holder", F.xxhash64("path"))
        blob_paths = staged(texts.drop("text"), "addresses")
        pending_blobs = staged(self._unseen(blob_paths, rules), "unseen-blobs")
        if not pending_blobs.isEmpty():
            findings = _scan_texts(
                _get_unscanned_texts(texts, blob_paths, pending_blobs, rules), rules
            )
            self._record(pending_blobs.drop("holder").join(findings, "blob_id", "left"))

        spans = (
            self.entries()
            .select("blob_id", F.inline("findings"))
            .filter(F.col("rule").isin([rule.version for rule in rules]))
            .groupBy("blob_id")
            .agg(collect_spans([rule.kind for rule in rules]).alias("spans"))
        )
        return blob_paths.join(staged(spans, "blob-spans"), "blob_id", "left").select(
            "path.*",
            F.lower(F.hex("blob_id")).alias("blob_id"),
            spans_or_empty("spans").alias("spans"),
        )

    def _unseen(self, blob_paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the blobs with pending ``rules``, each with the path hash (``holder``) of the one copy to scan."""
        cached_rules = (
            self.entries()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            _rule_versions(rules), F.coalesce("seen", F.array())
        )
        return (
            blob_paths.groupBy("blob_id")
            .agg(F.min("holder").alias("holder"))
            .join(cached_rules, "blob_id", "left")
            .select("blob_id", "holder", pending_rules.alias("rules"))
            .filter(F.size("rules") > 0)
        )

    def _record(self, entries: DataFrame) -> None:
        with self.store.commit() as commit:
            commit.write("entries", entries)
        self.store.fold_tables("entries", max_commits=self.max_commits)


def _blob_id() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _get_unscanned_texts(
    texts: DataFrame,
    blob_paths: DataFrame,
    pending_blobs: DataFrame,
    rules: Sequence[Rule],
) -> DataFrame:
    """Return the representative text of each pending blob, with the ``rules`` that have not yet run on it.

    Most blobs with no cached results are scanned in their original partition; only the remaining texts are shuffled.
    """
    # Including the path hash in the join key avoids skew from heavily duplicated blobs and selects one copy to scan.
    join_keys = ["blob_id", "holder"]
    new_blobs = pending_blobs.filter(F.col("rules") == _rule_versions(rules))
    other_path_hashes = staged(
        blob_paths.join(new_blobs, join_keys, "anti").select("holder"), "known-holders"
    )
    unshuffled_texts = split_by_bloom_filter(
        texts, other_path_hashes, "holder"
    ).unlisted.withColumn("rules", _rule_versions(rules))
    remaining_blobs = staged(
        split_by_bloom_filter(
            pending_blobs, other_path_hashes, "holder"
        ).perhaps_listed,
        "left-over-blobs",
    )
    return unshuffled_texts.unionByName(
        apply_bloom_filter(texts, remaining_blobs, "holder").join(
            remaining_blobs, join_keys
        )
    )


def _scan_texts(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    text = F.col("text")
    patterns = [
        (rule.pattern, F.array_contains("rules", rule.version) & rule.may_match(text))
        for rule in rules
    ]

    def get_rule_attribute(attribute: str) -> Column:
        return F.lit([getattr(rule, attribute) for rule in rules])[F.col("pattern_no")]

    finding = F.struct(
        get_rule_attribute("version").alias("rule"),
        get_rule_attribute("kind").alias("kind"),
        "start",
        "end",
    )
    return (
        find_matches(texts.withColumnRenamed("blob_id", "key"), patterns)
        .filter(F.regexp_like("value", get_rule_attribute("confirm")))
        .groupBy(F.col("key").alias("blob_id"))
        .agg(F.collect_list(finding).alias("findings"))
    )
