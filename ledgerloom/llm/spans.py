"""Text span matching and masking using only built-in Spark functions.

A span is a struct (kind, start, end) with zero-based code point offsets and an exclusive end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import let, positions

SPANS_TYPE = "array<struct<kind string, start int, end int>>"
CONTEXT_CHARS = 32


def find_matches(texts: DataFrame, patterns: Sequence[tuple[str, Column]]) -> DataFrame:
    """Find the leftmost non-overlapping matches of each pattern in ``texts``.

    Spark has no function that returns all match offsets, so they are computed as a running sum of the lengths of
    the matches and the gaps between them. Only the matches and a small amount of context are shuffled.

    Args:
        texts: (key, text) rows. Rows with the same key must have the same text.
        patterns: pairs of a Java regex and a predicate selecting the rows to search with it.

    Returns:
        key, pattern_no, value, start, end, and the ``before`` and ``after`` context, which stops at adjacent
        matches of the same pattern.
    """

    def match_pattern(pattern: str, condition: Column) -> Column:
        matches = F.when(condition, F.regexp_extract_all("text", F.lit(pattern), 0))
        return let(
            matches,
            lambda values: F.when(
                F.size(values) > 0,
                _build_matches_from_gaps(values, F.split("text", pattern)),
            ),
        )

    matches_by_pattern = F.array(*(match_pattern(*pattern) for pattern in patterns))
    cumulative_window = (
        Window.partitionBy("key", "pattern_no")
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.select(
            "key", F.posexplode(matches_by_pattern).alias("pattern_no", "matches")
        )
        .select("key", "pattern_no", F.inline("matches"))
        .distinct()
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length("value")).over(cumulative_window).cast("int"),
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .drop("match_no", "gap")
    )


def collect_spans(kind_order: Sequence[str], only: Column | bool = True) -> Column:
    """Aggregate the kind, start and end columns into an array of distinct spans, sorted by start, kind and end."""
    rank = F.array_position(F.lit(list(kind_order)), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_set(
            F.when(F.lit(only), F.struct("start", rank.alias("rank"), "end", "kind"))
        )
    )
    return F.transform(
        sorted_spans, lambda span: F.struct(span.kind, span.start, span.end)
    ).cast(SPANS_TYPE)


def spans_or_empty(spans: Column | str) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def mask_spans(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each contiguous range of text covered by ``spans`` with a single ``marker``. Spans may overlap."""

    def mask_chars(chars: Column) -> Column:
        masked_offsets = F.flatten(
            F.transform(spans, lambda span: positions(span.start, span.end))
        )
        # The offset past the last character is never masked, so a span at the end of the text also gets a marker.
        unmasked_offsets = F.array_except(
            F.sequence(F.lit(0), F.size(chars)), masked_offsets
        )

        def build_fragments(offsets: Column) -> Column:
            def build_fragment(offset: Column, index: Column) -> Column:
                follows_masked_range = (
                    offset - F.coalesce(F.get(offsets, index - 1), F.lit(-1)) > 1
                )
                return F.concat_ws(
                    "", F.when(follows_masked_range, marker), F.get(chars, offset)
                )

            return F.transform(offsets, build_fragment)

        return F.array_join(let(unmasked_offsets, build_fragments), "")

    return F.when(
        F.size(spans) > 0,
        let(F.regexp_extract_all(text, F.lit("(?s)."), 0), mask_chars),
    ).otherwise(text)


def _build_matches_from_gaps(values: Column, gaps: Column) -> Column:
    def build_matches(gap_texts: Column) -> Column:
        return F.transform(
            values,
            lambda value, match_no: F.struct(
                match_no.alias("match_no"),
                value.alias("value"),
                F.length(gap_texts[match_no]).alias("gap"),
                F.right(gap_texts[match_no], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gap_texts[match_no + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(gaps, build_matches)
