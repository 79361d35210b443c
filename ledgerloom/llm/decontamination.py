"""Detect and remove benchmark contamination in training documents.

Text is tokenized into runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A *window*
is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is shorter. The windows are
broadcast as a hash table and probed at every document position. Hash matches are verified word by word, and only
matches are shuffled. A benchmark too large to broadcast falls back to a shuffle join.

A document or item whose text is null or has no words matches nothing. An item with a null id still flags words
but is omitted from ``item_ids``. Duplicate items count once, while duplicate documents each get a result. An
empty benchmark leaves every document clean, and an empty corpus gives an empty result. Long texts are never
truncated, and other columns pass through regardless of their names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import pack_documents, row_key, staged, unpack_documents
from ledgerloom.llm.text import (
    ascii_lower,
    let,
    null_to_empty,
    take_elements,
    positions,
    drop_elements,
)
from ledgerloom.operators.joins import broadcast_if_small

WINDOW_WORDS = 10
# Documents are probed in overlapping chunks, which limits each row to this many words plus one window.
CHUNK_WORDS = 128

# All non-alphanumeric ASCII. Java regex uses a lookup table for single characters and is far slower with ranges.
_WORD_DELIMITERS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched word indices (``hit_words``) and matched ``item_ids`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Item ids are cast to strings and sorted lexicographically.
    """
    overlaps = _find_overlaps(docs, benchmark, window_words)
    return overlaps.select("*", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "key.doc_id", "n_words", "hit_words", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark window and return the rest unchanged."""
    return (
        pack_documents(docs)
        .join(
            _find_contaminated_docs(docs, benchmark, window_words, "key"), "key", "anti"
        )
        .select("doc.*")
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing whitespace and punctuation from the text, keeping all rows."""
    matches = _find_contaminated_docs(docs, benchmark, window_words, "key", "hit_words")
    text = F.col("doc.text")
    leading_delimiters = F.regexp_extract(text, f"^[{_WORD_DELIMITERS}]*", 0)
    words = F.regexp_extract_all(
        text, F.lit(f"[^{_WORD_DELIMITERS}]+[{_WORD_DELIMITERS}]*"), 0
    )
    clean_text = F.concat(
        leading_delimiters, F.array_join(drop_elements(words, F.col("hit_words")), "")
    )
    return unpack_documents(
        pack_documents(docs).join(matches, "key", "left"),
        F.when(F.isnull("hit_words"), text).otherwise(clean_text),
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int, *columns: str
) -> DataFrame:
    overlaps = _find_overlaps(docs, benchmark, window_words)
    return staged(
        overlaps.filter(F.size("hit_words") > 0).select(*columns), "contaminated"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Aggregate benchmark matches per distinct ``key``. ``copies`` is the number of documents with that key."""
    windows = broadcast_if_small(_build_benchmark_windows(benchmark, window_words))
    window_lengths = windows.agg(F.collect_set(F.size("item_words"))).first()[0] or [
        window_words
    ]

    probes = (
        docs.select(row_key(), F.inline(_pieces(_tokenize(), overlap=window_words - 1)))
        .select("*", F.explode(F.lit(sorted(window_lengths))).alias("length"))
        .select(
            "*", F.explode(_window_starts(F.size("piece"), F.col("length"))).alias("at")
        )
        .withColumn("words", F.slice("piece", F.col("at") + 1, F.col("length")))
        .withColumns(
            {"hash": F.xxhash64("words"), "start": F.col("offset") + F.col("at")}
        )
    )
    # Keep one probe per document even without a match, so the same scan also counts clean documents.
    is_first_probe = (F.col("start") == 0) & (F.col("length") == min(window_lengths))
    is_match = F.col("item_words").eqNullSafe(F.col("words"))
    span = F.struct("start", (F.col("start") + F.size("words")).alias("end"))
    matched_positions = F.transform(
        F.collect_set(F.when(is_match, span)), lambda s: positions(s.start, s.end)
    )
    return (
        probes.join(windows, "hash", "left")
        .filter(is_first_probe | is_match)
        .groupBy("key", "n_words")
        .agg(
            F.count_if(is_first_probe & (F.zeroifnull("entry") <= 1)).alias("copies"),
            F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias(
                "hit_words"
            ),
            F.sort_array(F.collect_set(F.when(is_match, F.col("item_id")))).alias(
                "item_ids"
            ),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows of each item. ``entry`` is the 1-based row number within each ``hash``."""

    def sliding_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window_words))
        starts = positions(F.lit(0), F.when(length > 0, F.size(words) - length + 1))
        return F.transform(
            starts, lambda start: take_elements(words, positions(start, start + length))
        )

    return (
        benchmark.select(
            F.col("item_id").cast("string"),
            F.explode(let(_tokenize(), sliding_windows)).alias("item_words"),
        )
        .distinct()
        .withColumn("hash", F.xxhash64("item_words"))
        .withColumn(
            "entry",
            F.row_number().over(
                Window.partitionBy("hash").orderBy("item_id", "item_words")
            ),
        )
    )


def _tokenize() -> Column:
    return F.array_remove(
        F.split(ascii_lower(null_to_empty("text")), f"[{_WORD_DELIMITERS}]"), ""
    )


def _pieces(words: Column, overlap: int) -> Column:
    def split_into_chunks(all_words: Column) -> Column:
        word_count = F.size(all_words)

        def build_chunk(offset: Column) -> Column:
            chunk = take_elements(
                all_words,
                positions(offset, F.least(offset + CHUNK_WORDS + overlap, word_count)),
            )
            return F.struct(
                word_count.cast("bigint").alias("n_words"),
                offset.alias("offset"),
                chunk.alias("piece"),
            )

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(word_count - 1, F.lit(0)), F.lit(CHUNK_WORDS)
            ),
            build_chunk,
        )

    return let(words, split_into_chunks)


def _window_starts(chunk_size: Column, length: Column) -> Column:
    """Return the window start offsets in a chunk. A chunk shorter than ``length`` gets one truncated window."""
    return F.sequence(
        F.lit(0),
        F.greatest(F.least(chunk_size - length, F.lit(CHUNK_WORDS - 1)), F.lit(0)),
    )
