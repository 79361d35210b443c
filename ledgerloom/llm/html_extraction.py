"""Extract the main text of web pages by removing content repeated across pages of the same host.

Pages are partitioned by host into *shards* of bounded size. Within a shard, each page becomes a token stream in
which every block contributes a DOM path token followed by its words. A suffix array over all streams finds long
substrings shared by distinct pages. Blocks covered by these substrings form the site template and are removed.

Repeats are counted across the whole host, so results do not depend on sharding. If a host has several shards,
each emits a short hash prefix for every minimum-length substring. Most prefixes occur only once, which proves
that no other shard has the substring. For the rest, and for its local repeats, a shard emits the 64-bit hash and
a page count, and receives the host-wide totals. Prefix collisions therefore do not affect the result.

Repetition alone would remove a quoted line from an article, while keeping reader comments and everything on a
single-page host. Markup is therefore used too. Inside marked-up content, a repeat must appear on nearly every
page to be removed. Unique text is removed if it is marked as boilerplate or lies outside the marked-up content.

A null page or one without text yields an empty string. Pages whose URL has no host are grouped as one host.
Duplicate pages count once but each get a result, and empty input gives empty output. Long pages are never
truncated, and other columns are ignored regardless of their names.
"""

import json
import math
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    hash_words,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
    split_words,
    iter_text_slices,
)
from ledgerloom.llm.frames import staged
from ledgerloom.llm.html_blocks import ARTICLE, FURNITURE, MAIN, Block, BlockParser
from ledgerloom.llm.packing import pack_ascending, unpack_ascending
from ledgerloom.llm.suffix_array import (
    compute_support_from_counts,
    compute_repeat_support,
    count_substrings,
    compute_distinct_substring_hashes,
)
from ledgerloom.llm.text import null_to_empty
from ledgerloom.operators.joins import skew_safe_join, broadcast_if_small

SHARD_PAGES = 200
SHARD_BYTES = 8 << 20
# A host's counts are aggregated by hash range. Each range holds as many hashes as this many full shards.
SHARDS_PER_RANGE = 2
# Hash prefixes use this many bits beyond the bit length of the host's byte count, to keep collisions rare.
SPARE_PREFIX_BITS = 2

_PAGE_HEADER = "<II"
_BLOCK_MARKUP = "<qB?"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a block as part of the site template.

    Args:
        min_tokens: minimum length of a shared substring, in tokens.
        min_cover: minimum fraction of a block's tokens that shared substrings must cover.
        page_share: minimum fraction of a host's distinct pages that must contain the substring (at least two pages).
        slot_share: if at least this fraction of the blocks at one DOM path repeat, as in a rotating ad slot, two
            pages are enough.
        content_page_share: minimum fraction of pages for blocks inside marked-up content.
        content_min_pages: minimum number of pages for blocks inside marked-up content.
    """

    min_tokens: int = 6
    min_cover: float = 0.8
    page_share: float = 0.5
    slot_share: float = 0.6
    content_page_share: float = 0.9
    content_min_pages: int = 8


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Extract the main text from each row of ``pages`` (page_id, url, html).

    The result has page_id, url and ``text``, with one retained block per line. ``n_repeated`` counts the blocks
    removed as repeats, and ``n_furniture`` counts the other blocks removed as boilerplate based on their markup.
    """
    host = F.lower(
        F.regexp_extract(
            null_to_empty("url"),
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )
    pages = pages.select(
        "page_id", "url", null_to_empty("html").alias("html"), host.alias("host")
    )
    host_stats = pages.groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.octet_length("html")).alias("host_bytes")
    )
    shard_count = F.ceil(
        F.greatest(F.col("pages") / SHARD_PAGES, F.col("host_bytes") / SHARD_BYTES)
    )
    large_hosts = host_stats.withColumn("shards", shard_count).filter("shards > 1")
    pages = skew_safe_join(
        pages, large_hosts, ["host"], "pages", ["page_id", "url"], "left"
    )
    small_host_pages = pages.filter(F.col("shards").isNull()).select(
        "host", "page_id", "url", "html"
    )
    large_host_pages = pages.filter(F.col("shards").isNotNull())

    def extract_small_host(rows: pa.Table) -> pa.Table:
        return _build_result_table(rows, extract_shard(rows["html"].to_pylist(), rule))

    def remove_template_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            results = []
            for blocks, template in zip(
                _decode_blocks(rows["blocks"]), rows["template"].to_pylist()
            ):
                template_indices = set(template or ())
                results.append(
                    _assemble_main_text(
                        blocks, [i in template_indices for i in range(len(blocks))]
                    )
                )
            yield from _build_result_table(rows, results).to_batches()

    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string, n_repeated bigint, n_furniture bigint"
    templates = _find_template_blocks(
        staged(_compute_host_support(large_host_pages, rule), "block-support"), rule
    )
    return (
        _parse_pages(large_host_pages.select("host", "page_id", "url", "html"))
        .join(broadcast_if_small(templates), "page", "left")
        .mapInArrow(remove_template_blocks, schema)
        .unionByName(
            small_host_pages.groupBy("host").applyInArrow(extract_small_host, schema)
        )
    )


def extract_shard(
    htmls: Sequence[str], rule: TemplateRule
) -> list[tuple[str, int, int]]:
    """Return (text, repeated blocks removed, boilerplate blocks removed) for each page of a single-shard host."""
    parser = BlockParser()
    blocks_by_html = {html: parser.blocks(html) for html in dict.fromkeys(htmls)}
    unique_pages = list(dict.fromkeys(blocks_by_html.values()))
    results = dict(
        zip(
            unique_pages,
            map(
                _assemble_main_text,
                unique_pages,
                _flag_template_blocks(unique_pages, rule),
            ),
        )
    )
    return [results[blocks_by_html[html]] for html in htmls]


def _flag_template_blocks(
    pages: Sequence[Sequence[Block]], rule: TemplateRule
) -> Iterator[list[bool]]:
    """For each page, flag the blocks covered by substrings that enough pages share."""
    tokens, page_sizes = _tokenize_pages(pages)
    support = _compute_block_support(
        compute_repeat_support(tokens.codes, page_sizes, rule.min_tokens),
        tokens.counts,
        rule,
    )

    paths, zones = _get_path_hashes_and_zones(pages)
    paths = np.unique(paths, return_inverse=True)[1]
    in_slot = (
        np.bincount(paths, support >= 2)[paths]
        >= rule.slot_share * np.bincount(paths)[paths]
    )
    # Treat the DOM path with the most unique text as the article body, even if many articles are near-duplicates.
    unique_tokens = np.bincount(paths, tokens.counts * (support < 2))
    if unique_tokens.any():
        in_slot &= paths != unique_tokens.argmax()

    content_threshold = max(
        rule.content_min_pages, rule.content_page_share * len(pages)
    )
    non_content_threshold = np.where(in_slot, 2, max(2, rule.page_share * len(pages)))
    flags = iter(
        (
            support >= np.where(zones >= MAIN, content_threshold, non_content_threshold)
        ).tolist()
    )
    return (list(islice(flags, len(page))) for page in pages)


def _find_template_blocks(pages: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return ``page`` and its ``template`` block indices, given the output of ``_compute_host_support``.

    This is the DataFrame equivalent of ``_flag_template_blocks``.
    """
    blocks = pages.select(
        "host", "page", F.posexplode("blocks").alias("block_no", "block")
    )
    blocks = blocks.select("host", "page", "block_no", "block.*")
    is_repeated = F.col("support") >= 2
    path_stats = blocks.groupBy("host", "place").agg(
        F.count("*").alias("blocks"),
        F.count_if(is_repeated).alias("repeated"),
        F.sum(F.when(~is_repeated, F.col("size"))).alias("unique_tokens"),
    )
    most_unique_path = F.min_by("place", F.struct(-F.col("unique_tokens"), "place"))
    article_paths = (
        path_stats.filter("unique_tokens > 0")
        .groupBy("host")
        .agg(most_unique_path.alias("article_place"))
    )
    host_stats = (
        pages.groupBy("host")
        .agg(F.count("*").alias("pages"))
        .join(article_paths, "host", "left")
    )

    is_article_path = F.col("place").eqNullSafe(F.col("article_place"))
    in_slot = (
        F.col("repeated") >= rule.slot_share * F.col("blocks")
    ) & ~is_article_path
    content_threshold = F.greatest(
        F.lit(rule.content_min_pages), rule.content_page_share * F.col("pages")
    )
    non_content_threshold = F.when(in_slot, 2).otherwise(
        F.greatest(F.lit(2), rule.page_share * F.col("pages"))
    )
    thresholds = skew_safe_join(
        path_stats, host_stats, ["host"], "pages", ["place"]
    ).select(
        "host",
        "place",
        "blocks",
        content_threshold.alias("in_content"),
        non_content_threshold.alias("elsewhere"),
    )
    return (
        skew_safe_join(
            blocks, thresholds, ["host", "place"], "blocks", ["page", "block_no"]
        )
        .filter(
            F.col("support")
            >= F.when(F.col("zone") >= MAIN, F.col("in_content")).otherwise(
                F.col("elsewhere")
            )
        )
        .groupBy("page")
        .agg(F.collect_list("block_no").alias("template"))
    )


def _compute_host_support(pages: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return host, page and ``blocks`` annotated with host-wide support for each distinct page in ``pages``.

    Each shard indexes its distinct substrings in hash order. Substring data is shuffled as packed arrays, one row
    per shard and hash range, and the results refer to substrings by these shard-local indices.

    Args:
        pages: rows with host, html, and the host's ``shards`` and ``host_bytes``.
    """
    range_bytes = SHARDS_PER_RANGE * SHARD_BYTES
    spare_bits = SPARE_PREFIX_BITS

    def pack_by_hash_range(
        rows: pa.Table, hashes: np.ndarray, /, **arrays: np.ndarray
    ) -> pa.Table:
        range_count = max(1, math.ceil(rows["host_bytes"][0].as_py() / range_bytes))
        range_ids = ((hashes >> 32) * range_count >> 32).astype(np.int64)
        starts = np.flatnonzero(run_start_mask(range_ids))
        sizes = np.diff(starts, append=len(hashes))
        kind = rows["page"].type
        keys = {
            name: pa.repeat(rows[name][0], len(starts)) for name in ("host", "shard")
        }
        packed = {
            name: _pack_segments(values, sizes, kind, as_gaps=name == "counts")
            for name, values in arrays.items()
        }
        return pa.table(
            {**keys, "range_no": range_ids[starts], "start": starts, **packed}
        )

    def emit_hash_prefixes(rows: pa.Table) -> pa.Table:
        token_hashes, _, page_sizes = _hash_page_tokens(
            list(_decode_blocks(rows["blocks"]))
        )
        hashes = compute_distinct_substring_hashes(
            token_hashes, page_sizes, rule.min_tokens
        )
        prefix_bits = max(1, rows["host_bytes"][0].as_py().bit_length() + spare_bits)
        return pack_by_hash_range(rows, hashes, prefixes=hashes >> (64 - prefix_bits))

    def find_shared_prefixes(rows: pa.Table) -> pa.Table:
        prefixes, sizes = _unpack_segments(rows["prefixes"])
        _, prefix_ids, prefix_counts = np.unique(
            prefixes, return_inverse=True, return_counts=True
        )
        is_shared = prefix_counts[prefix_ids] > 1
        indices = concat_ranges(rows["start"].to_numpy(), sizes)[is_shared]
        sizes = np.bincount(
            counts_to_segment_ids(sizes)[is_shared], minlength=len(rows)
        )
        return rows.select(["host", "shard"]).append_column(
            "numbers", _pack_segments(indices, sizes, rows["prefixes"].type)
        )

    def count_candidate_repeats(rows: pa.Table, prefix_matches: pa.Table) -> pa.Table:
        token_hashes, _, page_sizes = _hash_page_tokens(
            list(_decode_blocks(rows["blocks"]))
        )
        tokens = (token_hashes >> 1).view(np.int64)
        hashes, counts = count_substrings(
            tokens, token_hashes, page_sizes, rule.min_tokens
        )
        is_candidate = counts > 1
        is_candidate[_unpack_segments(prefix_matches["numbers"])[0]] = True
        indices = np.flatnonzero(is_candidate)
        return pack_by_hash_range(
            rows,
            hashes[indices],
            numbers=indices,
            hashes=hashes[indices],
            counts=counts[indices],
        )

    def sum_shard_counts(rows: pa.Table) -> pa.Table:
        hashes, sizes = _unpack_segments(rows["hashes"])
        hash_ids = np.unique(hashes, return_inverse=True)[1]
        totals = np.bincount(
            hash_ids, _unpack_segments(rows["counts"], as_gaps=True)[0]
        ).astype(np.int64)[hash_ids]
        packed = _pack_segments(totals, sizes, rows["counts"].type, as_gaps=True)
        return rows.select(["host", "shard", "numbers"]).append_column("sums", packed)

    def annotate_blocks(rows: pa.Table, host_totals: pa.Table) -> pa.Table:
        shard_pages = list(_decode_blocks(rows["blocks"]))
        token_hashes, block_sizes, page_sizes = _hash_page_tokens(shard_pages)
        counts = np.ones(len(token_hashes), np.int64)
        counts[_unpack_segments(host_totals["numbers"])[0]] = _unpack_segments(
            host_totals["sums"], as_gaps=True
        )[0]
        support = compute_support_from_counts(
            counts, token_hashes, page_sizes, rule.min_tokens
        )
        fields = [
            *_get_path_hashes_and_zones(shard_pages),
            block_sizes,
            _compute_block_support(support, block_sizes, rule),
        ]
        blocks = pa.StructArray.from_arrays(
            fields, ["place", "zone", "size", "support"]
        )
        return rows.select(["host", "page"]).append_column(
            "blocks", to_list_array(blocks, np.array(list(map(len, shard_pages))))
        )

    # Duplicate pages hash to the same shard, so summing across shards never counts a page twice.
    shards = (
        _parse_pages(
            pages.select("host", "shards", "host_bytes", "html"), thin_copies=True
        )
        .withColumn("shard", F.pmod(F.xxhash64("page"), F.col("shards")))
        .drop("shards")
        .repartition("host", "shard")
        .dropDuplicates(["host", "shard", "page"])
        .groupBy("host", "shard")
    )
    range_schema = "host string, shard bigint, range_no bigint, start bigint"
    prefix_matches = (
        shards.applyInArrow(emit_hash_prefixes, f"{range_schema}, prefixes binary")
        .groupBy("host", "range_no")
        .applyInArrow(find_shared_prefixes, "host string, shard bigint, numbers binary")
        .groupBy("host", "shard")
    )
    host_totals = (
        shards.cogroup(prefix_matches)
        .applyInArrow(
            count_candidate_repeats,
            f"{range_schema}, numbers binary, hashes binary, counts binary",
        )
        .groupBy("host", "range_no")
        .applyInArrow(
            sum_shard_counts, "host string, shard bigint, numbers binary, sums binary"
        )
        .groupBy("host", "shard")
    )
    block_schema = "struct<place bigint, zone bigint, size bigint, support bigint>"
    return shards.cogroup(host_totals).applyInArrow(
        annotate_blocks, f"host string, page binary, blocks array<{block_schema}>"
    )


def _parse_pages(pages: DataFrame, thin_copies: bool = False) -> DataFrame:
    """Replace ``html`` with encoded ``blocks`` and add a ``page`` digest shared by duplicates on the same host.

    Args:
        thin_copies: deduplicate pages within each batch, so a heavily duplicated page does not skew its shard.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, seen = 0, set()
            for htmls in iter_text_slices(batch["html"]):
                rows = batch.slice(start, len(htmls)).drop_columns("html")
                parser = BlockParser()
                start += len(htmls)
                encoded, digests, is_new = [], [], []
                for host, html in zip(rows["host"].to_pylist(), htmls.to_pylist()):
                    encoded.append(_encode_blocks(parser.blocks(html)))
                    digests.append(
                        blake2b(
                            json.dumps(host).encode() + encoded[-1], digest_size=16
                        ).digest()
                    )
                    is_new.append(digests[-1] not in seen)
                    seen.add(digests[-1])
                binary_type = (
                    pa.large_binary()
                    if pa.types.is_large_string(batch["html"].type)
                    else pa.binary()
                )
                rows = rows.append_column("page", pa.array(digests, binary_type))
                rows = rows.append_column("blocks", pa.array(encoded, binary_type))
                yield rows.filter(pa.array(is_new)) if thin_copies else rows

    return pages.mapInArrow(
        parse_batches,
        f"{pages.drop('html').schema.toDDL()}, page binary, blocks binary",
    )


def _encode_blocks(blocks: Sequence[Block]) -> bytes:
    """Serialize blocks, compressing only the text. Markup repeats across pages, so the shuffle compresses it better."""
    text = "\n".join(block.text for block in blocks).encode()
    markup = b"".join(
        struct.pack(_BLOCK_MARKUP, block.place, block.zone, block.is_link)
        for block in blocks
    )
    return (
        struct.pack(_PAGE_HEADER, len(markup), len(text))
        + markup
        + pa.compress(text, "zstd", asbytes=True)
    )


def _decode_blocks(encoded: pa.Array | pa.ChunkedArray) -> Iterator[list[Block]]:
    for page in (page.as_py() for page in encoded):
        markup_size, text_size = struct.unpack_from(_PAGE_HEADER, page)
        text_start = struct.calcsize(_PAGE_HEADER) + markup_size
        texts = (
            pa.decompress(page[text_start:], text_size, "zstd", asbytes=True)
            .decode()
            .split("\n")
        )
        markups = struct.iter_unpack(
            _BLOCK_MARKUP, page[struct.calcsize(_PAGE_HEADER) : text_start]
        )
        yield [Block(text, *markup) for text, markup in zip(texts, markups)]


def _pack_segments(
    values: np.ndarray, sizes: np.ndarray, kind: pa.DataType, as_gaps: bool = False
) -> pa.Array:
    """Pack each segment of ``values`` into one binary value.

    Segments must be sorted ascending unless ``as_gaps`` is set, which packs small values as their cumulative sums.
    """
    segments = np.split(values, counts_to_offsets(sizes)[1:])[:-1]
    return pa.array(
        [
            pack_ascending(np.cumsum(segment) if as_gaps else segment)
            for segment in segments
        ],
        kind,
    )


def _unpack_segments(
    packed_segments: pa.ChunkedArray, as_gaps: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the segments and return their concatenated values and the length of each segment."""
    segments = [unpack_ascending(packed) for packed in packed_segments.to_pylist()]
    if as_gaps:
        segments = [np.diff(segment, prepend=np.uint64(0)) for segment in segments]
    return np.concatenate([np.empty(0, np.uint64), *segments]), np.array(
        list(map(len, segments)), np.int64
    )


def _tokenize_pages(
    pages: Sequence[Sequence[Block]],
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the concatenated tokens of all blocks and the token count per page."""
    tokens = split_words(pa.array(_get_block_texts(pages), pa.large_string()))
    return tokens, _compute_page_sizes(pages, tokens.counts)


def _hash_page_tokens(
    pages: Sequence[Sequence[Block]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, which are consistent across shards, and the token counts per block and per page."""
    token_hashes, block_sizes = hash_words(_get_block_texts(pages))
    return token_hashes, block_sizes, _compute_page_sizes(pages, block_sizes)


def _get_block_texts(pages: Sequence[Sequence[Block]]) -> list[str]:
    return [f"<{block.place}> {block.text}" for page in pages for block in page]


def _compute_page_sizes(
    pages: Sequence[Sequence[Block]], block_sizes: np.ndarray
) -> np.ndarray:
    return np.diff(
        counts_to_offsets(block_sizes)[
            counts_to_offsets(np.array([len(page) for page in pages]))
        ]
    )


def _get_path_hashes_and_zones(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    return (
        np.array(
            [(block.place, block.zone) for page in pages for block in page], np.int64
        )
        .reshape(-1, 2)
        .T
    )


def _compute_block_support(
    token_support: np.ndarray, block_sizes: np.ndarray, rule: TemplateRule
) -> np.ndarray:
    """For each block, return the highest support reached by at least a ``min_cover`` fraction of its tokens."""
    required_tokens = np.ceil(rule.min_cover * block_sizes).astype(np.int64)
    stride = token_support.max(initial=0) + 1
    sorted_keys = np.sort(counts_to_segment_ids(block_sizes) * stride + token_support)
    block_support = (
        sorted_keys[
            counts_to_offsets(block_sizes)[1:]
            - np.clip(required_tokens, 1, block_sizes)
        ]
        % stride
    )
    return np.select(
        [required_tokens < 1, required_tokens > block_sizes],
        [np.iinfo(np.int64).max, 0],
        block_support,
    )


def _build_result_table(
    rows: pa.Table | pa.RecordBatch, results: Sequence[tuple[str, int, int]]
) -> pa.Table:
    texts, n_repeated, n_boilerplate = zip(*results)
    columns = {
        "text": pa.array(texts, rows["host"].type),
        "n_repeated": n_repeated,
        "n_furniture": n_boilerplate,
    }
    return pa.table({"page_id": rows["page_id"], "url": rows["url"], **columns})


def _assemble_main_text(
    blocks: Sequence[Block], is_template: Sequence[bool]
) -> tuple[str, int, int]:
    top_zone = max(
        (block.zone for block in blocks if block.zone != FURNITURE), default=None
    )
    content_indices = [
        i
        for i, block in enumerate(blocks)
        if block.zone == top_zone and (top_zone == ARTICLE or not block.is_link)
    ]
    retained_indices = [i for i in content_indices if not is_template[i]]

    def count_chars(indices: Sequence[int]) -> int:
        return sum(len(blocks[i].text) for i in indices)

    # If everything repeats, or most of the marked-up content does, the pages are versions of one article, so keep it.
    if (
        not retained_indices
        or top_zone >= MAIN
        and 2 * count_chars(retained_indices) < count_chars(content_indices)
    ):
        retained_indices = content_indices
    n_repeated = sum(is_template) - sum(is_template[i] for i in retained_indices)
    return (
        "\n".join(blocks[i].text for i in retained_indices),
        n_repeated,
        len(blocks) - len(retained_indices) - n_repeated,
    )
