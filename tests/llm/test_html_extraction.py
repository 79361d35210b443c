"""Test suffix arrays against a naive sort, and main text extraction against each page's source article."""

import re
from html import unescape
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import html_extraction, queries
from ledgerloom.llm.arrays import hash_words
from ledgerloom.llm.frames import staged
from ledgerloom.llm.html_extraction import (
    TemplateRule,
    extract_main_text,
    extract_shard,
)
from ledgerloom.llm.packing import pack_ascending, unpack_ascending
from ledgerloom.llm.suffix_array import compute_repeat_support, build_suffix_array
from tests.llm.corpus import (
    sort_nulls_first,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.tables import read_rows, collect_sorted_tuples

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def extract_texts(htmls):
    return [text for text, _, _ in extract_shard(htmls, TemplateRule())]


def build_non_semantic_page(paragraphs, advert="Buy our fine made-up goods today"):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    menu = "".join(
        f"<div>{entry}</div>" for entry in ("Home", "News", "About", "Contact")
    )
    return f"<div class=a>{menu}</div><div class=b>{advert}</div><div>{body}</div><div>All rights are kept by us.</div>"


@deterministic_settings
@given(st.lists(st.integers(-1, 2), max_size=80))
def test_suffix_array_matches_naive_sort(tokens):
    assert build_suffix_array(np.array(tokens, np.int64)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@deterministic_settings
@given(st.lists(st.text("ab", max_size=14), min_size=1, max_size=5), st.integers(1, 5))
def test_repeat_support_counts_streams_sharing_a_substring(streams, length):
    expected = []
    for stream in streams:
        ngrams = [stream[i : i + length] for i in range(len(stream) - length + 1)]
        stream_counts = [sum(ngram in other for other in streams) for ngram in ngrams]
        expected += [
            max(stream_counts[max(i - length + 1, 0) : i + 1], default=1)
            for i in range(len(stream))
        ]
    tokens = np.array(list("".join(streams).encode()), np.int64)
    assert (
        compute_repeat_support(
            tokens, np.array(list(map(len, streams))), length
        ).tolist()
        == expected
    )


@deterministic_settings
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "nav",
                "script",
                "<!--",
                "=",
                '"',
                "&#",
                "9",
                " ",
                "<main>",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    [text] = extract_texts(["".join(fragments)])
    assert text == "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>T</title><style>p{}</style><script>a='</p>'</script><p>One <b>t</b>wo<!-- <p>no -->",
            "One two",
        ),
        (
            "<P title='a>b'> x &amp;lt;\n\ty&#x21; &eacute; < 3 <p>next<br>line",
            "x &lt; y! é < 3\nnext\nline",
        ),
        (
            "<header>H</header><article><header><h1>T</h1></header><p>B</p><aside>A</aside></article>rest",
            "T\nB",
        ),
        (
            "<main><p>B</p><div id=comments><article>Nice!</article></div><form>Send</form></main>",
            "B",
        ),
        ("<body class=sidebar><form><main class='has-ads'>B</main></form>", "B"),
        (
            "<p class='cookie-notice'>N<p>B <span class=ad>A</span>end<ul><li class=promo>P<li>Item</ul>",
            "B end\nItem",
        ),
        (
            "<div><a>Home</a> | <a>Shop</a></div><p>See <a>this</a></p><p hidden>H</p>",
            "See this",
        ),
        ("<p>B</p><script>never closed <p>x", "B"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<nav>Menu</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup(html, text):
    assert extract_texts([html]) == [text]


def test_repeat_detection_removes_template_with_rotating_adverts():
    rng = Random(0)
    adverts = [generate_prose(rng, 1) for _ in range(6)]
    quote = generate_prose(rng, 2)
    articles = [
        [
            generate_prose(rng, 3),
            "Yes.",
            *[quote] * (n % 5 == 0),
            generate_prose(rng, 2),
        ]
        for n in range(30)
    ]
    htmls = [
        build_non_semantic_page(article, adverts[n % 6])
        for n, article in enumerate(articles)
    ]
    assert extract_texts(htmls + htmls[:1] * 40) == [
        "\n".join(article) for article in articles + articles[:1] * 40
    ]


def test_text_inside_article_is_removed_only_if_shared_by_all_pages():
    rng = Random(0)
    promo = generate_prose(rng, 1)
    quote = generate_prose(rng, 1)
    articles = [[generate_prose(rng, 5), *[quote] * (n % 4 > 0)] for n in range(12)]
    htmls = ["<article><p>" + "<p>".join([*article, promo]) for article in articles]
    assert extract_texts(htmls) == ["\n".join(article) for article in articles]


def test_article_versions_keep_shared_text():
    body = generate_prose(Random(0), 8)
    assert extract_texts([f"<article><p>{body}<p>Take {n}" for n in range(12)]) == [
        f"{body}\nTake {n}" for n in range(12)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_handles_sharded_host_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "SHARD_PAGES", 25)
    rng = Random(0)
    articles = [
        [generate_prose(rng, 2) for _ in range(20_000 if n == 0 else 3)]
        for n in range(200)
    ]
    rows = [
        (
            n,
            f"https://me@Big.example:8/{n}",
            build_non_semantic_page(article),
            "\n".join(article),
        )
        for n, article in enumerate(articles)
    ]
    rows += [
        (900, None, None, ""),
        (901, "", "", ""),
        *[(None, "no url", "plain", "plain")] * 2,
    ]
    rows += [
        (
            902,
            "http://other.example",
            "<div>All rights are kept by us.</div>",
            "All rights are kept by us.",
        )
    ]
    result_df = extract_main_text(pages(spark, rows))
    assert collect_sorted_tuples(
        result_df, "page_id", "url", "text"
    ) == sort_nulls_first((page_id, url, text) for page_id, url, _, text in rows)


def test_removes_adverts_that_rarely_repeat_within_a_shard(spark):
    rng = Random(0)
    adverts = [generate_prose(rng, 1) for _ in range(500)]
    articles = [generate_prose(rng, 4) for _ in range(1000)]
    rows = [
        (
            n,
            f"http://big.example/{n}",
            build_non_semantic_page([article], adverts[n % 500]),
        )
        for n, article in enumerate(articles)
    ]
    assert collect_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == list(enumerate(articles))


@pytest.mark.parametrize(("limit", "value"), [("SHARD_PAGES", 7), ("SHARD_BYTES", 400)])
def test_results_are_independent_of_host_sharding(spark, monkeypatch, limit, value):
    monkeypatch.setattr(html_extraction, limit, value)
    rng = Random(0)
    promo, quote, *adverts = [generate_prose(rng, 1) for _ in range(14)]
    non_semantic_pages = [
        build_non_semantic_page(
            [generate_prose(rng, 3), *[quote] * (n % 5 < 2), generate_prose(rng, 2)],
            adverts[n % 12],
        )
        for n in range(30)
    ]
    sites = {
        "bare": [*non_semantic_pages, "", "tiny"],
        "copies": non_semantic_pages[:9]
        + [f"<!-- {n // 2} -->{non_semantic_pages[0]}" for n in range(40)],
        "marked": [
            f"<article><p>{generate_prose(rng, 5)}<p>{quote * (n % 4 > 0)}<p>{promo}"
            for n in range(12)
        ],
        "versions": [
            build_non_semantic_page([adverts[n % 6], quote, generate_prose(rng, 1)])
            for n in range(18)
        ],
        "repeats": [
            build_non_semantic_page([adverts[n % 4]], adverts[4 + n // 4])
            for n in range(16)
        ],
        "blank": [""] * 9,
    }
    rows = [
        (n, f"//{host}.example", html)
        for host, htmls in sites.items()
        for n, html in enumerate(htmls)
    ]
    unsharded_results = [
        result
        for htmls in sites.values()
        for result in extract_shard(htmls, TemplateRule())
    ]
    expected = sort_nulls_first(
        (*row[:2], *result) for row, result in zip(rows, unsharded_results)
    )
    assert collect_sorted_tuples(extract_main_text(pages(spark, rows))) == expected


@deterministic_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)).map(sorted))
def test_pack_ascending_round_trips(values):
    assert (
        unpack_ascending(pack_ascending(np.array(values, np.uint64))).tolist() == values
    )


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "\0", "é", "12345678", "abcdefgh", " "])).map(
            "".join
        )
    )
)
def test_word_hashes_are_equal_only_for_equal_words(lines):
    hashes, counts = hash_words(lines)
    words = [word for line in lines for word in line.split(" ")]
    assert counts.tolist() == [line.count(" ") + 1 for line in lines]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_hash_prefix_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "SHARD_PAGES", 7)
    monkeypatch.setattr(html_extraction, "SPARE_PREFIX_BITS", -64)
    rng = Random(0)
    adverts = [generate_prose(rng, 1) for _ in range(21)]
    htmls = [
        build_non_semantic_page([generate_prose(rng, 3)], adverts[n % 21])
        for n in range(36)
    ]
    result_df = extract_main_text(
        pages(spark, [(n, "//big.example", html) for n, html in enumerate(htmls)])
    )
    assert [row[2:] for row in collect_sorted_tuples(result_df)] == extract_shard(
        htmls, TemplateRule()
    )


def test_large_host_shuffles_less_than_one_full_hash_per_word(spark, monkeypatch):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            str(path)
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def stage_and_measure_shuffle(df, purpose):
        """Stage df and measure its shuffle files immediately, as Spark may delete them any time after the job."""
        staged_df = staged(df, purpose)
        shuffle_bytes.append(
            sum(
                spark._jvm.java.io.File(path).length()
                for path in list_shuffle_files() - existing_files
            )
        )
        return staged_df

    monkeypatch.setattr(html_extraction, "staged", stage_and_measure_shuffle)
    rng = Random(0)
    shuffle_bytes = []
    existing_files = list_shuffle_files()
    articles = [
        " ".join(f"w{rng.randrange(5000)}" for _ in range(600)) for _ in range(500)
    ]
    result_df = extract_main_text(
        pages(
            spark,
            [
                (n, "//big.example", build_non_semantic_page([article]))
                for n, article in enumerate(articles)
            ],
        )
    )
    assert collect_sorted_tuples(result_df, "page_id", "text") == list(
        enumerate(articles)
    )
    assert 1 < sum(shuffle_bytes) / (600 * 500) < 8


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article_text(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_rows(sample_dir, "pages")
    }
    actual = collect_sorted_tuples(
        queries.html_main_text(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (page_id, text, len(text)) for page_id, text in expected.items()
    )
