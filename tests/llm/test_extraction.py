"""All pages here are made up for the tests, the malformed ones on purpose."""

import html
import random
import re
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.corpora import (
    collect_by_key,
    generate_text,
    table,
    with_conflicting_columns,
)
from tradeflow.llm import queries
from tradeflow.llm.extraction import extract_main_text
from tradeflow.llm.markup import BlockParser
from tradeflow.llm.suffix_array import RepeatedSubstrings, build_suffix_array
from tradeflow.llm.window_counts import hash_words
from tradeflow.llm.window_screen import (
    filter_frequent_cells,
    is_in_frequent_cell,
    find_occupied_cells,
)
from tradeflow.session import get_shared_folder

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_site(
    host: str, first_id: int, n_pages: int
) -> tuple[list[tuple], dict[int, str]]:
    """Generate pages with no semantic markup, along with the expected article text for each."""
    rng = random.Random(host)
    menu = "".join(f"<div>{generate_text(rng, 1)}</div>" for _ in range(6))
    notice = generate_text(rng, 12)
    terms = generate_text(rng, 400)
    quotation = generate_text(rng, 60)
    ads = [generate_text(rng, 10) for _ in range(3)]
    pages, articles = [], {}
    for page_id in range(first_id, first_id + n_pages):
        if page_id % 10 < 7:
            blocks = [
                generate_text(rng, 5),
                generate_text(rng, 60),
                quotation if page_id % 3 else generate_text(rng, 9),
            ]
            blocks = blocks[: 2 + page_id % 2] + [generate_text(rng, 80)]
        body = [f"<p>{block}" for block in blocks[1:]]
        ad = rng.choice(ads) if page_id % 8 else generate_text(rng, 10)
        page = (
            f'<div class="a">{menu}</div><h1>{blocks[0]}</h1><div class="b">{body[0]}<p>{notice}'
            f'<div class="c">{ad}</div>{"".join(body[1:])}</div>'
            f'<div class="d"><p>{generate_text(rng, 15)}</div><div class="e"><p>{terms} {page_id}</div>'
        )
        pages.append(
            (page_id, f"https://{'www.' * (page_id % 2)}{host}/{page_id}", page)
        )
        articles[page_id] = "\n".join(blocks)
    return pages, articles


def collect_texts_by_page(df) -> dict:
    return {page_id: row.text for page_id, row in collect_by_key(df, "page_id").items()}


@pytest.mark.parametrize("depth", [1, 3, 8, 1000])
def test_suffix_array_is_sorted_up_to_depth(depth):
    tokens = np.random.default_rng(depth).integers(0, 2, 200)
    suffix_array, _ = build_suffix_array(tokens, depth)
    prefixes = [tokens[start : start + depth].tolist() for start in range(200)]
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)


def test_shared_substring_counts_match_brute_force():
    rng = np.random.default_rng(0)
    texts = [
        bytes(rng.integers(0, 3, size).tolist()) for size in (0, 2, 30, 40, 40, 5, 60)
    ]
    expected = []
    for text in texts:
        for position in range(len(text)):
            starts = range(max(position - 3, 0), min(position, len(text) - 4) + 1)
            counts = [
                sum(text[start : start + 4] in other for other in texts)
                for start in starts
            ]
            expected.append(max(counts, default=1))
    tokens = np.array([*b"".join(texts)])
    lengths = np.array([*map(len, texts)])
    repeats = RepeatedSubstrings(tokens, lengths, min_tokens=4)
    assert repeats.sharing_texts().tolist() == expected
    assert repeats.sharing_texts(labels=tokens).tolist() == expected
    assert repeats.sharing_texts(labels=np.repeat(range(7), lengths)).max() == 1


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("a <b>b</b>c\n\t d<br>e<P>f</p >g", ["a bc d", "e", "f", "g"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;x", ["<p> &amp; é😀 x"]),
        ('<script>x="</p><p>";</script>a<style>p{}</STYLE>b<!-- <p>c -->d', ["abd"]),
        (
            "<title>t</title><a title='a>b' href=x>1 < 2</a><img alt=\"it's\">",
            ["1 < 2"],
        ),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><button>d</button>',
            ["b"],
        ),
        (
            '<pre><span class="comment"># a</span></pre><p>b<span class="ad">c</span>',
            ["# a", "b"],
        ),
        ("<svg/>a<ul><li>b<li><b>c<p>d</b>e</ul></div>f<p", ["a", "b", "c", "de", "f"]),
        ("<div>" * 20_000 + "a" + "</b>" * 20_000 + "<!-- b", ["a"]),
    ],
    ids=range(8),
)
def test_parses_html_into_text_blocks(page, blocks):
    assert BlockParser().read(page)[0] == blocks


@pytest.mark.parametrize("shard_pages", [400, 60])
def test_repetition_based_extraction_preserves_duplicate_articles_and_quotations(
    spark, shard_pages
):
    hot_pages, hot_articles = make_non_semantic_site("hot.example", 0, 240)
    small_pages, small_articles = make_non_semantic_site("small.example", 1000, 20)
    result_df = extract_main_text(
        table(spark, PAGE_SCHEMA, hot_pages + small_pages), shard_pages=shard_pages
    )
    assert collect_texts_by_page(result_df) == hot_articles | small_articles


def test_sharding_colocates_small_section_of_large_host(spark):
    section_pages, articles = make_non_semantic_site("large.example/rare", 0, 20)
    other_pages = [
        (n, f"https://large.example/news/{n}", f"<p>{n}") for n in range(100, 4000)
    ]
    actual = collect_texts_by_page(
        extract_main_text(
            table(spark, PAGE_SCHEMA, section_pages + other_pages), shard_pages=200
        )
    )
    assert {page_id: actual[page_id] for page_id in articles} == articles


@pytest.mark.parametrize("shard_pages", [400, 4])
def test_removes_infrequent_boilerplate_regardless_of_shard_size(spark, shard_pages):
    rng, rows, expected = random.Random(5), [], {}
    text_on_three_pages = generate_text(rng, 20)
    text_on_two_pages = generate_text(rng, 20)
    for page_id in range(120):
        title = f"title{page_id}"
        body = " ".join(f"word{page_id}x{n}" for n in range(60))
        extra_html, expected[page_id] = "", (f"{title}\n{body}", 0)
        if page_id < 3:
            extra_html = f'<div class="disclosure">{text_on_three_pages}</div>'
            expected[page_id] = (f"{title}\n{body}", 20)
        elif page_id < 5:
            extra_html = f'<div class="credit">{text_on_two_pages}</div>'
            expected[page_id] = (f"{title}\n{body}\n{text_on_two_pages}", 0)
        page = f"<article><h1>{title}</h1><p>{body}</p>{extra_html}</article>"
        rows.append((page_id, f"https://sparse.example/{page_id}", page))
    # Duplicates of a page must not cause its text to be treated as boilerplate.
    for page_id in range(200, 230):
        rows.append((page_id, f"https://sparse.example/{page_id}", rows[4][2]))
        expected[page_id] = expected[4]
    actual = extract_main_text(
        table(spark, PAGE_SCHEMA, rows), shard_pages=shard_pages
    ).collect()
    assert {row.page_id: (row.text, row.n_repeated_words) for row in actual} == expected


@pytest.mark.parametrize("limit", [{"shard_pages": 1}, {"shard_bytes": 3000}])
def test_sharded_output_matches_unsharded_output(spark, limit):
    rng, (rows, _) = random.Random(6), make_non_semantic_site("plain.example", 0, 30)
    shared_texts = [generate_text(rng, size) for size in (1, 3, 9, 20, 40)]
    for page_id in range(100, 220):
        texts = (
            rng.choice([*shared_texts, generate_text(rng, 25)])
            for _ in range(rng.randrange(6))
        )
        page = "".join(
            f'<div class="{rng.choice("abcdefg")}"><p>{text}</div>' for text in texts
        )
        rows.append((page_id, f"//mixed{page_id % 3}.example", page))
    rows += [
        (n, "//copies.example", f"<p>{shared_texts[4]}<footer>{n}</footer>")
        for n in range(300, 310)
    ]
    rows += [(None, "//empty.example", None), (None, None, "<p>é😀")] * 3
    pages_df = table(spark, PAGE_SCHEMA, rows)
    unsharded_df = extract_main_text(pages_df)
    sharded_df = extract_main_text(pages_df, **limit)
    assert sorted(sharded_df.collect(), key=str) == sorted(
        unsharded_df.collect(), key=str
    )


def test_scratch_usage_for_large_host_is_close_to_input_size(spark, tmp_path):
    def get_file_sizes(*folders) -> dict:
        sizes = {}
        for folder in folders:
            with suppress(FileNotFoundError):
                for file in Path(folder).rglob("*"):
                    if file.suffix in (".parquet", ".data"):
                        with suppress(FileNotFoundError):
                            sizes[file] = file.stat().st_size
        return sizes

    rng = random.Random(7)
    syllables = " ".join(a + b for a in "bdfgklmnprst" for b in "aeiou")
    articles = {page_id: generate_text(rng, 500, syllables) for page_id in range(1200)}
    rows = [
        (n, f"//large.example/{n}", f"<nav>Home</nav><p>{text}")
        for n, text in articles.items()
    ]
    n_partitions = spark.sparkContext.defaultParallelism
    table(spark, PAGE_SCHEMA, rows).repartition(n_partitions).write.parquet(
        path := str(tmp_path / "pages")
    )
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    scratch_dirs = [get_shared_folder(spark), *disk_block_manager.localDirsString()]
    initial_sizes, observed_sizes, is_done = get_file_sizes(*scratch_dirs), {}, False
    # Poll file sizes during the run, since Spark may clean up a finished shuffle at any time.
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: collect_texts_by_page(extract_main_text(spark.read.parquet(path)))
        )
        while not is_done:
            is_done = bool(wait([future], timeout=0.2).done)
            observed_sizes |= get_file_sizes(*scratch_dirs)
    assert future.result() == articles
    bytes_written = sum(
        size for file, size in observed_sizes.items() if file not in initial_sizes
    )
    assert 0.5 < bytes_written / sum(get_file_sizes(path).values()) < 1.5


@pytest.mark.parametrize("min_pages", [1, 3])
@pytest.mark.parametrize("size", [1, 2000, 200_000_000])
def test_prefilter_keeps_exactly_the_windows_whose_cell_meets_min_pages(
    size, min_pages
):
    rng = np.random.default_rng(size)
    shards = rng.choice(rng.integers(0, 2**64, 700, np.uint64), (4, 300))
    page_ids = np.repeat(np.arange(6), 50)
    pages_by_cell = {}
    for shard_id, hashes in enumerate(shards.tolist()):
        for window_hash, page_id in zip(hashes, page_ids):
            pages_by_cell.setdefault(window_hash % size, set()).add((shard_id, page_id))
    occupied_cells = pa.concat_tables(
        find_occupied_cells("a.example", n, size, hashes, page_ids, min_pages)
        for n, hashes in enumerate(shards)
    )
    frequent_cells = pa.concat_tables(
        filter_frequent_cells(
            occupied_cells.filter(pc.field("bucket") == bucket), min_pages
        )
        for bucket in occupied_cells["bucket"].unique()
    )
    for shard_id, hashes in enumerate(shards):
        is_frequent = is_in_frequent_cell(
            frequent_cells.filter(pc.field("shard") == shard_id), size, hashes
        )
        assert is_frequent.tolist() == [
            len(pages_by_cell[x % size]) >= min_pages for x in hashes.tolist()
        ]


def test_word_hashes_match_only_for_equal_words_of_any_length():
    distinct_words = [
        bytes(a) + b"x" + bytes(b) + b" " for a in range(40) for b in range(40)
    ]
    words = distinct_words + distinct_words[::-1]
    hashes = hash_words(b"".join(words), np.cumsum([0, *map(len, words)])).tolist()
    assert hashes == hashes[::-1] and len(set(hashes)) == len(distinct_words)


def test_repeated_substrings_do_not_cross_page_boundaries(spark):
    rows = [(n, "//seams.example", f"<p>e f g own{n} a b c") for n in range(20)]
    boundary_template = "<p>{0} {0} {0} a b c<p>e f g {0} {0} {0}"
    rows += [(n, "//seams.example", boundary_template.format(n)) for n in range(20, 26)]
    actual = extract_main_text(
        table(spark, PAGE_SCHEMA, rows), shard_pages=13
    ).collect()
    assert {row.page_id: row.n_repeated_words for row in actual} == {
        n: 6 * (n >= 20) for n in range(26)
    }


def test_removes_unmarked_comments_and_teasers_across_layouts(spark):
    layouts = [
        (
            "<table><tr><td>{menu}<td>{title}{body}<td><p>{teaser}<tr><td>{talk}</table>",
            "<p>{}",
        ),
        ("<div>{menu}</div><div>{title}{body}</div><div>{talk}</div>", "<p>{}</p>"),
        (
            "{menu}<div class=a>{title}{body}</div><div class=b>{talk}</div>",
            "<div>{}</div>",
        ),
        ("{title}<div id=a>{body}</div><div id=b>{teaser}</div>{menu}", "{}<br><br>"),
        (
            "<div>{title}{body}</div><article>{teaser}</article><article>{talk}</article>",
            "<p>{}",
        ),
        (
            "<main>{title}<article>{body}<div>{menu}</div></article>{talk}</main>",
            "<p>{}",
        ),
    ]
    rng, rows, expected = random.Random(3), [], {}
    for host_index, (layout, paragraph_template) in enumerate(layouts):
        for page_index in range(12):
            if page_index % 6 < 4:
                title, *body = [generate_text(rng, size) for size in (5, 40, 30, 20)]
            parts = {
                "menu": "".join(
                    f"<li><a href=x>{generate_text(rng, 2)}</a></li>" for _ in range(9)
                ),
                "title": f"<h1>{title}</h1>",
                "body": "".join(map(paragraph_template.format, body)),
                "teaser": generate_text(rng, 25),
                "talk": "".join(
                    f"<p>{generate_text(rng, 20)}</p>" for _ in range(page_index % 8)
                ),
            }
            expected[len(rows)] = "\n".join([title, *body])
            url = f"//{'lone.' * (page_index == 0)}host{host_index}.example"
            rows.append((len(rows), url, layout.format(**parts)))
    assert (
        collect_texts_by_page(extract_main_text(table(spark, PAGE_SCHEMA, rows)))
        == expected
    )


def test_removes_semantically_marked_boilerplate_on_single_page_hosts(spark):
    article = "<h1>Title</h1><p>First, and by far the longest of all the paragraphs on this page.</p>"
    article += '<div class="inlineAd">Buy</div><ul><li>Last</ul>'
    pages = [
        f"<header><h1>Site</h1></header><nav>Home</nav><article>{article}<footer>By</footer>"
        '<section id="comments"><article>Wow</article></section></article><aside>More</aside>',
        f'<body class="sidebar"><div class="cookie-notice">OK?</div><main>{article}</main>'
        '<form><p>Mail</form><div role="contentinfo">Legal</div>',
        f'<form><div class="menu">Home</div><div class="post has-sidebar">{article}</div></form>',
    ]
    rows = [
        (page_id, f"//host{page_id}.example", page)
        for page_id, page in enumerate(pages)
    ]
    assert set(
        collect_texts_by_page(
            extract_main_text(table(spark, PAGE_SCHEMA, rows))
        ).values()
    ) == {
        "Title\nFirst, and by far the longest of all the paragraphs on this page.\nLast"
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 200_000)
    duplicate_text = generate_text(random.Random(2), 50)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example", None),
        (4, "not a url", long_text),
    ]
    rows += [(None, "http://b.example", "<p>é😀")] * 2 + [
        (5, "http://c.example", "<nav>x</nav>")
    ]
    rows += [
        (n, "http://d.example", f"<p>{duplicate_text}<footer>{n}</footer>")
        for n in range(10, 20)
    ]
    actual = extract_main_text(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, rows))
    ).collect()
    texts = {1: "", 2: "", 3: "", 4: long_text, 5: "", None: "é😀"} | dict.fromkeys(
        range(10, 20), duplicate_text
    )
    expected = [
        (page_id, url, texts[page_id], len(texts[page_id])) for page_id, url, _ in rows
    ]
    assert sorted((row[:4] for row in actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark, tables):
    def extract_article(page: str) -> str:
        parts = re.split(
            r"</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n".join(filter(None, blocks))

    pages = queries.read_corpus_table(spark, tables, "pages").collect()
    expected = {page.page_id: extract_article(page.html) for page in pages}
    assert collect_texts_by_page(queries.main_texts(spark, tables)) == expected
