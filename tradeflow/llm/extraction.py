"""Extract the main text of web pages, detecting boilerplate by repetition within each host.

The token streams of a host's distinct pages are concatenated, and a suffix array finds long
substrings shared by several pages. This repeat coverage drives three decisions:

- The article is taken from the slot of the host's template with the most unique text.
- A slot whose text is mostly repeated is boilerplate, even where it holds a one-off advert.
- Within the article, blocks shared by nearly all pages are removed. Less frequent repeats are kept,
  which preserves quotations, licence lines and fully duplicated articles.

Repetition cannot detect reader comments, or any boilerplate on a single-page host. Blocks that the
markup identifies as boilerplate are therefore also removed, and an article declared in the markup
limits the search.

A host that is too large for one task is hash-partitioned into shards, each with its own suffix
array. Shard counts are aggregated per host before any decision is made. Each page is shuffled once
and stays in its shard: only counts and decisions are exchanged between shards.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tradeflow.llm.batches import concat_ranges, rebatch_by_text_size
from tradeflow.llm.joins import broadcast_or_salted_join
from tradeflow.llm.markup import LAYOUT_DTYPE, BlockParser
from tradeflow.llm.suffix_array import RepeatedSubstrings, max_over_covering_windows
from tradeflow.llm.texts import mix_hashes, sanitise_text
from tradeflow.llm.window_counts import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    OCCURRENCE_DTYPE,
    lookup_page_counts,
    aggregate_bucket_counts,
    rows_to_table,
    build_bucket_requests,
    hash_windows,
    hash_words,
)
from tradeflow.llm.window_screen import (
    CELLS_SCHEMA,
    filter_frequent_cells,
    is_in_frequent_cell,
    find_occupied_cells,
)
from tradeflow.session import get_shuffle_partitions, ensure_parallelism

# Captures the host of a URL.
_URL_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_MOSTLY, _NEARLY_ALL = 0.5, 0.8
_LEAD_WEIGHT = 3
# Scores and votes are integers so that their sums do not depend on how pages are sharded.
_UNIQUE_WORD_WORTH, _FULL_VOTE = 100, 1 << 30

_OUTPUT_SCHEMA = "page_id long, url string, text string, n_chars long, n_words long, n_repeated_words long"
_BOX_TYPE = pa.struct(dict.fromkeys(["slot", "worth", "block"], pa.int64()))
_COVERAGE_SCHEMA = pa.schema(
    {"host": pa.string(), "shard": pa.int64()}
    | dict.fromkeys(["digest", "layout", "counts"], pa.binary())
    | {"boxes": pa.list_(_BOX_TYPE)}
)
_SLOT_SCORE_SCHEMA = pa.schema(
    {"host": pa.string()}
    | dict.fromkeys(["shard", "slot", "worth", "pages"], pa.int64())
)
_VOTE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "slot": pa.int64(),
        "usual": pa.float64(),
    }
    | dict.fromkeys(["template", "copied"], pa.int64())
)
_SELECTION_SCHEMA = pa.schema(
    dict.fromkeys(["digest", "kept"], pa.binary())
    | dict.fromkeys(["n_words", "n_repeated_words"], pa.int64())
)

# Maps each slot to the score and first block index of its best container.
_Boxes = dict[int, tuple[int, int]]


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for repeated text: ``min_tokens`` consecutive tokens on ``min_pages`` distinct pages.

    Within an article, the text must be *site-wide*: it appears in the same slot on at least
    ``min_site_pages`` pages, and on at least ``site_share`` of the pages that have that slot.
    """

    min_tokens: int = 8
    min_pages: int = 3
    min_site_pages: int = 5
    site_share: float = 0.75


def extract_main_text(
    pages: DataFrame,
    thresholds: RepetitionThresholds = RepetitionThresholds(),
    *,
    shard_pages: int = 400,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Extract the article text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` (the article's blocks, one per line), ``n_chars``, and
    the page's ``n_words`` and ``n_repeated_words`` before boilerplate removal.

    A host with more than ``shard_pages`` pages or ``shard_bytes`` of HTML is split into shards of
    about that size. Sharding bounds task memory without changing the result: repeats and slots are
    counted over the whole host, with token windows compared across shards by 64-bit hash.

    Null or empty HTML produces empty text. A page without a host is processed independently. Pages
    with identical blocks are counted once and get the same text. Null ids and URLs stay null, and
    other columns are ignored.
    """
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitise_text("html").alias("text"),
        F.regexp_extract(F.lower(sanitise_text("url")), _URL_HOST_PATTERN, 1).alias(
            "host"
        ),
    )
    total_bytes = F.sum(F.octet_length("text"))
    shards_needed = F.greatest(F.count("*") / shard_pages, total_bytes / shard_bytes)
    host_stats = df.groupBy("host").agg(
        F.ceil(shards_needed).alias("shards"),
        F.greatest(total_bytes, F.lit(1)).alias("host_bytes"),
    )
    large_hosts = host_stats.where("shards > 1 AND host != ''")
    df = broadcast_or_salted_join(
        ensure_parallelism(df),
        large_hosts,
        "host",
        "page_id",
        64 + F.octet_length("host"),
    )
    unsharded = _extract_unsharded_hosts(df.where("shards IS NULL"), thresholds)
    sharded = _extract_sharded_hosts(
        df.where("shards IS NOT NULL"), thresholds, shard_bytes
    )
    return unsharded.union(sharded)


def _repartition_by_host(df: DataFrame, secondary_key: str = "shard") -> DataFrame:
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "host", secondary_key
    )


def _group_by_host(df: DataFrame, secondary_key: str = "shard") -> GroupedData:
    return _repartition_by_host(df, secondary_key).groupBy("host", secondary_key)


def _extract_unsharded_hosts(
    df: DataFrame, thresholds: RepetitionThresholds
) -> DataFrame:
    """Extract text for hosts that fit in one task and need no cross-shard aggregation."""
    shard = F.when(F.col("host") == "", F.xxhash64("page_id", "url", "text")).otherwise(
        0
    )
    parsed = df.select(
        "page_id", "url", "host", shard.alias("shard"), "text"
    ).mapInArrow(
        _parse_html_batches,
        "page_id long, url string, host string, shard long, text binary, layout binary",
    )
    return _group_by_host(parsed).applyInArrow(
        lambda host_pages: _extract_host(host_pages, thresholds), _OUTPUT_SCHEMA
    )


def _extract_sharded_hosts(
    df: DataFrame, thresholds: RepetitionThresholds, shard_bytes: int
) -> DataFrame:
    """Run the steps of `_extract_host` per shard, aggregating counts per host between steps.

    All steps form one query, and those that read ``pages`` or ``coverage`` use all their columns,
    so Spark writes each of these shuffles once and reuses it. Staging a step or selecting fewer
    columns would cause the pages to be parsed and shuffled again.
    """
    shard = F.pmod(F.xxhash64("page_id", "url", "text"), "shards").alias("shard")
    pages = _repartition_by_host(
        df.select("page_id", "url", "host", shard, "host_bytes", "text").mapInArrow(
            lambda batches: _with_digests(_parse_html_batches(batches)),
            "page_id long, url string, host string, shard long, host_bytes long, text binary, "
            "layout binary, digest binary",
        )
    )
    shards = pages.groupBy("host", "shard")
    shard_digests = shards.applyInArrow(
        _get_distinct_digests, "host string, shard long, digest binary"
    )
    coverage = _group_by_host(
        _compute_host_coverage(shards, shard_digests, thresholds, shard_bytes)
    )

    # Each window partition has at most one row per shard.
    slot_window = Window.partitionBy("host", "slot")
    avg_score = F.sum("worth").over(slot_window) / F.sum("pages").over(slot_window)
    slot_scores = coverage.applyInArrow(
        _aggregate_slot_scores, from_arrow_schema(_SLOT_SCORE_SCHEMA)
    )
    votes = (
        coverage.cogroup(
            _group_by_host(
                slot_scores.select("host", "shard", "slot", avg_score.alias("usual"))
            )
        )
        .applyInArrow(_compute_slot_votes, from_arrow_schema(_VOTE_SCHEMA))
        .withColumns(
            {name: F.sum(name).over(slot_window) for name in ("template", "copied")}
        )
    )
    selections = coverage.cogroup(_group_by_host(votes)).applyInArrow(
        _select_article_blocks, from_arrow_schema(_SELECTION_SCHEMA)
    )
    shard_selections = _group_by_host(shard_digests.join(selections, "digest", "left"))
    return shards.cogroup(shard_selections).applyInArrow(
        _extract_selected_text, _OUTPUT_SCHEMA
    )


def _compute_host_coverage(
    shards: GroupedData,
    shard_digests: DataFrame,
    thresholds: RepetitionThresholds,
    bucket_bytes: int,
) -> DataFrame:
    """Return one `_COVERAGE_SCHEMA` row per distinct page, in the lowest shard that contains it."""
    # Each window partition has at most one row per shard.
    min_shard = F.min("shard").over(Window.partitionBy("digest"))
    duplicates = (
        shard_digests.withColumn("lowest", min_shard)
        .where("shard > lowest")
        .drop("lowest")
    )

    def apply_per_shard(
        func: Callable, side_input: DataFrame, schema: pa.Schema
    ) -> DataFrame:
        """Apply ``func`` to each shard's deduplicated pages and its rows of ``side_input``."""

        def process_shard(shard: pa.Table, side_rows: pa.Table) -> pa.Table:
            pages = _deduplicate_shard_pages(shard, side_rows["digest"].drop_null())
            input_rows = side_rows.filter(side_rows["digest"].is_null())
            return func(pages, input_rows) if len(pages) else schema.empty_table()

        side_df = duplicates.unionByName(side_input, allowMissingColumns=True)
        return shards.cogroup(_group_by_host(side_df)).applyInArrow(
            process_shard, from_arrow_schema(schema)
        )

    # A token window on fewer pages than this is neither repeated nor site-wide.
    min_pages = max(min(thresholds.min_pages, thresholds.min_site_pages), 1)
    window_size = thresholds.min_tokens
    occupied_cells = apply_per_shard(
        lambda pages, _: _emit_cells(pages, window_size, min_pages),
        duplicates.limit(0),
        CELLS_SCHEMA,
    )
    frequent_cells = _group_by_host(occupied_cells, "bucket").applyInArrow(
        lambda bucket: filter_frequent_cells(bucket, min_pages),
        from_arrow_schema(CELLS_SCHEMA),
    )
    requests = apply_per_shard(
        lambda pages, cells: _emit_windows(
            pages, cells, window_size, min_pages, bucket_bytes
        ),
        frequent_cells,
        REQUEST_SCHEMA,
    )
    responses = _group_by_host(requests, "bucket").applyInArrow(
        lambda bucket: aggregate_bucket_counts(bucket, min_pages),
        from_arrow_schema(RESPONSE_SCHEMA),
    )
    return apply_per_shard(
        lambda pages, totals: _compute_shard_coverage(pages, totals, thresholds),
        responses,
        _COVERAGE_SCHEMA,
    )


@dataclass(frozen=True)
class _Page:
    """A page's block layout, with total, repeated and site-wide word counts per block."""

    layout: np.ndarray
    words: np.ndarray
    repeated: np.ndarray
    site_wide: np.ndarray

    def eligible(self) -> np.ndarray:
        """Return a mask of the candidate article blocks, based on the markup."""
        is_content = ~self.layout["is_furniture"]
        articles = self.layout["article"]
        in_article = is_content & (articles > 0)
        headlines = is_content & self.layout["is_headline"]
        if headlines.any() and not articles[headlines].any():
            # Treat article elements as teasers if there are several, or if they are shorter than
            # the text following the headline outside them.
            after_headline = slice(np.flatnonzero(headlines)[-1] + 1, None)
            is_lead = is_content[after_headline] & (
                np.cumsum(in_article[after_headline]) == 0
            )
            is_shorter = (
                self.words[in_article].sum() < self.words[after_headline][is_lead].sum()
            )
            in_article &= not (is_shorter or len(set(articles[in_article])) > 1)
        candidate_masks = (in_article, is_content & self.layout["in_main"])
        return next((mask for mask in candidate_masks if mask.any()), is_content)

    def richest_boxes(self) -> _Boxes:
        """Return the score and first block index of the best container in each eligible slot.

        The score is based on unique words. Repeated words and links only break ties. A container
        that directly follows a headline ranks first in its slot and is weighted by `_LEAD_WEIGHT`.
        """
        unique_words = (self.words - self.repeated) * ~self.layout["is_links"]
        scores = unique_words * _UNIQUE_WORD_WORTH + self.words
        is_headline = self.layout["is_headline"] & (self.site_wide == 0)
        follows_headline = np.append(
            False, is_headline[:-1] & ~self.layout["is_furniture"][:-1]
        )
        containers: dict[tuple[int, int], list[int]] = defaultdict(list)
        keys = self.layout[["slot", "box_start"]].tolist()
        for block in np.flatnonzero(self.eligible()).tolist():
            containers[keys[block]].append(block)
        ranked = sorted(
            (follows_headline[blocks].any(), scores[blocks].sum(), -blocks[0], slot)
            for (slot, _), blocks in containers.items()
        )
        return {
            slot: (score * _LEAD_WEIGHT**is_lead, -block)
            for is_lead, score, block, slot in ranked
        }

    def share(self, counts: np.ndarray, blocks: np.ndarray) -> float:
        return counts[blocks].sum() / self.words[blocks].sum()

    def in_slot_of(self, block: int) -> np.ndarray:
        return (self.layout["slot"] == self.layout["slot"][block]) & ~self.layout[
            "is_furniture"
        ]


class _TokenStream:
    """The concatenated tokens of distinct parsed pages."""

    def __init__(self, contents: list[tuple[bytes, bytes]], min_tokens: int) -> None:
        self._layouts = [np.frombuffer(layout, LAYOUT_DTYPE) for _, layout in contents]
        lines = b"".join(
            page_lines + b"\n"
            for text, _ in contents
            if (page_lines := _decompress_lines(text))
        )
        # Every word is followed by one space.
        self._text = lines.replace(b"\n", b" ")
        spaces = np.flatnonzero(np.frombuffer(self._text, np.uint8) == ord(" "))
        is_block_end = np.frombuffer(lines, np.uint8)[spaces] == ord("\n")
        word_counts = np.diff(np.flatnonzero(is_block_end), prepend=-1)
        layout = np.frombuffer(b"".join(layout for _, layout in contents), LAYOUT_DTYPE)
        self._slots, slot_indices = np.unique(layout["slot"], return_inverse=True)
        self._words = word_counts
        self._bounds = np.append(0, spaces + 1)
        self._min_tokens = min_tokens

        # Pad both sides of each block with slot tokens so that even one word fills a window.
        padded_sizes = np.maximum(word_counts + 2, min_tokens)
        block_offsets = np.append(0, np.cumsum(padded_sizes))
        self.token_slots = np.repeat(slot_indices, padded_sizes)
        self._word_places = concat_ranges(
            block_offsets[1:] - 1 - word_counts, word_counts
        )

        n_pages = len(contents)
        block_counts = [len(layout) for layout in self._layouts]
        self._lengths = np.diff(block_offsets[np.cumsum(block_counts)], prepend=0)
        slot_page_keys = np.unique(
            slot_indices * n_pages + np.repeat(np.arange(n_pages), block_counts)
        )
        self.slot_users = np.bincount(slot_page_keys // n_pages)

    def _tokens(self, positions: np.ndarray) -> np.ndarray:
        """Encode the tokens at ``positions`` as integer ids. Equal words or slots share an id."""
        word_indices = np.full(len(self.token_slots), -1)
        word_indices[self._word_places] = np.arange(len(self._word_places))
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._text)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self._word_places), buffers
        )
        is_word = word_indices[positions] >= 0
        encoded_words = words.take(word_indices[positions[is_word]]).dictionary_encode()
        tokens = self.token_slots[positions] + len(encoded_words.dictionary)
        tokens[is_word] = encoded_words.indices.to_numpy()
        return tokens

    def repeats(self) -> RepeatedSubstrings:
        tokens = self._tokens(np.arange(len(self.token_slots)))
        return RepeatedSubstrings(tokens, self._lengths, self._min_tokens)

    def whole_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and page index of each window that fits within one page."""
        counts = np.maximum(self._lengths - self._min_tokens + 1, 0)
        starts = concat_ranges(np.cumsum(self._lengths) - self._lengths, counts)
        return starts, np.repeat(np.arange(len(counts)), counts)

    def tallies(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the overall and per-slot `RepeatedSubstrings.tally` counts at ``starts``.

        ``starts`` must include every occurrence of each selected window. The suffix array is built
        from these windows only, with a unique sentinel token after each contiguous run.
        """
        is_start = np.zeros(len(self.token_slots), bool)
        is_start[starts] = True
        positions = np.flatnonzero(
            max_over_covering_windows(is_start, self._min_tokens + 1)
        )
        in_window = max_over_covering_windows(is_start, self._min_tokens)[positions]
        tokens = self._tokens(positions)
        tokens = np.where(in_window, tokens, tokens.max(initial=0) + 1 + positions)
        lengths = np.diff(
            np.searchsorted(positions, np.cumsum(self._lengths)), prepend=0
        )
        repeats = RepeatedSubstrings(tokens, lengths, self._min_tokens)
        start_mask = is_start[positions]
        return (
            repeats.tally()[start_mask],
            repeats.tally(self.token_slots[positions])[start_mask],
        )

    def hashed_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and slot of the window at each token, followed by one entry per slot."""
        slot_hashes = mix_hashes(mix_hashes(self._slots.astype(np.uint64) + 1))
        token_hashes = slot_hashes[self.token_slots]
        token_hashes[self._word_places] = hash_words(self._text, self._bounds)
        hashes = np.append(hash_windows(token_hashes, self._min_tokens), ~slot_hashes)
        return hashes, np.append(self._slots[self.token_slots], self._slots)

    def covered_pages(
        self,
        page_counts: np.ndarray,
        in_slot_counts: np.ndarray,
        pages_per_slot: np.ndarray,
        thresholds: RepetitionThresholds,
    ) -> list[_Page]:
        """Count the repeated and site-wide words in each block of each page.

        For each token, ``page_counts`` and ``in_slot_counts`` hold the maximum number of pages
        sharing a substring that covers it, overall and within one slot respectively.
        ``pages_per_slot`` holds the number of pages that have each slot.
        """
        site_wide_thresholds = np.maximum(
            thresholds.min_site_pages, thresholds.site_share * pages_per_slot
        )
        masks = (
            page_counts >= thresholds.min_pages,
            in_slot_counts >= site_wide_thresholds[self.token_slots],
        )
        word_block_ids = np.repeat(np.arange(len(self._words)), self._words)
        covered_block_ids = (word_block_ids[mask[self._word_places]] for mask in masks)
        counts = [
            self._words,
            *(
                np.bincount(ids, minlength=len(self._words))
                for ids in covered_block_ids
            ),
        ]
        page_ends = np.cumsum([len(layout) for layout in self._layouts])
        return list(
            map(_Page, self._layouts, *(np.split(x, page_ends[:-1]) for x in counts))
        )


def _parse_html_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the HTML with its compressed text blocks and layout, so only those are shuffled."""
    codec = pa.Codec("zstd", 6)
    for chunk in rebatch_by_text_size(batches):
        texts, layouts = zip(*map(BlockParser().read, chunk["text"].to_pylist()))
        encoded = ("\n".join(blocks).encode() for blocks in texts)
        compressed = [
            len(data).to_bytes(4) + codec.compress(data, asbytes=True)
            for data in encoded
        ]
        parsed = chunk.drop_columns("text").append_column("text", pa.array(compressed))
        yield parsed.append_column(
            "layout", pa.array([layout.tobytes() for layout in layouts])
        )


def _decompress_lines(compressed: bytes) -> bytes:
    return pa.decompress(
        compressed[4:], int.from_bytes(compressed[:4]), "zstd", asbytes=True
    )


def _blocks(compressed: bytes) -> list[str]:
    return _decompress_lines(compressed).decode().splitlines()


def _to_tuples(table: pa.Table | pa.RecordBatch, *columns: str) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in columns)))


def _extract_host(host_pages: pa.Table, thresholds: RepetitionThresholds) -> pa.Table:
    distinct_pages: dict[tuple[bytes, bytes], int] = {}
    page_indices = [
        distinct_pages.setdefault(content, len(distinct_pages))
        for content in _to_tuples(host_pages, "text", "layout")
    ]
    stream = _TokenStream(list(distinct_pages), thresholds.min_tokens)
    repeats = stream.repeats()
    page_counts = repeats.sharing_texts()
    in_slot_counts = repeats.sharing_texts(stream.token_slots)
    pages = stream.covered_pages(
        page_counts, in_slot_counts, stream.slot_users, thresholds
    )
    containers_by_page = [page.richest_boxes() for page in pages]
    anchors = _find_article_anchors(
        containers_by_page, _average_slot_scores(containers_by_page)
    )
    template_votes = _count_template_votes(pages, anchors)
    duplicate_votes = _count_duplicate_votes(pages, anchors)
    texts = [
        "\n".join(
            compress(
                _blocks(text),
                _build_article_mask(page, anchor, template_votes, duplicate_votes),
            )
        )
        for (text, _), page, anchor in zip(distinct_pages, pages, anchors)
    ]
    results = {
        "text": texts,
        "n_chars": [len(text) for text in texts],
        "n_words": [int(page.words.sum()) for page in pages],
        "n_repeated_words": [int(page.repeated.sum()) for page in pages],
    }
    columns = {
        name: pa.array(values).take(page_indices) for name, values in results.items()
    }
    return pa.table(
        {"page_id": host_pages["page_id"], "url": host_pages["url"], **columns}
    )


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``digest`` column with a hash of each page's host and content."""
    for batch in batches:
        digests = [
            xxh3_128_digest(b"/".join([host.encode(), text, layout]))
            for host, text, layout in _to_tuples(batch, "host", "text", "layout")
        ]
        yield batch.append_column("digest", pa.array(digests))


def _get_distinct_digests(shard: pa.Table) -> pa.Table:
    return shard.group_by(["host", "shard", "digest"], use_threads=False).aggregate([])


def _deduplicate_shard_pages(
    shard: pa.Table, excluded_digests: pa.ChunkedArray
) -> pa.Table:
    """Return one row per digest, excluding digests that are counted in another shard."""
    pages = shard.filter(pc.invert(pc.is_in(shard["digest"], excluded_digests)))
    return pages.take(pc.index_in(pages["digest"].unique(), pages["digest"]))


def _emit_cells(shard: pa.Table, min_tokens: int, min_pages: int) -> pa.Table:
    """Return the hash cells occupied by the shard's windows.

    There is one cell per byte of the host's HTML, so most cells stay empty.
    """
    stream = _TokenStream(_to_tuples(shard, "text", "layout"), min_tokens)
    (hashes, _), (starts, page_indices) = (
        stream.hashed_windows(),
        stream.whole_windows(),
    )
    (shard_metadata,) = _to_tuples(shard[:1], "host", "shard", "host_bytes")
    return find_occupied_cells(*shard_metadata, hashes[starts], page_indices, min_pages)


def _emit_windows(
    shard: pa.Table,
    frequent_cells: pa.Table,
    min_tokens: int,
    min_pages: int,
    bucket_bytes: int,
) -> pa.Table:
    """Build count requests for the shard's slots and its distinct windows in ``frequent_cells``.

    Slots report a page count of ``min_pages`` so that they always get a response. Each host has one
    bucket per ``bucket_bytes`` of HTML.
    """
    stream = _TokenStream(_to_tuples(shard, "text", "layout"), min_tokens)
    ((host, shard_id, host_bytes),) = _to_tuples(
        shard[:1], "host", "shard", "host_bytes"
    )
    (hashes, slots), (starts, _) = stream.hashed_windows(), stream.whole_windows()
    starts = starts[is_in_frequent_cell(frequent_cells, host_bytes, hashes[starts])]
    page_counts, in_slot_counts = stream.tallies(starts)
    positions = np.append(starts, np.arange(len(stream.token_slots), len(hashes)))
    occurrences = np.empty(len(positions), OCCURRENCE_DTYPE)
    occurrences["slot"] = slots[positions]
    occurrences["pages"] = np.append(
        page_counts, np.full(len(stream.slot_users), min_pages)
    )
    occurrences["slot_pages"] = np.append(in_slot_counts, stream.slot_users)
    nonzero_indices = np.flatnonzero(occurrences["pages"] | occurrences["slot_pages"])
    n_buckets = math.ceil(host_bytes / bucket_bytes)
    return build_bucket_requests(
        host,
        shard_id,
        n_buckets,
        hashes[positions[nonzero_indices]],
        occurrences.take(nonzero_indices),
    )


def _compute_shard_coverage(
    shard: pa.Table, responses: pa.Table, thresholds: RepetitionThresholds
) -> pa.Table:
    stream = _TokenStream(_to_tuples(shard, "text", "layout"), thresholds.min_tokens)
    page_counts, in_slot_counts = lookup_page_counts(
        responses, *stream.hashed_windows()
    )
    n_tokens, (starts, _) = len(stream.token_slots), stream.whole_windows()
    counts_by_window = np.ones((2, n_tokens), np.int64)
    counts_by_window[:, starts] = page_counts[starts], in_slot_counts[starts]
    counts_by_token = (
        max_over_covering_windows(values, thresholds.min_tokens)
        for values in counts_by_window
    )
    pages = stream.covered_pages(
        *counts_by_token, in_slot_counts[n_tokens:], thresholds
    )
    rows = []
    for row, page in zip(_to_tuples(shard, "host", "shard", "digest", "layout"), pages):
        counts = np.array([page.words, page.repeated, page.site_wide], "<i4")
        containers = [
            (slot, *container) for slot, container in page.richest_boxes().items()
        ]
        rows.append((*row, counts.tobytes(), containers))
    return rows_to_table(rows, _COVERAGE_SCHEMA)


def _aggregate_slot_scores(covered: pa.Table) -> pa.Table:
    containers = pa.Table.from_struct_array(covered["boxes"].combine_chunks().flatten())
    by_slot = containers.group_by("slot", use_threads=False)
    totals = by_slot.aggregate([("worth", "sum"), ([], "count_all")])
    (shard_key,) = _to_tuples(covered[:1], "host", "shard")
    return rows_to_table(
        [
            (*shard_key, *row)
            for row in _to_tuples(totals, "slot", "worth_sum", "count_all")
        ],
        _SLOT_SCORE_SCHEMA,
    )


def _load_pages_with_anchors(
    covered: pa.Table, slot_scores: pa.Table
) -> tuple[list[_Page], list[int | None]]:
    pages, containers_by_page = [], []
    for layout, counts, containers in _to_tuples(covered, "layout", "counts", "boxes"):
        blocks = np.frombuffer(layout, LAYOUT_DTYPE)
        pages.append(
            _Page(blocks, *np.frombuffer(counts, "<i4").reshape(3, len(blocks)))
        )
        containers_by_page.append(
            {entry["slot"]: (entry["worth"], entry["block"]) for entry in containers}
        )
    return pages, _find_article_anchors(
        containers_by_page, dict(_to_tuples(slot_scores, "slot", "usual"))
    )


def _compute_slot_votes(covered: pa.Table, worth: pa.Table) -> pa.Table:
    pages, anchors = _load_pages_with_anchors(covered, worth)
    template_votes = _count_template_votes(pages, anchors)
    duplicate_votes = _count_duplicate_votes(pages, anchors)
    avg_scores, (shard_key,) = dict(_to_tuples(worth, "slot", "usual")), _to_tuples(
        covered[:1], "host", "shard"
    )
    rows = [
        (
            *shard_key,
            slot,
            avg_scores.get(slot),
            template_votes[slot],
            duplicate_votes[slot],
        )
        for slot in {*avg_scores, *template_votes}
    ]
    return rows_to_table(rows, _VOTE_SCHEMA)


def _select_article_blocks(covered: pa.Table, votes: pa.Table) -> pa.Table:
    pages, anchors = _load_pages_with_anchors(covered, votes)
    template_votes, duplicate_votes = (
        Counter(dict(_to_tuples(votes, "slot", name)))
        for name in ("template", "copied")
    )
    rows = []
    for digest, page, anchor in zip(covered["digest"].to_pylist(), pages, anchors):
        article_mask = _build_article_mask(
            page, anchor, template_votes, duplicate_votes
        )
        rows.append(
            (digest, article_mask.tobytes(), page.words.sum(), page.repeated.sum())
        )
    return rows_to_table(rows, _SELECTION_SCHEMA)


def _extract_selected_text(shard: pa.Table, chosen: pa.Table) -> pa.Table:
    chosen = chosen.take(pc.index_in(shard["digest"], chosen["digest"]))
    pages = zip(shard["text"].to_pylist(), chosen["kept"].to_pylist())
    texts = [
        "\n".join(compress(_blocks(text), article_mask)) for text, article_mask in pages
    ]
    return pa.table(
        {name: shard[name] for name in ("page_id", "url")}
        | {"text": texts, "n_chars": [len(text) for text in texts]}
        | {name: chosen[name] for name in ("n_words", "n_repeated_words")}
    )


def _average_slot_scores(containers_by_page: list[_Boxes]) -> dict[int, float]:
    scores_by_slot: dict[int, list[int]] = defaultdict(list)
    for containers in containers_by_page:
        for slot, (score, _) in containers.items():
            scores_by_slot[slot].append(score)
    return {slot: sum(scores) / len(scores) for slot, scores in scores_by_slot.items()}


def _find_article_anchors(
    containers_by_page: list[_Boxes], avg_scores: dict[int, float]
) -> list[int | None]:
    """Return each page's anchor block, from its slot with the highest host-wide average score."""
    return [
        containers[max(containers, key=avg_scores.get)][1] if containers else None
        for containers in containers_by_page
    ]


def _count_template_votes(
    pages: list[_Page], anchors: list[int | None]
) -> Counter[int]:
    """Return net votes per slot, positive if the slot's words are mostly repeated.

    Pages whose article is itself mostly repeated are excluded.
    """
    net_votes: Counter[int] = Counter()
    for page, anchor in zip(pages, anchors):
        if (
            anchor is None
            or page.share(page.repeated, page.in_slot_of(anchor)) <= _MOSTLY
        ):
            votes = page.repeated - (page.words - page.repeated)
            for slot, vote in zip(page.layout["slot"].tolist(), votes.tolist()):
                net_votes[slot] += vote
    return net_votes


def _count_duplicate_votes(
    pages: list[_Page], anchors: list[int | None]
) -> Counter[int]:
    """Return net votes per slot, positive if its articles are mostly site-wide (duplicate pages)."""
    net_votes: Counter[int] = Counter()
    for page, anchor in zip(pages, anchors):
        if anchor is not None:
            site_wide_ratio = page.share(page.site_wide, page.in_slot_of(anchor))
            net_votes[int(page.layout["slot"][anchor])] += round(
                (site_wide_ratio - _MOSTLY) * _FULL_VOTE
            )
    return net_votes


def _build_article_mask(
    page: _Page,
    anchor: int | None,
    template_votes: Counter[int],
    duplicate_votes: Counter[int],
) -> np.ndarray:
    """Return a mask of the article's block range around ``anchor``, excluding boilerplate."""
    if anchor is None:
        return np.zeros(len(page.layout), bool)
    layout = page.layout
    in_slot = page.in_slot_of(anchor)
    is_template = np.array(
        [template_votes[slot] > 0 for slot in layout["slot"].tolist()]
    )
    is_boilerplate = layout["is_furniture"] | (is_template & ~in_slot)
    if duplicate_votes[int(layout["slot"][anchor])] <= 0:
        is_boilerplate |= page.site_wide >= _NEARLY_ALL * page.words

    positions = np.arange(len(layout))
    is_body = ~layout["is_headline"]
    in_container = (positions >= layout["box_start"][anchor]) & (
        positions < layout["box_end"][anchor]
    )
    is_boilerplate |= layout["is_links"] & is_body & ~(in_container & in_slot)
    if article_id := layout["article"][anchor]:
        start, last = np.flatnonzero(layout["article"] == article_id)[[0, -1]]
    else:
        is_boilerplate |= (
            (page.repeated > _MOSTLY * page.words) & is_body & ~in_container
        )
        # Extend the article to other containers in its slot, unless its container is anonymous and
        # has its own headline, in which case the others could be unrelated.
        is_standalone = (
            layout["is_anonymous"][anchor] and not is_body[in_container].all()
        )
        core_blocks = layout[
            in_slot
            & (in_container if is_standalone else in_container | ~is_boilerplate)
        ]
        start = core_blocks["box_start"].min()
        last = core_blocks["box_end"].max() - 1
    headlines = np.flatnonzero(~is_body & ~is_boilerplate & (positions <= last))
    in_range = (positions >= min([start, *headlines[-1:]])) & (positions <= last)
    return in_range & ~is_boilerplate
