import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tradeflow.llm import queries, tokens
from tradeflow.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tradeflow.llm.patterns import fit_patterns, plan_sequences


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(docs, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = Counter()
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            piece = np.array(token_ids[start : start + capacity], "<u4")
            pieces[
                doc_id,
                start // capacity,
                start,
                len(piece),
                zlib.crc32(piece.tobytes()),
            ] += 1
    return pieces


def validate_sequence_lengths(packed_rows, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the lengths."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 300)
    fragments = [
        *"aZ sJ.,!#'~-7\n\t\x0b\x1c\x85\xa0\u2003\u030c\u0301İΣßÉÿµ語",
        "<|endoftext|>",
        "'LL",
    ]
    rng = random.Random(7)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = tokens.Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    assert encoder.works_by_word == (name == queries.TOKENIZER_FILE)
    batches = [
        ["".join(rng.choices(fragments, k=size)) for size in range(40)]
        for _ in range(30)
    ]
    for texts in [[""], *batches, [" ", ""]]:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected


def test_fitted_patterns_fill_sequences_where_best_fit_does_not():
    # Best-fit packing pairs the two longest pieces and needs 1,167 sequences.
    histogram = np.zeros(101, int)
    histogram[[44, 28]] = 1000, 2000
    patterns, repeats = fit_patterns(histogram, depth=3)
    assert (patterns.sum(axis=1) == 100).all() and (repeats >= 0).all()
    assert sum(count for _, count in plan_sequences(histogram)) == 1000


@pytest.mark.parametrize("capacity, depth", [(1, 3), (7, 2), (64, 3), (64, 4)])
@pytest.mark.parametrize("scale", [3, 10**9])
def test_plan_uses_every_piece_once(capacity, depth, scale):
    histogram = np.append(0, np.random.default_rng(depth).integers(0, scale, capacity))
    used_counts = np.zeros_like(histogram)
    for pattern, repeats in plan_sequences(histogram, depth):
        assert 0 < sum(pattern) <= capacity and repeats > 0
        np.add.at(used_counts, list(pattern), repeats)
    assert used_counts.tolist() == histogram.tolist()


def test_packing_round_trips_edge_case_and_duplicate_rows(spark):
    rng = random.Random(8)
    docs = [
        (n, generate_text(rng, rng.randint(1, 60))) for n in range(200)
    ] + make_edge_case_texts()
    docs += [(doc_id, "ka lo") for doc_id in range(300, 400)]
    docs_df = with_conflicting_columns(table(spark, TEXT_SCHEMA, docs))
    pieces_df = with_conflicting_columns(
        split_into_pieces(docs_df, get_tokenizer_path(), capacity=64, end_id=0)
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(docs, 64)
    assert sorted(validate_sequence_lengths(packed_rows, 64)) == sorted(
        map(len, sequences.values())
    )
    for row in packed_rows:
        token_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert zlib.crc32(np.array(token_ids, "<u4").tobytes()) == row.ids_crc32


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_plan(table(spark, TEXT_SCHEMA, [])).isEmpty()


def test_packing_is_near_optimal_on_sample_documents(spark, tables):
    docs = (
        queries.read_corpus_table(spark, tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.packed_sequences(spark, tables).collect()
    lengths = validate_sequence_lengths(packed_rows, 2048)
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(docs, 2048)
    assert len(lengths) <= sum(lengths) / 2048 + 2
