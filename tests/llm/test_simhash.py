import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    TEXT_SCHEMA,
    compute_component_ids,
    make_edge_case_texts,
    table,
    with_conflicting_columns,
    words,
)
from tradeflow.llm import queries
from tradeflow.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    group_by_simhash,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        tokens[start : start + 4] for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.uint64(
        [xxhash.xxh64(b" ".join(x), seed=42).intdigest() for x in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return compute_component_ids(fingerprints, edges)


def assert_matches_brute_force(result_df, docs):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    groups = brute_force_groups(
        {n: bits for n, bits in fingerprints.items() if n is not None}, 4
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups.get(doc_id))
        for doc_id, _ in docs
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def near_copies():
    rng, rows = random.Random(6), []
    for _ in range(5):
        tokens = words(rng, 400)
        for _ in range(12):
            tokens[rng.randrange(400)] = "Changed"
            rows.append(
                (len(rows) * 37 % 60, rng.choice([" ", "\n", " \t"]).join(tokens))
            )
    return rows


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark, near_copies):
    docs = near_copies + make_edge_case_texts()
    assert_matches_brute_force(
        group_by_simhash(with_conflicting_columns(table(spark, TEXT_SCHEMA, docs))),
        docs,
    )


def test_groups_match_brute_force_on_sample_documents(spark, tables):
    docs = (
        queries.read_corpus_table(spark, tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_matches_brute_force(queries.near_duplicate_documents(spark, tables), docs)


@pytest.mark.parametrize(
    "distance, block_rows", [(0, 1024), (3, 1024), (4, 4), (7, 16)]
)
def test_finds_all_near_duplicates_regardless_of_which_bits_differ(
    spark, distance, block_rows
):
    rng, values = random.Random(distance), []

    def flip_bits(bits: int, count: int, bit_width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    for _ in range(400):
        bits = rng.getrandbits(64)
        values += [bits, flip_bits(bits, distance + (rng.random() < 0.2))]
    values += [flip_bits(bits, 5, bit_width=24) for _ in range(80)]
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints.items()
    ]
    edges = find_near_duplicate_edges(
        table(spark, "id long, bits long", signed_rows), distance, block_rows
    ).collect()
    assert compute_component_ids(fingerprints, edges) == brute_force_groups(
        fingerprints, distance
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [(doc_id, "ka lo mi ra tu") for doc_id in range(500, 0, -1)]
    docs = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, duplicates + make_edge_case_texts()).select(
            "text", "doc_id"
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        9001,
        9004,
        9005,
        9006,
        9007,
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(table(spark, TEXT_SCHEMA, [])).isEmpty()
