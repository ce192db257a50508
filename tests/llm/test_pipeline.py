import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_pieces, validate_sequence_lengths
from tradeflow.session import stage_as_parquet

DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string"
CLEAN = range(200)
TOXIC = range(200, 260)
COPIES = range(300, 330)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a labelled synthetic corpus and return its directory.

    It contains clean documents, toxic ones (marked by a nonsense insult), upper-cased duplicates
    and edge cases.
    """
    rng = random.Random(10)
    path = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: generate_text(rng, 60) for doc_id in CLEAN}
    texts |= {doc_id: f"{generate_text(rng, 60)} grub" for doc_id in TOXIC}
    texts |= {doc_id: texts[doc_id % 3].upper() for doc_id in COPIES}
    rows = [
        (n, text, "ka", "books" if n % 10 == 0 else "web") for n, text in texts.items()
    ]
    rows += [(*row, None, None) for row in make_edge_case_texts()]
    with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, 260, 2)]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage_as_parquet(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    input_ids, non_toxic_ids, known_language_ids, deduplicated_ids, mixed_ids = (
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in stage_dfs[:-1]
    )
    assert set(input_ids - non_toxic_ids) == set(TOXIC)
    assert set(non_toxic_ids - known_language_ids) == {9001, 9002, 9003, 9004}
    assert known_language_ids - deduplicated_ids == Counter([*COPIES, 9007, None])
    assert mixed_ids.keys() < deduplicated_ids.keys() and max(mixed_ids.values()) > 1

    packed_rows = stage_dfs[-1].collect()
    docs = stage_dfs[-2].select("doc_id", "text").collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(docs, 2048)
    assert validate_sequence_lengths(packed_rows, 2048)
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(packed_rows)


@pytest.mark.parametrize("learned", [["ka"], ["ka", "cy"]])
def test_language_filter_drops_only_unknown_languages_and_gibberish(
    spark, folder, learned
):
    # The languages and the gibberish are synthetic.
    syllables = {"ka": "ka lo mi ra tu ne so vi", "cy": "да ну жи бо ле"}
    unknown_syllables = [
        "ak ol im ar ut en os iv",
        "θα πο λι ξε",
        " ".join("abcdefghijklmnopqrstuvwxyz"),
    ]
    rng = random.Random(11)
    known_texts = [
        (generate_text(rng, rng.randint(3, 120), syllables[lang]), lang)
        for lang in learned * 150
    ]
    known_texts.append(
        (" ".join(generate_text(rng, 300, syllables[lang]) for lang in learned), None)
    )
    unknown_texts = [
        (generate_text(rng, size, vocab), None)
        for vocab in unknown_syllables
        for size in (20, 400)
    ]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, *row, "web") for n, row in enumerate(known_texts + unknown_texts)],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(known_texts))
    )


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, DOCUMENT_SCHEMA, []), folder).isEmpty()
