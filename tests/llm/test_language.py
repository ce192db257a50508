import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_by_key,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tradeflow.llm import queries
from tradeflow.llm.language import LanguageModel, fit_language_model, identify_languages
from tradeflow.llm.suffix_automaton import SuffixAutomaton

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": "ka lo mi ra tu ne so vi",
    "ak": "ak ol im ar ut en os iv",
    "cy": "да ну жи бо ле",
    "zh": " ".join(map(chr, range(0x4E00, 0x4F90))),
}


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    languages = ["ka"] * 200 + ["ak"] * 3 + ["cy"] * 20 + ["zh"] * 20
    rows = [
        (n, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (900, None, "xx"),
        (901, "123", "xx"),
        (902, "zzz", None),
        (None, "ka", "ka"),
    ]
    return fit_language_model(
        table(spark, LABELLED_SCHEMA, rows * 2), reference_chars=4000
    )


@pytest.mark.parametrize("reference_length", [0, 1, 5, 40, 400])
def test_suffix_automaton_phrase_counts_match_brute_force(reference_length):
    rng = np.random.default_rng(reference_length)
    reference = bytes(rng.integers(0, 3, reference_length).tolist())
    texts = [
        bytes(rng.choice(4, size, p=[0.33] * 3 + [0.01]).tolist()) for size in range(60)
    ]
    padded = np.uint8([list(text.ljust(60, b"\x04")) for text in texts]).T
    counts = SuffixAutomaton(reference, alphabet_size=4).count_phrases(padded)
    assert counts.tolist() == [count_greedy_phrases(text, reference) for text in texts]


def test_identifies_languages_despite_class_imbalance(spark, model):
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, 30, SYLLABLES[lang]).upper(), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    predictions = collect_by_key(
        identify_languages(table(spark, LABELLED_SCHEMA, rows), model)
    )
    assert model.languages == sorted(SYLLABLES)
    assert [predictions[doc_id].lang_pred for doc_id, _, _ in rows] == [
        lang for _, _, lang in rows
    ]
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(5)
    text = f"{generate_text(rng, 20_000)} {generate_text(rng, 60_000, SYLLABLES['cy'])}"
    assert (
        identify_languages(table(spark, TEXT_SCHEMA, [(1, text)]), model)
        .first()
        .lang_pred
        == "cy"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(table(spark, TEXT_SCHEMA, make_edge_case_texts()))
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(make_edge_case_texts())
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        9004,
    }
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)


def test_breaks_ties_alphabetically(spark):
    tied_model = LanguageModel({"b": "kalo mira", "a": "kalo mira"})
    prediction = identify_languages(
        table(spark, TEXT_SCHEMA, [(1, "mira")]), tied_model
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    empty_df = table(spark, LABELLED_SCHEMA, [])
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).isEmpty()
    assert (
        identify_languages(table(spark, TEXT_SCHEMA, [(1, "ka")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="too many"):
        fit_language_model(
            table(spark, LABELLED_SCHEMA, [(n, "ka", str(n)) for n in range(1001)])
        )


def test_accuracy_on_held_out_documents(spark, tables):
    docs = queries.read_corpus_table(spark, tables, "documents")
    predictions_df = (
        queries.document_languages(spark, tables)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    is_correct = F.col("lang_pred") == F.col("lang")
    assert predictions_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.97
