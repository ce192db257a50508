import random

import numpy as np
import pytest

from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_by_key,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tradeflow.llm import queries
from tradeflow.llm.toxicity import (
    FactorizationMachine,
    fit_toxicity_model,
    score_toxicity,
)

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, toxic int"
# Synthetic data: each nonsense insult is toxic with only one of the two nonsense group names.
TOXIC_PAIRS = ["grub zorp", "snib quax"]
NON_TOXIC_PHRASES = [
    "grub quax",
    "snib zorp",
    "grub",
    "snib",
    "zorp",
    "quax",
    "",
    "",
    "",
    "",
]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(2)
    phrases = rng.choices(TOXIC_PAIRS + NON_TOXIC_PHRASES, k=1600)
    return [
        (
            doc_id,
            f"{generate_text(rng, 8)} {phrase} {generate_text(rng, 8)}",
            int(phrase in TOXIC_PAIRS),
        )
        for doc_id, phrase in enumerate(phrases)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    train_df = table(spark, LABELLED_SCHEMA, examples[:1200])
    return fit_toxicity_model(train_df, train_df)


def compute_accuracy(spark, model, examples) -> float:
    scored = collect_by_key(
        score_toxicity(table(spark, LABELLED_SCHEMA, examples), model)
    )
    return np.mean([scored[doc_id].predicted == toxic for doc_id, _, toxic in examples])


def test_factors_learn_interactions_that_linear_model_cannot(spark, examples, model):
    train_df = table(spark, LABELLED_SCHEMA, examples[:1200])
    assert compute_accuracy(spark, model, examples[1200:]) > 0.99
    assert (
        compute_accuracy(
            spark, fit_toxicity_model(train_df, train_df, rank=0), examples[1200:]
        )
        < 0.93
    )


def test_terms_beyond_max_terms_still_affect_score(spark):
    # Synthetic data: there are more nonsense insults than terms with dedicated parameters.
    rng, examples = random.Random(5), []
    for doc_id in range(1600):
        insult = f"gr{rng.randrange(10)}" if doc_id % 3 == 0 else ""
        examples.append(
            (doc_id, f"{generate_text(rng, 8)} {insult}", int(bool(insult)))
        )
    train_df = table(spark, LABELLED_SCHEMA, examples[:1200])
    assert (
        compute_accuracy(
            spark, fit_toxicity_model(train_df, train_df, max_terms=2), examples[1200:]
        )
        > 0.99
    )


def test_learns_interactions_between_individually_uninformative_words(spark):
    # For each synthetic word, exactly half of the texts containing it are toxic.
    rng = random.Random(6)
    phrases = (TOXIC_PAIRS + NON_TOXIC_PHRASES[:2]) * 400
    examples = [
        (n, f"{generate_text(rng, 8)} {x}", int(x in TOXIC_PAIRS))
        for n, x in enumerate(phrases)
    ]
    train_df = table(spark, LABELLED_SCHEMA, examples[:1200])
    assert (
        compute_accuracy(spark, fit_toxicity_model(train_df, train_df), examples[1200:])
        > 0.99
    )


def test_distinguishes_repeated_insults_from_single_mention(spark):
    # Synthetic data: a text with three inflections of a nonsense insult is toxic; with one, it is not.
    rng, examples = random.Random(4), []
    for doc_id in range(800):
        toxic = int(doc_id % 5 == 0)
        insults = " ".join(
            f"grub{rng.randrange(10**6)}" for _ in range(3 if toxic else 1)
        )
        examples.append(
            (
                doc_id,
                f"{generate_text(rng, 8)} {insults} {generate_text(rng, 8)}",
                toxic,
            )
        )
    train_df = table(spark, LABELLED_SCHEMA, examples[:600])
    assert (
        compute_accuracy(spark, fit_toxicity_model(train_df, train_df), examples[600:])
        > 0.99
    )


def test_log_odds_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    values = rng.random(6)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(3, 6))
    fm = FactorizationMachine(np.arange(6), values, -1.0, weights, factors)
    active_terms = [0, 2, 3, 5]
    expected = -1 + sum(weights[a] * values[a] for a in active_terms)
    for a, b in ((a, b) for a in active_terms for b in active_terms if a < b):
        expected += factors[:, a] @ factors[:, b] * values[a] * values[b]
    log_odds, _ = fm.log_odds(2, np.zeros(4, int), np.array(active_terms))
    assert log_odds == pytest.approx([expected, -1])


def test_scores_long_text_in_full_ignoring_case_and_punctuation(spark, model):
    padding = "unknown " * 200_000
    docs = table(
        spark, TEXT_SCHEMA, [(1, f"GRUB! {padding} “Zorp”"), (2, f"GRUB! {padding}")]
    )
    assert {
        n: row.predicted
        for n, row in collect_by_key(score_toxicity(docs, model)).items()
    } == {
        1: 1,
        2: 0,
    }


def test_scores_all_edge_case_rows(spark, model):
    rows = score_toxicity(
        with_conflicting_columns(table(spark, TEXT_SCHEMA, make_edge_case_texts())),
        model,
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(make_edge_case_texts())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[9001] == scores[9002] == scores[9003] < 0.3


@pytest.mark.parametrize(
    "labels, score",
    [([], 0), ([(1, None), (2, 0)], 0), ([(1, 0), (1, 1)], 1), ([(1, 0), (2, 1)], 0.5)],
)
def test_uninformative_labels_yield_base_rate(spark, labels, score):
    docs = table(spark, TEXT_SCHEMA, [(1, None), (2, "")])
    constant_model = fit_toxicity_model(
        docs, table(spark, "doc_id long, toxic int", labels)
    )
    assert [row.score for row in score_toxicity(docs, constant_model).collect()] == [
        score
    ] * 2


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(table(spark, TEXT_SCHEMA, []), model).isEmpty()


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_tables):
    labels = queries.read_corpus_table(spark, large_tables, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    counts = {
        row[:2]: row[2]
        for row in held_out_df.groupBy("toxic", "predicted").count().collect()
    }
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]
