import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_by_key,
    make_edge_case_texts,
    table,
    with_conflicting_columns,
    words,
)
from tradeflow.llm import fitting, queries
from tradeflow.llm.fitting import sample_labelled_docs, minimise
from tradeflow.llm.quality import fit_quality_model, grade_documents, style_terms

GRADES = (1, 2, 4, 5)
RATING_SCHEMA = "doc_id long, grade int"


def generate_rated_text(rng: random.Random, grade: int) -> str:
    """Generate text for a quality grade, replacing more words with noise at lower grades."""
    noise_rate = (3 - GRADES.index(grade)) / 4
    return " ".join(
        "$$$" if rng.random() < noise_rate else word for word in words(rng, 200)
    )


@pytest.fixture(scope="module")
def rated():
    rng = random.Random(1)
    return [
        (doc_id, generate_rated_text(rng, grade), grade)
        for doc_id, grade in enumerate(GRADES * 100)
    ]


@pytest.fixture(scope="module")
def model(spark, rated):
    train_df = table(spark, f"{TEXT_SCHEMA}, grade int", rated[:300])
    return fit_quality_model(train_df, train_df, buckets=1 << 12)


def test_unseen_texts_are_graded_accurately_and_selected_by_tail_probability(
    spark, rated, model
):
    docs = table(spark, f"{TEXT_SCHEMA}, grade int", rated[300:])
    graded = collect_by_key(grade_documents(docs, model, min_grade=4))
    assert (
        np.mean([abs(graded[n].expected_grade - grade) for n, _, grade in rated[300:]])
        < 0.15
    )
    assert (
        np.mean([graded[n].keep == (grade >= 4) for n, _, grade in rated[300:]]) > 0.97
    )


def test_thresholds_and_tail_probabilities_are_monotonic(rated, model):
    tail_probs = model.tails(style_terms(pa.array([text for _, text, _ in rated])))
    assert model.grades.tolist() == list(GRADES)
    assert (np.diff(model.thresholds) > 0).all()
    assert (tail_probs[:, 0] == 1).all() and (np.diff(tail_probs) <= 0).all()


def test_identical_texts_yield_empirical_grade_distribution(spark):
    grades = [0] * 10 + [1] * 30 + [2] * 60
    docs = table(
        spark,
        f"{TEXT_SCHEMA}, grade int",
        [(n, "ka lo", g) for n, g in enumerate(grades)],
    )
    graded = grade_documents(
        docs, fit_quality_model(docs, docs, buckets=64), min_grade=2
    ).first()
    assert graded.tail_probability == pytest.approx(0.6, abs=0.01)
    assert graded.expected_grade == pytest.approx(1.5, abs=0.01)


def test_grades_all_edge_case_rows(spark, model):
    docs = with_conflicting_columns(table(spark, TEXT_SCHEMA, make_edge_case_texts()))
    rows = grade_documents(docs, model, min_grade=4).collect()
    graded = {row.doc_id: row.expected_grade for row in rows}
    assert len(rows) == len(make_edge_case_texts())
    assert all(1 <= grade <= 5 for grade in graded.values())
    assert graded[9001] == graded[9002]


@pytest.mark.parametrize(
    "ratings, grade", [([], 0), ([(1, None)], 0), ([(1, 3), (1, 2)], 3)]
)
def test_fewer_than_two_grades_yield_constant_model(spark, ratings, grade):
    docs = table(spark, TEXT_SCHEMA, [(1, None), (1, None)])
    constant_model = fit_quality_model(docs, table(spark, RATING_SCHEMA, ratings))
    graded = grade_documents(docs, constant_model, min_grade=1).collect()
    assert [(row.expected_grade, row.keep) for row in graded] == [
        (grade, grade >= 1)
    ] * 2


def test_empty_input_returns_no_rows(spark, model):
    assert grade_documents(table(spark, TEXT_SCHEMA, []), model, min_grade=1).isEmpty()


def test_training_sample_respects_document_and_term_limits(spark, rated, monkeypatch):
    labelled_df = table(spark, f"{TEXT_SCHEMA}, label int", rated)
    bags, labels = sample_labelled_docs(
        labelled_df, labelled_df, style_terms, max_examples=25
    )
    assert bags.size == len(labels) == 25
    monkeypatch.setattr(fitting, "MAX_SAMPLE_TERMS", 1000)
    bags, _ = sample_labelled_docs(
        labelled_df, labelled_df, style_terms, max_examples=25
    )
    assert 1000 <= len(bags.terms) < 1200


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [-2 * (1 - x) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert minimise(rosenbrock, np.array([-1.2, 1]), 1e-14) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_accuracy_on_held_out_documents(spark, tables):
    labels = queries.read_corpus_table(spark, tables, "labels")
    held_out_df = (
        queries.quality_grades(spark, tables).filter("held_out").join(labels, "doc_id")
    )
    is_correct = F.col("keep") == (F.col("quality") == 1)
    assert held_out_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.97
