import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_edge_case_texts,
    table,
    with_conflicting_columns,
)
from tradeflow.llm import queries
from tradeflow.llm.mixing import mix_sources, poisson_table, compute_sampling_rates

SOURCE_TEXT_SCHEMA = f"{TEXT_SCHEMA}, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents from four sources of 160,000, 20,000, 10,000 and 10,000 characters."""
    doc_id = F.col("id")
    source = F.when(doc_id < 16_000, "web").when(doc_id < 17_000, "books")
    return spark.range(19_000).select(
        doc_id.alias("doc_id"),
        F.when(source == "books", "ka" * 10).otherwise("ka" * 5).alias("text"),
        source.when(doc_id < 18_000, "code").alias("source"),
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 1, 7.5, 2000])
def test_poisson_table_matches_exact_cdf(rate):
    min_count, cdf = poisson_table(rate)
    counts = range(min_count + len(cdf))
    exact_cdf = np.cumsum(
        [math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in counts]
    )
    assert cdf == pytest.approx(exact_cdf[min_count:], abs=1e-9)
    assert exact_cdf[-1] == pytest.approx(1, abs=1e-8)


def test_mix_matches_target_weights_with_poisson_counts_in_random_order(docs):
    weights = {"web": 2, "books": 1, None: 1, "absent": 5}
    mixed_pdf = mix_sources(
        docs, compute_sampling_rates(docs, weights=weights, epochs=0.8)
    ).toPandas()
    chars_by_source = (
        mixed_pdf["text"]
        .str.len()
        .groupby(mixed_pdf["source"].fillna("none"))
        .sum()
        .to_dict()
    )
    assert chars_by_source == pytest.approx(
        {"web": 80_000, "books": 40_000, "none": 40_000}, rel=0.06
    )

    counts = np.bincount(mixed_pdf["doc_id"], minlength=19_000)[:16_000]
    expected_pmf = [math.exp(-0.5) * 0.5**n / math.factorial(n) for n in range(4)]
    assert np.bincount(counts)[:4] / 16_000 == pytest.approx(expected_pmf, abs=0.012)
    copies = mixed_pdf.groupby("doc_id")["copy"]
    assert (
        (copies.max() + 1).tolist()
        == copies.nunique().tolist()
        == copies.size().tolist()
    )
    assert mixed_pdf["shuffle_key"].is_monotonic_increasing
    assert (
        abs(np.corrcoef(mixed_pdf["doc_id"][1:], mixed_pdf["doc_id"][:-1])[0, 1]) < 0.03
    )


def test_target_shares_scale_with_size_raised_to_smoothing_exponent(docs):
    rates = {
        row.source: row for row in compute_sampling_rates(docs, smoothing=0.5).collect()
    }
    assert rates["web"].target_share == pytest.approx(4 * rates["code"].target_share)
    assert sum(row.rate * row.size for row in rates.values()) == pytest.approx(200_000)


def test_mix_depends_on_seed_but_not_partitioning(docs):
    rates_df = compute_sampling_rates(docs)
    baseline = mix_sources(docs, rates_df).collect()
    assert mix_sources(docs.repartition(5), rates_df).collect() == baseline
    assert mix_sources(docs, rates_df, seed=1).collect() != baseline


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [(*row, None) for row in make_edge_case_texts()] + [(1, "", "blank")]
    edge_case_df = with_conflicting_columns(
        table(spark, SOURCE_TEXT_SCHEMA, rows)
    ).withColumn("copy", F.lit("clash"))
    mixed_df = mix_sources(
        edge_case_df, compute_sampling_rates(edge_case_df, epochs=12)
    )
    counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert mixed_df.dtypes == [
        *edge_case_df.dtypes[:-1],
        ("copy", "bigint"),
        ("shuffle_key", "bigint"),
    ]
    assert (
        counts.keys() == dict(make_edge_case_texts()).keys() and counts[9007] % 2 == 0
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, SOURCE_TEXT_SCHEMA, [])
    assert mix_sources(empty_df, compute_sampling_rates(empty_df)).isEmpty()


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, weights={"web": -1})


def test_one_epoch_of_sample_documents_approximately_preserves_row_count(spark, tables):
    input_count = queries.read_corpus_table(spark, tables, "documents").count()
    assert queries.source_mix(spark, tables).count() == pytest.approx(
        input_count, rel=0.1
    )
