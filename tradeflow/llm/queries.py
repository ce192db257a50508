"""Queries that run each operator on its full input table with production settings.

The table directory contains ``documents.parquet``, ``labels.parquet``, ``pages.parquet`` and
``embeddings.parquet``. Held-out documents are excluded from training, so result rows flagged
``held_out`` can be used to evaluate the models.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.extraction import extract_main_text
from tradeflow.llm.fitting import is_held_out
from tradeflow.llm.language import fit_language_model, identify_languages
from tradeflow.llm.mixing import mix_sources, compute_sampling_rates
from tradeflow.llm.neighbours import find_nearest_neighbours, plan_search
from tradeflow.llm.packing import split_into_pieces, pack_pieces
from tradeflow.llm.quality import fit_quality_model, grade_documents
from tradeflow.llm.range_join import group_similar_embeddings
from tradeflow.llm.simhash import group_by_simhash
from tradeflow.llm.toxicity import fit_toxicity_model, score_toxicity
from tradeflow.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_ID_STEP = 100


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "labels").filter(~is_held_out())


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece of ``docs`` a position. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = split_into_pieces(
        docs,
        tokenizer_path,
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT,
        with_ids=False,
    )
    return pack_pieces(pieces, capacity=SEQUENCE_TOKENS)


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's expected quality grade and whether it is likely to be at least 1."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    ratings = read_training_labels(spark, tables_dir).select(
        "doc_id", F.col("quality").alias("grade")
    )
    graded = grade_documents(docs, fit_quality_model(docs, ratings), min_grade=1)
    return _with_held_out_flag(graded)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return _with_held_out_flag(
        identify_languages(docs, fit_language_model(docs.filter(~is_held_out())))
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return _with_held_out_flag(
        score_toxicity(
            docs, fit_toxicity_model(docs, read_training_labels(spark, tables_dir))
        )
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents by the SimHash of their 4-word shingles, linking at Hamming distance <= 4."""
    return group_by_simhash(read_corpus_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-token sequences."""
    return build_packing_plan(read_corpus_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's match count and group within its label, at cosine similarity >= 0.93."""
    return group_similar_embeddings(read_corpus_table(spark, tables_dir, "embeddings"))


NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reachable r GROUP BY vec_id
"""


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector, reporting recall against brute force."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    plan = plan_search(embeddings, queries)
    neighbours = find_nearest_neighbours(embeddings, queries, plan)
    return neighbours.withColumn("measured_recall", F.lit(plan.recall))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def _with_held_out_flag(results: DataFrame) -> DataFrame:
    return results.select(
        "doc_id", is_held_out().alias("held_out"), *results.columns[1:]
    )
