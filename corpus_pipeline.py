"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table
directory. Every stage except the last preserves its input columns.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tradeflow.llm.fitting import is_held_out
from tradeflow.llm.language import fit_language_model, predict_language
from tradeflow.llm.mixing import mix_sources, compute_sampling_rates
from tradeflow.llm.queries import (
    build_packing_plan,
    read_corpus_table,
    read_training_labels,
)
from tradeflow.llm.simhash import drop_near_duplicates
from tradeflow.llm.toxicity import fit_toxicity_model, predict_toxicity
from tradeflow.session import build_session, create_scratch_folder, scratch_scope
from tradeflow.sources.folder import Folder

TOXICITY_THRESHOLD = 0.3
MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on ``labels``. Keep all if there are no labels."""
    model = fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    return docs.filter(predict_toxicity(model) < TOXICITY_THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language is at least as likely as all others combined.

    Drops out-of-distribution text (e.g. an unseen language or random letters), null text and text
    with no letters. If no document has a ``lang`` label to train on, all documents are dropped.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    prediction = predict_language(model)
    return docs.filter(
        (prediction["score"] >= MIN_LANGUAGE_SCORE) & prediction["is_familiar"]
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    A document that is sampled more than once has the same id in every copy.
    """
    return mix_sources(
        docs, compute_sampling_rates(docs, smoothing=0.5), with_places=False
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including copies, a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in the shared folder and read back. Once it is written,
    the stage's scratch tables and the previous stage's output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = Folder(spark, create_scratch_folder(spark, name))
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/rows")
        if previous_folder is not None:
            previous_folder.remove()
        docs = spark.read.parquet(f"{folder.path}/rows")
        previous_folder = folder
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packing plan")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
