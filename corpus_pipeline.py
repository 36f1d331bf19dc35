"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last stage preserve the input schema. See each operator's module for how it handles
edge cases. Null and empty texts are treated as duplicates of one another, and mixing excludes any
source that contains only such texts; no stage drops them otherwise.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from deskferry.llm.jobs import read_table, plan_standard_mixture, build_token_pieces
from deskferry.llm.packing import pack_pieces
from deskferry.llm.secret_examples import generate_synthetic_findings
from deskferry.llm.secret_scan import redact_secrets, train_secret_filter
from deskferry.llm.simhash import drop_near_duplicates
from deskferry.llm.toxicity import drop_toxic, train_toxicity_model
from deskferry.operators.joins import repartition_if_small
from deskferry.scratch import cleanup_scratch, materialize
from deskferry.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on all labeled documents and drop the documents it scores as toxic."""
    return drop_toxic(
        repartition_if_small(docs),
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted = redact_secrets(
        docs, train_secret_filter(generate_synthetic_findings(spark))
    )
    return (
        redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Upsampled documents appear as duplicate rows."""
    return plan_standard_mixture(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the pieces with their ids, positions and ``copy``."""
    return pack_pieces(build_token_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the packed pieces")
    args, spark = parser.parse_args(), get_session()
    try:
        run(spark, args.source).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
