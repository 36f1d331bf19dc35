"""Jobs that run the corpus operators with standard settings on the Parquet tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr

from deskferry.llm.chat import format_conversations, digest_formatted_conversations
from deskferry.llm.clustering import cluster_vectors
from deskferry.llm.fingerprints import fingerprint_documents
from deskferry.llm.language import identify_languages, train_language_model
from deskferry.llm.mixing import Mixture, cyclic_weights, plan_mixture
from deskferry.llm.packing import chunk_documents, pack_pieces
from deskferry.llm.search import nearest_neighbours, quantize
from deskferry.llm.secret_examples import generate_synthetic_findings
from deskferry.llm.secret_scan import scan_secrets, train_secret_filter
from deskferry.llm.simhash import near_duplicate_groups
from deskferry.llm.substrings import remove_repeated_strings
from deskferry.llm.token_counts import (
    TokenizerFile,
    count_tokens,
    build_frequent_token_cache,
)
from deskferry.llm.tokens import Vocabulary
from deskferry.llm.toxicity import score_toxicity, train_toxicity_model
from deskferry.llm.trie import PrefixTrie, build_trie, number_turns
from deskferry.operators.joins import repartition_if_small

END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold_index(num_folds: int) -> Column:
    """Assign each document to a fold for holdout splits, using CRC32 so that other tools can reproduce it."""
    return crc32(col("doc_id").cast("string")) % num_folds


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a bottom-k sketch of each document for similarity comparisons."""
    return fingerprint_documents(
        repartition_if_small(read_table(spark, folder, "documents"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, training on the labels of 80% of them."""
    documents = read_table(spark, folder, "documents")
    held_out = _fold_index(5) == 0
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").where(~held_out)
    )
    return score_toxicity(repartition_if_small(documents), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "margin",
        "n_words",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each candidate credential with its position and score, replacing its value with a SHA-256 digest."""
    findings = scan_secrets(
        read_table(spark, folder, "documents"),
        train_secret_filter(generate_synthetic_findings(spark)),
    )
    return findings.selectExpr(
        "doc_id",
        "start",
        "bigint(length(value)) AS length",
        "sha2(value, 256) AS value_sha256",
        "score",
        "is_secret",
    )


def build_token_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces, each with a checksum of its token ids."""
    pieces = chunk_documents(
        repartition_if_small(documents), Vocabulary.load(), END_OF_DOCUMENT
    )
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the sequence and offset of each piece."""
    return pack_pieces(
        build_token_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def closest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by inner product, using fixed-point arithmetic."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("embedding")
    )
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as a single training text with a loss mask."""
    return format_conversations(read_table(spark, folder, "conversations"))


def conversation_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation and hash the content parsed back from it, for a round-trip check against the source."""
    return digest_formatted_conversations(formatted_conversations(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        repartition_if_small(read_table(spark, folder, "documents"))
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, training on two thirds of them."""
    documents = read_table(spark, folder, "documents")
    held_out = _fold_index(3) == 1
    predictions = identify_languages(
        repartition_if_small(documents),
        train_language_model(documents.where(~held_out)),
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 50-byte substrings, keeping the first occurrence, and report how much is removed per document."""
    return remove_repeated_strings(
        read_table(spark, folder, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def plan_standard_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture the same size as the corpus, with at most three epochs per source."""
    return plan_mixture(
        documents, cyclic_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def mixture_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the standard mixture."""
    return plan_standard_mixture(read_table(spark, folder, "documents")).shares()


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document and flag documents with more than 4,096."""
    documents = read_table(spark, folder, "documents")
    return count_tokens(
        repartition_if_small(documents),
        build_frequent_token_cache(documents, TokenizerFile.load()),
        limit=4096,
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the 64-dimensional embeddings into 16 clusters using three iterations of fixed-point k-means."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    clustering = cluster_vectors(vectors, k=16, dimensions=64, rounds=3)
    digest_sql = (
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
    )
    clusters = clustering.clusters().selectExpr(
        "cluster", "cluster_inertia", "inertia", digest_sql
    )
    # Safe to broadcast: there is only one row per centroid.
    enriched = clustering.members.join(broadcast(clusters), "cluster")
    return enriched.select(*clustering.members.columns, *clusters.columns[1:])


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the conversations that end at that node."""
    nodes = trie.nodes().join(trie.end_digests(), ["conv_id", "depth"], "left")
    return nodes.withColumn("ends_sha256", expr("coalesce(ends_sha256, sha2('', 256))"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct conversation prefix with its conversation count and the savings from prefix sharing."""
    return build_trie_report(
        build_trie(number_turns(read_table(spark, folder, "conversations")))
    )
