"""Jobs that run the corpus operators on full tables with production parameters.

The input directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id, embedding).
"""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, size

from ordermill.llm import token_store
from ordermill.llm.cross_entropy import score_documents, train_models
from ordermill.llm.mixing import MixPlan, mix_sources, round_robin_weights
from ordermill.llm.packing import pack_pieces
from ordermill.llm.pseudonyms import pseudonymize
from ordermill.llm.quality import evaluate_quality
from ordermill.llm.search import quantize, top_k_search
from ordermill.llm.sharding import assign_shards, write_shards
from ordermill.llm.simhash import find_near_duplicate_groups
from ordermill.llm.toxicity import score_toxicity, train_toxicity
from ordermill.operators.joins import as_lookup
from ordermill.sources.scratch import materialize, scratch_folder

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.ordermill.surrogates.secret"
TOXICITY_THRESHOLD = 0.7


def grammar_token_store(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents to a compressed token store, read them back and checksum each one."""
    path = scratch_folder(spark, "tokens")
    token_store.write_token_store(
        read_documents(spark, location), path, get_tokenizer_path(), end_id=0
    )
    stored = token_store.read_documents(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, location), shingle_words=3, max_distance=3
    )
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    placements = build_training_mix(read_documents(spark, location)).placements
    return placements.select(
        "document.doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position and checksum.

    A large group of duplicates skews the length distribution, so pieces are split to fill the
    resulting gaps.
    """
    return build_training_pieces(read_documents(spark, location), max_gap=32).drop(
        "ids"
    )


def cross_entropy_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score similarity to documents labelled high quality, using the full corpus as background."""
    documents = read_documents(spark, location).select("doc_id", "text")
    high_quality_ids = (
        _read_table(spark, location, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    target_df = documents.join(
        as_lookup(materialize(high_quality_ids)), "doc_id", "left_semi"
    )
    return score_documents(documents, train_models(target_df, documents))


def pseudonymized_documents(spark: SparkSession, location: str) -> DataFrame:
    """Replace PII with surrogates and return each document's text and replacement spans."""
    pseudonymized = pseudonymize(read_documents(spark, location), surrogate_key(spark))
    return pseudonymized.select(
        "document.doc_id", "document.text", size("spans").alias("n_replaced"), "spans"
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score all documents for toxicity, holding out a third of the labels to test the model."""
    documents = read_documents(spark, location)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_toxicity(
        documents, _read_table(spark, location, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "log_ratio",
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents to 64 shards, then read back each one's shard, slot and text checksum."""
    path = scratch_folder(spark, "shards")
    sharded = assign_shards(
        _read_table(spark, location, "documents"), ["doc_id", "text"], range(64)
    )
    write_shards(sharded, path)
    stored = spark.read.schema(sharded.schema).parquet(path)
    return stored.select("doc_id", "shard", "slot", crc32("text").alias("text_crc32"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes for its language and source."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    quality_df = evaluate_quality(read_documents(spark, location))
    return quality_df.select("doc_id", *base_columns, "kept", "distance")


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each ``vec_id`` divisible by 100."""
    vector = quantize(col("embedding"), scale=1024).alias("vector")
    vectors = _read_table(spark, location, "embeddings").select("vec_id", vector)
    return top_k_search(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def build_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, capped at two epochs, with round-robin weights 3, 1, 2."""
    return mix_sources(
        documents, round_robin_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )


def build_training_pieces(
    documents: DataFrame, max_gap: int | None = None
) -> DataFrame:
    """Pack 2048-token sequences and return the pieces with ``ids`` and checksum ``ids_crc32``."""
    pieces = pack_pieces(
        documents, get_tokenizer_path(), end_id=1, window=2048, max_gap=max_gap
    )
    piece_columns = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(*piece_columns, "sequence_id", "offset", "ids")


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents, repartitioning single-file input since it may have only one row group."""
    documents = _read_table(spark, location, "documents")
    if len(documents.inputFiles()) > 1:
        return documents
    return documents.repartition(spark.sparkContext.defaultParallelism)


def get_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and use a public key for testing only."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key.encode()
    message = f"{SURROGATE_KEY_SETTING} is not set, so anyone can test guesses against surrogates"
    warnings.warn(message, stacklevel=2)
    return b"public trial key"


def _read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")
