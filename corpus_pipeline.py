"""From raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Its result is written as Parquet to the shared scratch directory, where the next stage reads it.

Every stage processes full texts of any length and returns empty output for empty input. IDs may be
null or duplicated. All stages except the last preserve extra columns, regardless of their names.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ordermill.llm import jobs
from ordermill.llm.pseudonyms import pseudonymize
from ordermill.llm.quality import drop_low_quality
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.session import build_session
from ordermill.sources.scratch import (
    IterationCheckpointer,
    scratch_folder,
    scratch_scope,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of near duplicates.

    Exact duplicates are reduced to one row. All null and blank texts count as a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the affected documents.

    No rows are dropped. Null and blank texts are unchanged, and duplicate rows remain identical.
    """
    pseudonymized = pseudonymize(docs, jobs.surrogate_key(spark))
    n_chars = expr("if(size(spans) > 0, length(document.text), document.n_chars)")
    document = col("document").withField("n_chars", n_chars)
    return pseudonymized.select(document.alias("document")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target weight.

    Upsampled copies keep their ID. Null and blank texts are dropped, a null source is treated as a
    separate source, and duplicate input rows each count as a document.
    """
    return jobs.build_training_mix(docs).documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of all packed pieces in sequence order.

    Each copy of a document is packed separately. A null or empty text yields only the end token.
    """
    return jobs.build_training_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, keeping only the final result."""
    docs = jobs.read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer(scratch_folder(spark, "stages"))
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpointer.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
