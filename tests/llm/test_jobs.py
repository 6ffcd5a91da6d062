"""Test the output schemas and completeness of the corpus jobs on sample data."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermill.llm import jobs
from ordermill.plain_sql import load_sql
from tests.llm.support import split_words
from tests.support import assert_same_rows, collect_sorted_rows

# Expected leading columns, after doc_id, for each job that returns one row per document.
_PER_DOCUMENT_SCHEMAS = {
    jobs.grammar_token_store: "start:int64 n_tokens:int64 ids_crc32:int64",
    jobs.simhash_groups: "fingerprint:string component_id:int64",
    jobs.source_mix: "size:int64 source_size:int64 target:double taken:int64",
    jobs.cross_entropy_scores: "n_tokens:int64 target_loss:double background_loss:double",
    jobs.pseudonymized_documents: "text:string n_replaced:int32",
    jobs.toxicity_scores: "held_out:bool score:double predicted:int32",
    jobs.document_shards: "shard:int32 slot:int32 text_crc32:int64",
    jobs.quality_verdicts: "n_words:int64 word_chars:int64 n_symbols:int64 n_dup_lines:int64 "
    "n_repeat_words:int64 base_failed:bool kept:bool",
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        collect_sorted_rows(
            pq.read_table(folder / "documents.parquet"), "doc_id", "text"
        )
    )


@pytest.fixture(scope="module")
def results(spark, folder, tokenizer_file):
    """Run all jobs in a thread pool and return their results, keyed by job."""

    def run_job(job):
        session = spark.newSession()
        session.conf.set(jobs.SURROGATE_KEY_SETTING, "made-up key")
        return job(session, str(folder)).toArrow()

    all_jobs = [*_PER_DOCUMENT_SCHEMAS, jobs.packed_pieces, jobs.nearest_embeddings]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(all_jobs, pool.map(run_job, all_jobs), strict=True))


@pytest.mark.parametrize("job", _PER_DOCUMENT_SCHEMAS, ids=lambda job: job.__name__)
def test_job_returns_one_row_per_document(results, texts, job):
    expected = ["doc_id:int64", *_PER_DOCUMENT_SCHEMAS[job].split()]
    columns = [f"{field.name}:{field.type}" for field in results[job].schema]
    assert columns[: len(expected)] == expected
    assert collect_sorted_rows(results[job], "doc_id") == [
        (doc_id,) for doc_id in texts
    ]


def test_checksums_match_tokenizer_output(results, texts, encode):
    def checksum(token_ids):
        return zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )

    encoded_docs = [[*encode(text), 0] for text in texts.values()]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = zip(
        texts, starts, map(len, encoded_docs), map(checksum, encoded_docs), strict=False
    )
    assert collect_sorted_rows(results[jobs.grammar_token_store]) == list(expected)

    chunks = collect_sorted_rows(results[jobs.packed_pieces])
    for doc_id, start, length, crc, doc_tokens, _, offset in chunks:
        token_ids = [*encode(texts[doc_id]), 1]
        assert (crc, doc_tokens) == (
            checksum(token_ids[start : start + length]),
            len(token_ids),
        )
        assert offset + length <= 2048
    assert sum(chunk[2] for chunk in chunks) == sum(map(len, encoded_docs))


def test_source_mix_meets_targets(results, texts):
    sampled_words, targets = Counter(), {}
    for row in results[jobs.source_mix].to_pylist():
        assert (
            row["taken"]
            <= 2 * row["size"]
            == 2 * len(split_words(texts[row["doc_id"]]))
        )
        sampled_words[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert sampled_words == pytest.approx(targets, abs=64)
    assert sum(targets.values()) == pytest.approx(
        1.5 * len(split_words(" ".join(texts.values())))
    )


def test_nearest_embeddings_match_reference_sql(results, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(load_sql("nearest_embeddings")))
    assert results[jobs.nearest_embeddings].schema.types == expected.schema.types
    assert_same_rows(results[jobs.nearest_embeddings], expected)
