"""End-to-end tests for the corpus pipeline. Email addresses and corrupted texts are synthetic."""

import zlib
from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from ordermill.llm import jobs
from ordermill.llm.token_store import read_documents, write_token_store
from tests.llm.support import (
    documents,
    decode_token_ids,
    edge_case_rows,
    prose,
    with_clashing_columns,
    split_words,
)


@pytest.fixture(autouse=True)
def surrogate_key(configure):
    configure({jobs.SURROGATE_KEY_SETTING: "made-up key"})


def test_each_stage_processes_the_previous_stage_output(spark, tmp_path, encode):
    clean_rows = [(100 + n, prose(100 + n), "en", "abc"[n % 3]) for n in range(180)]
    dirty_rows = [
        (300, prose(300).upper(), "en", "a"),
        (301, clean_rows[0][1], "en", "b"),
        (302, clean_rows[1][1].replace(" ", "  ", 3), "en", "c"),
        (303, f"{prose(303)} jo.doe@example.org", "en", "a"),
    ]
    edge_rows = [row for row in edge_case_rows() if row[0] != 7]
    df = with_clashing_columns(documents(spark, [*clean_rows, *dirty_rows, *edge_rows]))
    results = []
    input_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        stage(spark, df, "unused").write.parquet(f"{tmp_path}/{name}")
        df = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(df.collect())
    filtered, deduplicated, pseudonymized, mixed, pieces = results

    def count_ids(rows):
        return Counter(row.doc_id for row in rows if 100 <= (row.doc_id or 0) < 400)

    assert count_ids(filtered) == Counter([*range(100, 280), 301, 302, 303])
    assert (
        count_ids(deduplicated)
        == count_ids(pseudonymized)
        == Counter([*range(100, 280), 303])
    )
    assert [row.doc_id for row in pseudonymized if row not in deduplicated] == [303]
    assert all(
        "jo.doe" not in row.text and row.n_chars == len(row.text)
        for row in pseudonymized
    )

    def count_words(rows, source):
        return sum(len(split_words(row.text)) for row in rows if row.source == source)

    assert set(mixed) <= set(pseudonymized) and max(Counter(mixed).values()) == 2
    assert count_words(mixed, "a") == 2 * count_words(pseudonymized, "a")
    assert count_words(mixed, "c") == pytest.approx(
        2 * count_words(mixed, "b"), rel=0.05
    )
    expected = Counter((row.doc_id, *encode(row.text), 1) for row in mixed)
    assert (
        Counter((piece.doc_id, *decode_token_ids(piece.ids)) for piece in pieces)
        == expected
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_task_retries_do_not_drop_or_duplicate_tokens(
    spark, tmp_path, tokenizer_file, encode, as_if_large
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor went away")

    df = documents(spark, [(n, prose(n, 20)) for n in range(300)]).coalesce(2)
    flaky_df = df.mapInArrow(fail_once, df.schema)
    write_token_store(flaky_df, str(tmp_path), tokenizer_file, end_id=1)

    expected = [(n, [*encode(prose(n, 20)), 1]) for n in range(300)]
    for result_df in (
        read_documents(spark, str(tmp_path)),
        jobs.build_training_pieces(flaky_df),
    ):
        assert (
            sorted(
                (row.doc_id, decode_token_ids(row.ids)) for row in result_df.collect()
            )
            == expected
        )


def test_warns_when_surrogate_key_is_missing(spark, configure):
    configure({jobs.SURROGATE_KEY_SETTING: ""})
    with pytest.warns(UserWarning, match=jobs.SURROGATE_KEY_SETTING):
        assert jobs.surrogate_key(spark)
