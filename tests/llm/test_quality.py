"""Test text statistics against brute force, and robust estimates with injected outliers."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from ordermill.llm.robust_covariance import fit_models, squared_distance
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    split_words,
)


def _reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    categories = [unicodedata.category(char) for char in "".join(words)]
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": len(categories),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_upper_case": categories.count("Lu"),
        "n_non_letters": sum(category[0] not in "LM" for category in categories),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def _with_symbols(text):
    # Deliberately corrupted synthetic text.
    return " ".join(f"{word}###" for word in text.split(" "))


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "b\t", "a\n", "\r\n", "É|", "😀 "]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    texts += [row[1] for row in edge_case_rows()] + [
        "a " * 8,
        "a " * 9,
        "ab c " * 4 + "a bc " * 4,
    ]
    df = documents(spark, list(enumerate(texts)))
    for text, stats in df.select("text", compute_text_statistics()).collect():
        assert stats.asDict() == _reference_statistics(text)


def test_covariance_estimate_is_robust_to_clustered_outliers(spark, as_if_large):
    rng = np.random.default_rng(4)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    # The outliers are multivariate: neither coordinate is unusual on its own.
    vectors = np.vstack(
        [
            rng.multivariate_normal([5, 5], covariance, 1700),
            rng.normal([6.5, 3.5], 0.1, (300, 2)),
        ]
    )
    table = pa.table(
        {"group": [1] * 2000 + [2] * 10, "vector": [*vectors, *vectors[:10]]}
    )
    df = spark.createDataFrame(table)
    joined_df = df.join(fit_models(df, [0.001, 0.001]), "group")
    results = joined_df.select(
        "group", "centre", "vector", squared_distance(2)
    ).collect()

    assert {row.group for row in results} == {1}
    assert results[0].centre == pytest.approx([5, 5], abs=0.1)
    offsets = np.array([row.vector for row in results]) - 5
    true_distances = np.einsum(
        "ij,jk,ik->i", offsets, np.linalg.inv(covariance), offsets
    )
    estimated_distances = np.array([row[-1] for row in results])
    assert np.corrcoef(true_distances, estimated_distances)[0, 1] > 0.99
    assert 295 <= (estimated_distances > 25).sum() <= 300


def test_quality_is_evaluated_per_language_and_source(spark):
    rows = [(n, prose(n), "en", "news") for n in range(150)]
    rows += [(200 + n, _with_symbols(prose(n)), "en", None) for n in range(50)]
    cases = {
        "symbols in prose": (_with_symbols(prose(900)), "en", "news", False),
        "shouting": (prose(901).upper(), "en", "news", False),
        "prose among symbols": (prose(902), "en", None, False),
        "prose of a small source": (prose(903), "en", "blog", True),
        "shouting in a small source": (prose(904).upper(), "en", "blog", False),
        "shouting in a rare language": (prose(905).upper(), None, "news", False),
        "symbols in a rare language": (
            _with_symbols(prose(909)).upper(),
            "fr",
            "news",
            False,
        ),
        "prose in a rare language": (prose(910), "fr", "news", True),
        "nineteen words": (prose(906, 19), None, "news", False),
        "twenty words": (prose(907, 20), None, "news", True),
        "30% repeats": (
            f"{prose(1, 15)} {prose(908, 70)} {prose(1, 15)}",
            None,
            "a",
            True,
        ),
        "over 30% repeats": (
            f"{prose(1, 15)} {prose(908, 69)} {prose(1, 15)}",
            None,
            "a",
            False,
        ),
    }
    rows += [(1000 + n, *case[:3]) for n, case in enumerate(cases.values())]
    rows += [(1001, *cases["shouting"][:3])] * 100
    passed_by_id = dict(
        evaluate_quality(documents(spark, rows)).select("doc_id", "kept").collect()
    )

    actual = {name: passed_by_id.pop(1000 + n) for n, name in enumerate(cases)}
    assert actual == {name: case[3] for name, case in cases.items()}
    assert len(passed_by_id) == 200 and all(passed_by_id.values())


def test_rejects_mostly_duplicate_lines_but_accepts_one_third(spark):
    def with_duplicates(seed, n_distinct, n_duplicates):
        # Deliberately repetitive synthetic text.
        words = prose(seed, 1000).split()
        lines = [" ".join(chunk) for chunk in np.array_split(words, n_distinct - 1)]
        return "\n".join([*lines, *["kalo"] * (n_duplicates + 1)])

    rows = [(n, prose(n)) for n in range(100)]
    rows += [(100, with_duplicates(100, 2, 18)), (101, with_duplicates(101, 12, 6))]
    results = evaluate_quality(documents(spark, rows)).collect()
    assert not any(row.base_failed for row in results)
    assert [row.doc_id for row in results if not row.kept] == [100]


def test_edge_cases_and_duplicate_texts_are_filtered_per_row(spark):
    duplicates = [(50, prose(50), "es", "copies")] * 60
    df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), *duplicates, (50, "short", "es", "x")])
    )
    expected = {
        row: n for row, n in row_multiset(df).items() if len(split_words(row[1])) >= 20
    }
    assert row_multiset(drop_low_quality(df)) == expected


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
