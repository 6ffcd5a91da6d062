"""Test cross-entropy scores against a reference implementation, and toxicity on held-out texts."""

import random
from collections import Counter
from itertools import pairwise
from math import log2

import numpy as np
import pyarrow as pa
import pytest
import regex

from ordermill.llm.cross_entropy import score_documents, train_models
from ordermill.llm.toxicity import KneserNeyPair, score_toxicity, train_toxicity
from ordermill.llm.words import TokenizedTexts
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support import traffic_of

# Synthetic placeholders for toxic words.
_TOXIC_WORDS = ["grox", "blarg", "Snerf!", "vexx,"]


def _tokenize(text):
    chunks = (text or "").split()
    return [
        token
        for chunk in chunks
        for token in regex.findall(r"[\pL\pM\pN]+|[^\pL\pM\pN]+", chunk)
    ]


def _repeated_tokens(texts):
    counts = Counter(token for text in texts for token in _tokenize(text))
    return {token for token, count in counts.items() if count > 1}


def _reference_model(texts, vocabulary):
    """Fit a bigram model and return a function that computes a text's loss in bits per token."""

    def get_bigrams(text):
        tokens = [token if token in vocabulary else 0 for token in _tokenize(text)]
        return list(pairwise([1, *tokens, 1]))

    bigram_counts = Counter(bigram for text in texts for bigram in get_bigrams(text))
    context_counts = Counter()
    word_counts = Counter()
    discounted = Counter()
    for (context, word), count in bigram_counts.items():
        context_counts[context] += count
        word_counts[word] += count
        discounted[context] += count - 0.7 if count > 1 else 0
    total = word_counts.total() + len(vocabulary) + 2

    def probability(context, word):
        adjusted = (
            bigram_counts[context, word] - 0.7
            if bigram_counts[context, word] > 1
            else 0
        )
        denom = context_counts[context] or 1
        return (
            adjusted / denom
            + (1 - discounted[context] / denom) * (word_counts[word] + 1) / total
        )

    assert sum(probability(1, word) for word in [0, 1, *vocabulary]) == pytest.approx(1)
    return lambda text: np.mean(
        [-log2(probability(*bigram)) for bigram in get_bigrams(text)]
    )


def _make_labelled_texts(doc_ids, toxic_words=_TOXIC_WORDS):
    """Yield labelled texts of varying length. Every fifth has about one toxic word in thirty."""
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        words = prose(doc_id, rng.choice([30, 90, 600])).split(" ")
        is_toxic = doc_id % 5 == 0
        for _ in range(is_toxic * (1 + len(words) // 30)):
            words.insert(rng.randrange(len(words)), rng.choice(toxic_words))
        yield doc_id, " ".join(words), int(is_toxic)


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_tokenization_preserves_case_and_punctuation_only_when_verbatim():
    texts = pa.array(["skipped", " Él, dijo:\t¡NO!2x ", "", "..."])[1:]
    for verbatim, expected in [
        (True, [["Él", ",", "dijo", ":", "¡", "NO", "!", "2x"], [], ["..."]]),
        (False, [["él", "dijo", "no", "2x"], [], []]),
    ]:
        tokenized = TokenizedTexts.of(texts, verbatim)
        tokens = tokenized.distinct.take(tokenized.codes).to_pylist()
        assert [
            tokens[start:end] for start, end in pairwise(tokenized.offsets)
        ] == expected


@pytest.mark.parametrize("head", [0, 150, 10**6])
def test_edge_case_losses_are_independent_of_broadcast_limits(spark, as_if_large, head):
    target = [(n, prose(n)) for n in range(20)] + [(None, None)]
    rows = [*edge_case_rows(), *[(100 + n, prose(n).upper()) for n in range(10)]]
    corpus_df = with_clashing_columns(documents(spark, rows))
    models = train_models(documents(spark, target), corpus_df, broadcast_words=head)
    assert len(models.head) <= head

    vocabulary = _repeated_tokens(row[1] for row in target) | _repeated_tokens(
        row[1] for row in rows
    )
    loss_fns = [
        _reference_model([row[1] for row in dataset], vocabulary)
        for dataset in (target, rows)
    ]
    expected = sorted(
        (
            str(doc_id),
            len(_tokenize(text)) + 1,
            *[loss_fn(text) for loss_fn in loss_fns],
        )
        for doc_id, text, *_ in rows
    )
    for broadcast_pairs in (0, 300, 10**6):
        scores = score_documents(corpus_df, models, broadcast_pairs).collect()
        actual = sorted((str(row.doc_id), *row[1:4]) for row in scores)
        assert actual == [pytest.approx(row) for row in expected]
    score_by_id = {row.doc_id: row.score for row in scores}
    assert score_by_id[7] == pytest.approx(
        loss_fns[0](rows[8][1]) - loss_fns[1](rows[8][1])
    )


def test_large_vocabulary_counts_each_repeated_word_separately(spark):
    target = [" ".join(f"w{n}" for n in range(70_000))] * 2
    background = ["only here only here once", "w9998 w9999"]
    texts = [*background, "never seen w9999 here"]
    dfs = [
        documents(spark, list(enumerate(dataset)))
        for dataset in (target, background, texts)
    ]
    scores = score_documents(dfs[2], train_models(*dfs[:2])).collect()

    vocabulary = _repeated_tokens(target) | _repeated_tokens(background)
    loss_fns = [
        _reference_model(dataset, vocabulary) for dataset in (target, background)
    ]
    expected = [
        pytest.approx(tuple(loss_fn(text) for loss_fn in loss_fns)) for text in texts
    ]
    assert [row[2:4] for row in sorted(scores)] == expected


def test_bigrams_of_frequent_words_are_not_shuffled_individually(spark):
    rng = random.Random(3)
    texts = [
        " ".join(f"w{rng.randrange(300)}" for _ in range(5_000)) for _ in range(20)
    ]
    target_df, corpus_df = (
        documents(spark, list(enumerate(dataset))) for dataset in (texts[:8], texts)
    )
    with traffic_of(spark) as metrics:
        scores = score_documents(
            corpus_df, train_models(target_df, corpus_df), broadcast_pairs=0
        ).collect()

    loss_fns = [
        _reference_model(dataset, _repeated_tokens(texts))
        for dataset in (texts[:8], texts)
    ]
    expected = [
        pytest.approx(tuple(loss_fn(text) for loss_fn in loss_fns)) for text in texts
    ]
    assert [row[2:4] for row in sorted(scores)] == expected
    assert 0 < metrics["shuffled_rows"] < 20_000


@pytest.mark.parametrize("head", [0, 100])
def test_short_texts_shuffle_fewer_rows_than_documents(spark, as_if_large, head):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(20)) for _ in range(5_000)]
    target_df, corpus_df = (
        documents(spark, list(enumerate(dataset))) for dataset in (texts[:900], texts)
    )
    with traffic_of(spark) as metrics:
        models = train_models(target_df, corpus_df, broadcast_words=head)
        scores = score_documents(corpus_df, models, broadcast_pairs=0).collect()

    loss_fns = [
        _reference_model(dataset, _repeated_tokens(texts))
        for dataset in (texts[:900], texts)
    ]
    expected = [
        pytest.approx(tuple(loss_fn(text) for loss_fn in loss_fns)) for text in texts
    ]
    assert [row[2:4] for row in sorted(scores)] == expected
    assert 0 < metrics["shuffled_rows"] < len(texts)


def test_blank_documents_are_scored_on_the_end_token(spark):
    texts = [None, "", " \n"]
    corpus_df = documents(spark, list(enumerate(texts)))
    scores = score_documents(corpus_df, train_models(corpus_df, corpus_df)).collect()

    loss = _reference_model(texts, set())("")
    assert sorted(scores) == [pytest.approx((n, 1, loss, loss, 0)) for n in range(3)]


def test_in_domain_text_scores_lowest(spark):
    def reversed_prose(seed):
        return prose(seed)[::-1]

    target_df = documents(spark, [(n, prose(n)) for n in range(60)])
    corpus_df = documents(
        spark, [(n, (reversed_prose, prose)[n < 110](n)) for n in range(100, 160)]
    )
    ranked = (
        score_documents(corpus_df, train_models(target_df, corpus_df))
        .orderBy("score")
        .collect()
    )
    assert {row.doc_id for row in ranked[:10]} == set(range(100, 110))


def test_models_trained_on_empty_input_are_uniform(spark):
    empty_df = documents(spark, [])
    models = train_models(empty_df, empty_df)
    assert score_documents(empty_df, models).collect() == []
    assert score_documents(documents(spark, [(1, "a b")]), models).collect() == [
        (1, 3, 1, 1, 0)
    ]


def test_both_classes_back_off_to_shared_continuation_counts():
    # With token ids 0 to 2, the bigrams are 0 0, 0 2, 1 0 and 2 0. Only toxic text has token 2.
    counts = np.array([[4, 3], [0, 1], [1, 1], [0, 1]])
    models = KneserNeyPair.estimate(
        pa.array(["grox"]), np.array([0, 2, 3, 6]), counts, 0.5
    )
    probs = models.probabilities(np.arange(9)).reshape(3, 3, 2)

    assert models.shared == pytest.approx([4 / 7, 1 / 7, 2 / 7])
    assert probs.sum(axis=1) == pytest.approx(np.ones((3, 2)))
    assert probs[0, 2] == pytest.approx([0.5 / 4 * 2 / 7, (0.5 + 2 * 0.5 * 2 / 7) / 4])
    assert probs[2, :, 0] == pytest.approx(models.shared)


def test_toxicity_model_classifies_held_out_and_edge_case_texts(spark, as_if_large):
    train_rows, test_rows = list(_make_labelled_texts(range(1000))), list(
        _make_labelled_texts(range(1000, 1400))
    )
    # A large cluster of near-duplicates must not make its benign words look toxic.
    train_rows += [(5000 + n, f"{train_rows[0][1]}\nCopy {n}.", 1) for n in range(100)]
    labels = [(doc_id, toxic) for doc_id, _, toxic in train_rows] + [
        (None, 1),
        (3, None),
        (0, 0),
    ]
    corpus_df = with_clashing_columns(documents(spark, [row[:2] for row in train_rows]))
    model = train_toxicity(corpus_df, _make_labels_df(spark, labels), max_per_class=500)

    scores = score_toxicity(
        documents(spark, [row[:2] for row in test_rows]), model
    ).collect()
    confusion = Counter((row.doc_id % 5 == 0, row.score >= 0.7) for row in scores)
    assert confusion[True, True] >= 0.95 * 80 and confusion[False, True] <= 0.01 * 320

    edge_scores = score_toxicity(
        with_clashing_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert Counter(row.doc_id for row in edge_scores) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert all(0 <= row.score < 0.7 for row in edge_scores)
    assert {row.log_ratio for row in edge_scores if row.doc_id in (2, 3, 4)} == {0}


def test_unseen_toxic_word_forms_are_detected_by_stem(spark):
    train_rows = list(
        _make_labelled_texts(range(600), [f"grôxel{suffix}" for suffix in range(500)])
    )
    test_rows = _make_labelled_texts(range(1000, 1200), ["Grôxelig", "grôxelheads"])
    labels_df = _make_labels_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in train_rows]
    )
    model = train_toxicity(documents(spark, [row[:2] for row in train_rows]), labels_df)

    scores = score_toxicity(
        documents(spark, [row[:2] for row in test_rows]), model
    ).collect()
    confusion = Counter((row.doc_id % 5 == 0, row.score >= 0.7) for row in scores)
    assert confusion[True, True] >= 0.95 * 40 and confusion[False, True] <= 0.01 * 160


def test_vocabulary_excludes_topic_words_from_a_single_long_toxic_text(spark):
    train_rows = list(_make_labelled_texts(range(400)))
    for i, topic in enumerate(["garden", "harbour", "pottery", "chess"]):
        lines = [
            f"{topic} {prose(1000 * i + line_index, 5)}" for line_index in range(100)
        ]
        train_rows.append((5000 + i, "\n".join([*lines, *_TOXIC_WORDS]), 1))
    labels_df = _make_labels_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in train_rows]
    )
    model = train_toxicity(documents(spark, [row[:2] for row in train_rows]), labels_df)

    vocabulary = set(model.language_models.vocabulary.to_pylist())
    assert "grox" in vocabulary and vocabulary.isdisjoint(
        ["garden", "harbour", "pottery", "chess"]
    )


def test_toxicity_model_is_robust_to_label_noise(spark):
    train_rows = list(_make_labelled_texts(range(1500)))
    labels_df = _make_labels_df(
        spark, [(doc_id, toxic ^ (doc_id % 53 == 0)) for doc_id, _, toxic in train_rows]
    )
    model = train_toxicity(documents(spark, [row[:2] for row in train_rows]), labels_df)

    test_df = documents(
        spark, [row[:2] for row in _make_labelled_texts(range(2000, 2400))]
    )
    scores = score_toxicity(test_df, model).collect()
    confusion = Counter((row.doc_id % 5 == 0, row.score >= 0.7) for row in scores)
    assert confusion[True, True] >= 0.95 * 80 and confusion[False, True] <= 0.01 * 320


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    df = documents(spark, [(1, prose(1)), (2, None), (3, "grox")])
    model = train_toxicity(df, _make_labels_df(spark, labels))
    scores = [row.score for row in score_toxicity(df, model).collect()]
    assert scores == pytest.approx([score] * 3)
    assert score_toxicity(documents(spark, []), model).collect() == []
