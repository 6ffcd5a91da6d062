"""A toxicity classifier built from two Kneser-Ney language models, one per class.

Both are interpolated bigram models (Chen and Goodman, 1998) with a shared backoff distribution::

    P(w | h, class) = (max(count(h, w) - D, 0) + D * followers(h) * shared(w)) / count(h)

``shared(w)`` is based on the continuation count: the number of distinct words that precede w in
either class. A bigram unseen in one class therefore has a low but nonzero probability there.
Non-discriminative words share a single id. Their probabilities would cancel in the likelihood
ratio, and estimating them per class would add noise that masks the few discriminative words.

Individual inflections and compounds of an insult are too rare to learn, so each word is mapped to
its most discriminative *form*: either the word itself or a stem shared with other words.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    desc,
    exp,
    explode,
    expr,
    lit,
    pmod,
    split,
    xxhash64,
)

from ordermill.llm.batches import (
    Batches,
    find_sorted,
    map_batches,
    offsets_to_row_indices,
    split_text_batches,
)
from ordermill.llm.corpus import select_id_and_text
from ordermill.llm.words import RESERVED_IDS, TokenizedTexts
from ordermill.sources.scratch import materialized

_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
# One in N sampled texts is held out from language model training to calibrate the scores.
_CALIBRATION_MODULUS = 5
# Log odds that a label is correct, assuming 1% label noise.
_LABEL_CONFIDENCE_LOG_ODDS = np.log(99)
# Pseudocount added to each text's length, so short texts need strong evidence for an extreme score.
_PRIOR_TOKENS = 10
# Prefix lengths used for stemming. Stems end in a hyphen, so they cannot collide with words.
_STEM_LENGTHS = (4, 6)


@dataclass(frozen=True)
class KneserNeyPair:
    """Bigram models for both classes. Per-class tables have a non-toxic and a toxic column."""

    vocabulary: pa.Array
    pairs: np.ndarray
    discounted: np.ndarray
    backoff: np.ndarray
    shared: np.ndarray

    @classmethod
    def estimate(
        cls,
        vocabulary: pa.Array,
        bigrams: np.ndarray,
        counts: np.ndarray,
        discount: float,
    ) -> Self:
        """Fit both models from sorted bigram keys (see ``TokenizedTexts.bigrams``) and counts."""
        size = len(vocabulary) + RESERVED_IDS
        history, word = np.divmod(bigrams, size)
        totals, followers = np.zeros((2, size, 2))
        np.add.at(totals, history, counts)
        np.add.at(followers, history, counts > 0)
        discounted = np.maximum(counts - discount, 0) / np.maximum(totals[history], 1)
        backoff = np.where(totals > 0, discount * followers / np.maximum(totals, 1), 1)
        continuation_probs = (np.bincount(word, minlength=size) + 1) / (
            len(bigrams) + size
        )
        return cls(
            vocabulary,
            bigrams,
            np.vstack([discounted, [0, 0]]),
            backoff,
            continuation_probs,
        )

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return ``P(word | history)`` for each bigram under both classes."""
        history, word = np.divmod(bigrams, len(self.shared))
        backoff_probs = self.backoff[history] * self.shared[word, None]
        return self.discounted[find_sorted(self.pairs, bigrams)] + backoff_probs

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's length-normalized log-likelihood ratio of toxic to non-toxic."""
        bigrams, offsets = _extract_bigrams(texts, self.vocabulary)
        encoded = pa.array(bigrams).dictionary_encode()
        log_p_non_toxic, log_p_toxic = np.log(
            self.probabilities(encoded.dictionary.to_numpy())
        ).T
        ratios = (log_p_toxic - log_p_non_toxic)[encoded.indices.to_numpy()]
        # Ignore the end-of-text bigram, which carries no information about the class.
        ratios[offsets[1:] - 1] = 0
        return np.add.reduceat(ratios, offsets[:-1]) / (
            np.diff(offsets) - 1 + _PRIOR_TOKENS
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the linear calibration that maps their log ratio to log odds."""

    language_models: KneserNeyPair
    slope: float = 0.0
    intercept: float = 0.0


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 20_000,
    vocabulary_size: int = 4096,
    min_llr: float = 12.0,
    discount: float = 0.75,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_per_class`` ids per class are sampled by hash. Sentences are deduplicated within
    each class, so copies and boilerplate do not dominate. The vocabulary holds the
    ``vocabulary_size`` most discriminative forms whose log-likelihood ratio statistic (Dunning,
    1993) is at least ``min_llr``. Model size is at most quadratic in the vocabulary size.

    Null ids and null labels are ignored. An id with conflicting labels is treated as toxic. If a
    class has no examples, every text gets the same score, close to the fraction of toxic labels.
    """
    spark = documents.sparkSession
    labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(expr("max(int(toxic)) AS toxic"))
    class_sizes = dict(labels.groupBy("toxic").count().collect())
    sizes = np.array([class_sizes.get(label, 0) for label in (0, 1)])
    non_toxic, toxic = (
        _sample_class(labels, label, sizes[label], max_per_class) for label in (0, 1)
    )
    examples = select_id_and_text(documents).join(
        broadcast(non_toxic.union(toxic)), "doc_id"
    )

    with materialized(examples.select("text", "toxic").distinct()) as examples:
        is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_MODULUS)) == 0
        with materialized(
            _extract_distinct_sentences(examples.filter(~is_holdout))
        ) as sentences:
            vocabulary = _select_discriminative_words(
                sentences, vocabulary_size, min_llr
            )
            count_fn = partial(_count_bigrams, spark.sparkContext.broadcast(vocabulary))
            bigrams = _sum_class_counts(
                map_batches(sentences, count_fn, "pair long, ordinary long, toxic long")
            )
            bigrams = bigrams.toArrow().sort_by("pair")
        counts = np.column_stack(
            [bigrams["ordinary"].to_numpy(), bigrams["toxic"].to_numpy()]
        )
        model = ToxicityModel(
            KneserNeyPair.estimate(
                vocabulary, bigrams["pair"].to_numpy(), counts, discount
            )
        )
        holdout = _with_log_ratio(examples.filter(is_holdout), "toxic", model).toArrow()

    holdout = holdout.sort_by([("log_ratio", "ascending"), ("toxic", "ascending")])
    slope, intercept = _calibrate(
        holdout["log_ratio"].to_numpy(), holdout["toxic"].to_numpy(), sizes
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``log_ratio`` and ``score`` (probability of being toxic).

    The score is computed from the full text only. Null or blank texts have a log ratio of 0.
    Every row is scored, including duplicates and rows with null ids. Empty input produces empty
    output. Other columns are ignored.
    """
    log_odds = col("log_ratio") * model.slope + model.intercept
    scored = _with_log_ratio(select_id_and_text(documents), "doc_id", model)
    return scored.withColumn("score", 1 / (1 + exp(-log_odds)))


def _sample_class(
    labels: DataFrame, label: int, class_size: int, limit: int
) -> DataFrame:
    """Hash-sample up to ``limit`` rows of a class, filtering to about that many before sorting."""
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(int(class_size), 1)))
    sampled = labels.filter((col("toxic") == label) & (hash_bucket < limit))
    return sampled.orderBy(hash_bucket, "doc_id").limit(limit)


def _with_log_ratio(
    df: DataFrame, passthrough_col: str, model: ToxicityModel
) -> DataFrame:
    broadcast_models = df.sparkSession.sparkContext.broadcast(model.language_models)

    def score_batches(batches: Batches) -> Batches:
        for chunk in split_text_batches(batches):
            ratios = broadcast_models.value.log_ratios(chunk["text"])
            yield pa.record_batch(
                {passthrough_col: chunk[passthrough_col], "log_ratio": ratios}
            )

    df = df.select(col(passthrough_col).cast("long"), "text")
    return map_batches(df, score_batches, f"{passthrough_col} long, log_ratio double")


def _sum_class_counts(counts: DataFrame) -> DataFrame:
    key_col, *class_cols = counts.columns
    return counts.groupBy(key_col).agg(
        *[F.sum(name).alias(name) for name in class_cols]
    )


def _extract_distinct_sentences(examples: DataFrame) -> DataFrame:
    """Return distinct sentences per class as ``text``, with a source text's hash as ``origin``."""
    sentences = examples.withColumn("origin", xxhash64("text")).withColumn(
        "text", explode(split("text", _SENTENCE_END_PATTERN))
    )
    return sentences.groupBy("text", "toxic").agg(F.min("origin").alias("origin"))


def _select_discriminative_words(
    sentences: DataFrame, limit: int, min_llr: float
) -> pa.Array:
    """Return the most discriminative word forms, by descending log-likelihood ratio.

    Uses document frequency rather than term frequency, so the topic of a single long text is not
    mistaken for a feature of its class.
    """
    text = concat_ws(" ", collect_list("text")).alias("text")
    texts = sentences.groupBy("origin", "toxic").agg(text)
    counts = map_batches(
        texts, _count_document_frequencies, "word string, ordinary long, toxic long"
    )
    with materialized(_sum_class_counts(counts)) as counts:
        totals = counts.selectExpr(
            "sum(ordinary) AS ordinary", "sum(toxic) AS toxic"
        ).head()
        if not all(totals):
            return pa.array([], pa.string())
        terms = [
            f"if({name} > 0, {name} * ln({name} / (ordinary + toxic) / {total / sum(totals)}D), 0)"
            for name, total in totals.asDict().items()
        ]
        scored = counts.selectExpr("word", f"2 * ({' + '.join(terms)}) AS evidence")
        ranked = scored.filter(col("evidence") >= min_llr).orderBy(
            desc("evidence"), "word"
        )
        return ranked.limit(limit).toArrow()["word"].combine_chunks()


def _count_by_class(
    codes: np.ndarray, is_toxic: np.ndarray, size: int
) -> dict[str, np.ndarray]:
    counts = np.bincount(2 * codes + is_toxic, minlength=2 * size)
    return {"ordinary": counts[::2], "toxic": counts[1::2]}


def _get_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the original words followed by one array of stems per stem length."""
    end = np.iinfo(np.int32).max
    return [
        words,
        *[pc.utf8_replace_slice(words, length, end, "-") for length in _STEM_LENGTHS],
    ]


def _extract_bigrams(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``TokenizedTexts.bigrams`` with each word mapped to its top-ranked vocabulary form."""
    words = TokenizedTexts.of(texts, verbatim=False)
    ranks = [
        pc.index_in(form, vocabulary.cast(form.type))
        for form in _get_word_forms(words.distinct)
    ]
    best_forms = vocabulary.take(pc.min_element_wise(*ranks))
    return replace(words, distinct=best_forms).bigrams(vocabulary)


def _count_document_frequencies(batches: Batches) -> Batches:
    """Count the texts in each class that contain each word or stem."""
    for chunk in split_text_batches(batches):
        words = TokenizedTexts.of(chunk["text"], verbatim=False)
        text_indices = offsets_to_row_indices(words.offsets)
        for form in map(pc.dictionary_encode, _get_word_forms(words.distinct)):
            codes = form.indices.to_numpy().astype(np.int64)[words.codes]
            form_text_keys = pa.array(codes * len(chunk) + text_indices).unique()
            codes, rows = np.divmod(form_text_keys.to_numpy(), len(chunk))
            counts = _count_by_class(
                codes, chunk["toxic"].to_numpy()[rows], len(form.dictionary)
            )
            yield pa.record_batch({"word": form.dictionary, **counts})


def _count_bigrams(vocabulary: Broadcast, batches: Batches) -> Batches:
    for chunk in split_text_batches(batches):
        bigrams, offsets = _extract_bigrams(chunk["text"], vocabulary.value)
        distinct, codes = np.unique(bigrams, return_inverse=True)
        counts = _count_by_class(
            codes,
            chunk["toxic"].to_numpy()[offsets_to_row_indices(offsets)],
            len(distinct),
        )
        yield pa.record_batch({"pair": distinct, **counts})


def _calibrate(
    ratios: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of labels on ratios and return its slope and intercept.

    Classes are reweighted to their original sizes. The loss models label noise, so a few mislabeled
    texts cannot flatten the slope. Uses Newton's method with step halving. A small L2 penalty keeps
    the slope finite for separable classes, and a non-positive slope falls back to the class prior.
    """
    prior_log_odds = float(np.log((sizes[1] + 1) / (sizes[0] + 1)))
    label_counts = np.bincount(labels, minlength=2)
    if not label_counts.all() or not ratios.std():
        return 0.0, prior_log_odds
    weights = (sizes / sizes.sum() * len(labels) / label_counts)[labels]
    features = np.column_stack([ratios / ratios.std(), np.ones(len(ratios))])
    penalty = np.diag([0.01, 1e-9])
    label_log_odds = np.where(
        labels, _LABEL_CONFIDENCE_LOG_ODDS, -_LABEL_CONFIDENCE_LOG_ODDS
    )

    def loss(coef: np.ndarray) -> float:
        log_odds = features @ coef
        log_losses = np.logaddexp(0, log_odds) - np.logaddexp(
            0, log_odds + label_log_odds
        )
        return weights @ log_losses + coef @ penalty @ coef / 2

    coef = np.array([0, prior_log_odds])
    for _ in range(500):
        probs = (1 + np.tanh(features @ coef / 2)) / 2
        posteriors = (1 + np.tanh((features @ coef + label_log_odds) / 2)) / 2
        gradient = features.T @ (weights * (probs - posteriors)) + penalty @ coef
        hessian = features.T * (weights * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        while loss(coef - step) > loss(coef):
            step /= 2
        coef = coef - step
        if np.abs(step).max() < 1e-8:
            break
    return (
        (float(coef[0] / ratios.std()), float(coef[1]))
        if coef[0] > 0
        else (0.0, prior_log_odds)
    )
