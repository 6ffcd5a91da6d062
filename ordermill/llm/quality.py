"""Quality filtering: two fixed thresholds, then robust outlier detection per language and source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.corpus import WORD_PATTERN, text_or_empty
from ordermill.llm.robust_covariance import (
    chi_square_quantile,
    fit_models,
    squared_distance,
)
from ordermill.sources.scratch import materialize, materialized

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Markup and filler characters that are rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"

# Feature expressions mapped to their minimum standard deviations. Ratios use a square-root
# transform to stabilize their variance. The minimums prevent a few symbols or repeats from causing
# a rejection in a source that otherwise has none. Duplicate lines are divided by distinct lines, so
# the ratio is unbounded and can reject a document on its own.
_FEATURE_MIN_STDDEVS = {
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_upper_case / word_chars)": 0.03,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_dup_lines / (n_lines - n_dup_lines))": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


def compute_text_statistics() -> Column:
    """Return a struct of counts over the full ``text``, all 0 if it is null or blank.

    - ``n_words``: words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: word characters that match ``SYMBOL_PATTERN``.
    - ``n_upper_case``: word characters that are uppercase letters.
    - ``n_non_letters``: word characters that are not letters.
    - ``n_lines``: lines containing at least one word.
    - ``n_dup_lines``: those lines that duplicate an earlier one.
    - ``n_repeat_words``: words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.
    """
    text = text_or_empty()

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(SYMBOL_PATTERN),
            "n_upper_case": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in stats.items()]
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _bind_once(
        words, lambda words: _bind_once(lines, lambda lines: build_stats(words, lines))
    )


def evaluate_quality(
    documents: DataFrame,
    passthrough_col: str | Column = "doc_id",
    tail_probability: float = 1e-5,
    support: float = 0.75,
    min_group: int = 50,
) -> DataFrame:
    """Return ``passthrough_col``, text statistics, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` percent of its words are repeated. The remaining documents are used to
    fit a minimum covariance determinant (MCD) model per ``lang`` and ``source``, with ``support``
    as the support fraction. A document is rejected if its Mahalanobis ``distance`` is above the
    threshold that a normally distributed vector exceeds with probability ``tail_probability``.

    Feature vectors are deduplicated before fitting so that duplicates cannot dominate a model. A
    source with fewer than ``min_group`` vectors in a language falls back to the language-level
    model, or to the corpus-level model if the language also has too few. If the entire input is
    too small to fit a model, the distance is null and only the base rules apply.

    Null or blank text fails the base rules. A null language or source forms its own group. Every
    row is evaluated, including rows with null or duplicate IDs, and identical texts within a group
    get the same result. Empty input produces empty output. Other columns are ignored.
    """
    stats = documents.select(
        passthrough_col,
        _hash_group_key("lang").alias("language"),
        _hash_group_key("lang", "source").alias("group"),
        inline(array(compute_text_statistics())),
    )
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    features = (
        materialize(stats)
        .withColumn("base_failed", expr(f"n_words < {MIN_WORDS} OR {too_repetitive}"))
        .withColumn(
            "vector",
            expr(f"if(base_failed, NULL, array({', '.join(_FEATURE_MIN_STDDEVS)}))"),
        )
    )
    deduped = (
        features.filter("NOT base_failed")
        .select("language", "group", "vector")
        .distinct()
    )
    corpus_key = xxhash64(lit("corpus"))
    with materialized(deduped) as deduped:
        groups = explode(array("group", "language", corpus_key)).alias("group")
        vectors = deduped.select(groups, "vector")
        models = fit_models(
            vectors, list(_FEATURE_MIN_STDDEVS.values()), support, min_group
        )

    def select_model_keys(level: str) -> DataFrame:
        return models.selectExpr(f"group AS {level}", f"group AS fitted_{level}")

    scored = (
        features.join(select_model_keys("group"), "group", "left")
        .join(select_model_keys("language"), "language", "left")
        .withColumn("group", coalesce("fitted_group", "fitted_language", corpus_key))
        .join(models, "group", "left")
        .withColumn("distance", sqrt(squared_distance(len(_FEATURE_MIN_STDDEVS))))
    )
    max_distance = (
        chi_square_quantile(1 - tail_probability, len(_FEATURE_MIN_STDDEVS)) ** 0.5
    )
    return scored.selectExpr(
        *[name for name in stats.columns if name not in ("language", "group")],
        "base_failed",
        "distance",
        f"NOT base_failed AND coalesce(distance <= {max_distance}D, true) AS kept",
    )


def drop_low_quality(documents: DataFrame, **settings: float) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns. Text is never shuffled."""
    evaluated = evaluate_quality(documents, struct("*").alias("document"), **settings)
    return evaluated.filter("kept").select("document.*")


def _hash_group_key(*columns: str) -> Column:
    return xxhash64(to_json(array(*[col(name).cast("string") for name in columns])))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    A hash check rules out repeats for most texts. Only the rest need their n-grams sorted.
    """
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = get(sorted_ngrams, index - 1)
            after = get(sorted_ngrams, index + 1)
            return (entry["text"] == before["text"]) | (entry["text"] == after["text"])

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def get_span_length(start: Column, index: Column) -> Column:
            return least(get(repeat_starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(repeat_starts, get_span_length), lit(0), lambda acc, n: acc + n
        )

    def build_ngram_entry(start: Column) -> Column:
        return struct(
            array_join(get_ngram(start), " ").alias("text"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    sorted_ngrams = sort_array(transform(starts, build_ngram_entry))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - (REPEAT_WINDOW - 1), 0)
        .otherwise(
            _bind_once(
                _bind_once(sorted_ngrams, find_repeat_starts), count_covered_words
            )
        )
    )
