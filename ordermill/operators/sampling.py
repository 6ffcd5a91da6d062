"""Stratified random sampling with an exact sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ordermill.operators.joins import skew_safe_join
from ordermill.operators.ordering import with_running_totals, repeat_rows
from ordermill.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, by: Sequence[str], one_in: int, seed: int, margin: float = 6.0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each stratum's n rows, adding ``draw_no`` and ``weight``.

    Each row gets a pseudorandom sort key (``lot``) hashed from its values and the seed. The lowest
    keys are selected, so the sample is independent of input partitioning. Duplicate rows are
    numbered first so that each gets its own key.

    Only rows below a threshold are ranked: the expected cutoff plus ``margin`` standard deviations.
    If any stratum has too few candidates, the filter is retried with a wider margin.
    """
    row_counts = materialize(df.groupBy(*df.columns).agg(count("*").alias("copies")))
    sizes = row_counts.groupBy(*by).agg(F.sum("copies").alias("size"))
    strata = materialize(
        sizes.withColumn("draws", expr(f"(size + {one_in - 1}) div {one_in}"))
    )

    sort_key = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(df.columns)}, copy), 11) / pow(2, 53)"
    keyed_rows = repeat_rows(row_counts, "copies", "copy").selectExpr(
        *df.columns, f"{sort_key} AS lot"
    )
    keyed_rows = skew_safe_join(keyed_rows, strata, by)

    while True:
        candidates = materialize(
            keyed_rows.filter(f"lot * size < draws + {margin} * (sqrt(draws) + 4)")
        )
        candidate_counts = skew_safe_join(
            strata, candidates.groupBy(*by).count(), by, "left"
        )
        if candidate_counts.filter("coalesce(count, 0) < draws").isEmpty():
            break
        margin = 2 * margin + 1

    value_cols = [name for name in df.columns if name not in by]
    sampled = with_running_totals(candidates, by, ["lot", *value_cols]).filter(
        "position <= draws"
    )
    return sampled.selectExpr(
        *by, "position AS draw_no", "size / draws AS weight", *value_cols
    )
