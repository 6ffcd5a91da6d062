"""Evaluate the fitted models against simple baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.models import categories, churn, jobs, recommendations, segments
from ordermill.plain_sql import load_sql
from ordermill.plans.reporting import read_report
from ordermill.schemas import PRODUCTS_RAW, SALES_REPORT
from ordermill.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_dataframe,
    query_duckdb,
    collect_sorted_rows,
)


def _roc_auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def test_churn_scores_are_calibrated_and_competitive_with_recency_baseline(
    spark, locations
):
    scores_pdf = (
        jobs.customer_churn_scores(spark, locations["sample"]).toArrow().to_pandas()
    )

    assert scores_pdf.churn_probability.between(0, 1).all()
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.churned.mean(), abs=0.1
    )
    baseline_auc = _roc_auc(scores_pdf.recency_days, scores_pdf.churned)
    assert (
        _roc_auc(scores_pdf.churn_probability, scores_pdf.churned)
        >= baseline_auc - 0.03
    )


def test_saved_churn_model_has_no_data_leakage_past_cutoff(spark, locations, tmp_path):
    report_df = read_report(Warehouse(spark, locations["sample"]))
    scores_df = churn.backtest(report_df, f"{tmp_path}/model").drop("churned")

    cutoff = report_df.agg(F.max("order_date")).first()[0] - churn.HORIZON
    history_df = report_df.where(col("order_date") <= cutoff)
    for model in (
        PipelineModel.load(f"{tmp_path}/model"),
        churn.train(history_df, cutoff),
    ):
        assert_same_rows(churn.score(model, history_df, cutoff), scores_df)


def test_segment_inertia_does_not_exceed_revenue_quintile_baseline(spark, locations):
    customers_pdf = (
        jobs.customer_segments(spark, locations["sample"]).toArrow().to_pandas()
    )
    customers_pdf = customers_pdf.astype({"revenue": float}).sort_values(
        ["revenue", "customer_id"]
    )
    features = np.log1p(
        customers_pdf[["recency_days", "orders", "revenue"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert list(
        customers_pdf.groupby("segment").revenue.mean().sort_values().index
    ) == [1, 2, 3, 4, 5]
    assert compute_inertia(customers_pdf.segment) <= compute_inertia(
        np.arange(len(customers_pdf)) * 5 // len(customers_pdf)
    )
    centroids = features.groupby(customers_pdf.segment).mean().to_numpy()
    nearest_segments = ((features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (nearest_segments == customers_pdf.segment).mean() >= 0.95


@pytest.mark.parametrize("spends", [[5], [5, 5], [5, 5, 9]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, spends):
    rows = [
        [n, "2024-01-05", n, "A", "N", 1, "P", "C", 1, spend]
        for n, spend in enumerate(spends)
    ]
    result_df = segments.segment_customers(create_dataframe(spark, SALES_REPORT, rows))
    assert collect_sorted_rows(result_df, "revenue", "segment") == [
        (spend, 1 + (spend > 5)) for spend in spends
    ]


def test_category_inference_beats_majority_class_baseline(spark, locations):
    result_df = jobs.product_category_inference(spark, locations["sample"])
    predictions = collect_sorted_rows(result_df, "given_category", "suggested_category")
    label_counts = Counter(label for label, _ in predictions if label is not None)

    assert {predicted for _, predicted in predictions} <= label_counts.keys()
    num_correct = sum(label == predicted for label, predicted in predictions)
    assert num_correct >= max(label_counts.values()) + 0.2 * label_counts.total()


def test_category_inference_has_no_label_leakage(spark):
    products = [[n, "oak desk", "Office"] for n in range(30)] + [
        [99, "unicycle", "Circus"]
    ]
    raw_df = create_dataframe(
        spark, PRODUCTS_RAW, [[*row, "a.csv", datetime(2024, 1, 1)] for row in products]
    )
    assert set(
        collect_sorted_rows(categories.infer_categories(raw_df), "suggested_category")
    ) == {("Office",)}


def test_recommendations_exclude_past_purchases_and_generalize_to_holdout(
    spark, location
):
    columns = ["order_date", "customer_id", "product_id"]
    report_rows = collect_sorted_rows(
        query_duckdb(location, load_sql("sales_report")), *columns
    )
    cutoff = report_rows[-1][0] - timedelta(days=90)
    history = {
        (customer, product) for day, customer, product in report_rows if day <= cutoff
    }
    holdout = {
        (customer, product) for day, customer, product in report_rows if day > cutoff
    }
    buyer_counts = Counter(product for _, product in history)
    products_by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_customer = defaultdict(list)
    for customer, *entry in collect_sorted_rows(
        jobs.product_recommendations(spark, location)
    ):
        recs_by_customer[customer].append(entry)

    recommended, baseline = set(), set()
    for customer in {customer for customer, _ in history} | recs_by_customer.keys():
        candidates = [
            product
            for product in products_by_popularity
            if (customer, product) not in history
        ]
        ranks, products, scores = (
            [entry[n] for entry in recs_by_customer[customer]] for n in range(3)
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1))
        assert len(set(products) & set(candidates)) == len(products)
        assert scores == sorted(scores, reverse=True)
        recommended |= {(customer, product) for product in products}
        baseline |= {(customer, product) for product in candidates[:10]}

    if len(baseline & holdout) >= 100:
        assert len(recommended & holdout) >= 0.6 * len(baseline & holdout)
        assert len(recommended - baseline) >= 0.1 * len(recommended)


def test_candidate_pruning_matches_exhaustive_scoring(spark, location):
    history_df = read_report(Warehouse(spark, location))
    purchases = set(
        collect_sorted_rows(history_df, "customer_id", "product_id", "category")
    )
    buyer_counts = Counter((product, category) for _, product, category in purchases)
    category_counts = Counter(category for *_, category in purchases)
    customer_category_counts = Counter(
        (customer, category) for customer, _, category in purchases
    )

    expected = []
    for customer in sorted({customer for customer, _ in customer_category_counts}):
        scores = [
            count
            * (
                4 / len(purchases)
                + customer_category_counts[customer, category]
                / category_counts[category]
            )
            for (product, category), count in buyer_counts.items()
            if (customer, product, category) not in purchases
        ]
        expected += sorted(scores, reverse=True)[:3]

    result_df = recommendations.recommend(history_df, count=3, prior_purchases=4)
    assert [score for *_, score in collect_sorted_rows(result_df)] == pytest.approx(
        expected
    )
