"""Tests for model quality on held-out data and for data leakage from after the cutoff."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest

from chaintally.operators.programs import payouts
from chaintally.plans.models import queries
from chaintally.plans.models.churn import predict_churn
from chaintally.plans.models.forecast import forecast_month
from chaintally.plans.models.segments import FEATURES, segment_wallets
from chaintally.plans.models.tx_classifier import classify_txs
from tests.ledgers import build_dirty_ledger, build_example_ledger
from tests.support import query_rows, sort_rows, collect_sorted


@pytest.fixture
def folder(sample_data) -> str:
    return f"{sample_data}/sf0.1"


def area_under_curve(scored_df) -> float:
    pdf = scored_df.select("label", "score").toPandas()
    positives = pdf.label.sum()
    negatives = (1 - pdf.label).sum()
    positive_rank_sum = pdf.score.rank()[pdf.label == 1].sum()
    return (positive_rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_classifier_detects_reward_txs_from_structural_features(spark, folder):
    scored_df = queries.program_tx_classifier(spark, folder)
    labels_sql = """SELECT txid, (tx_id IN (SELECT tx_id FROM program_tx_ids))::INT
                FROM dated WHERE tx_time >= '2024-07-01'"""
    assert collect_sorted(scored_df, "txid", "label") == sort_rows(
        query_rows(folder, labels_sql)
    )
    assert area_under_curve(scored_df) > 0.85


def test_held_out_labels_do_not_leak_into_classifier(worked, load, tmp_path):
    cutoff = datetime(2024, 3, 1)
    relabelled_ledger = build_example_ledger()
    relabelled_ledger.rows["watchlist_lines"].remove(
        ("token_airdrop", "coin", "tokendrop")
    )
    original_df = classify_txs(worked, str(tmp_path / "model"), cutoff)
    relabelled_df = classify_txs(
        load(relabelled_ledger), str(tmp_path / "model"), cutoff
    )
    assert collect_sorted(original_df, "txid", "label") != collect_sorted(
        relabelled_df, "txid", "label"
    )
    assert collect_sorted(original_df, "txid", "score") == collect_sorted(
        relabelled_df, "txid", "score"
    )
    assert len(list(tmp_path.glob("model/version=*/metadata"))) == 2


def test_single_class_training_set_gives_neutral_scores(worked, tmp_path):
    scored_df = classify_txs(worked, str(tmp_path), datetime(2024, 1, 11))
    assert collect_sorted(scored_df, "score") == [(0.5,)] * 10


CHURN_LABELS_SQL = """
    SELECT wallet,
           count(DISTINCT tx_id)
               FILTER (tx_time >= '2024-07-03' AND tx_time < '2024-10-01') AS recent,
           (count(*) FILTER (tx_time >= '2024-10-01' AND tx_time < '2024-12-30') = 0)::INT
    FROM participation GROUP BY wallet HAVING recent > 0"""


def test_churn_model_exceeds_auc_threshold(spark, folder):
    scored_df = queries.participant_churn(spark, folder)
    assert collect_sorted(scored_df, "wallet", "recent_txs", "label") == sort_rows(
        query_rows(folder, CHURN_LABELS_SQL)
    )
    assert area_under_curve(scored_df) > 0.75


def test_churn_scores_do_not_depend_on_txs_after_cutoff(
    untidy, untidy_dir, load, tmp_path
):
    cutoff = datetime(2024, 10, 1)
    truncated_ledger = build_dirty_ledger(seed=7)
    truncated_ledger.rows["chain_block"] = [
        row for row in truncated_ledger.rows["chain_block"] if row[1] < cutoff
    ]
    scored_df = predict_churn(untidy, str(tmp_path), cutoff)
    truncated_scores = dict(
        collect_sorted(
            predict_churn(load(truncated_ledger), str(tmp_path), cutoff),
            "wallet",
            "score",
        )
    )
    assert dict(collect_sorted(scored_df, "wallet", "score")) == pytest.approx(
        truncated_scores
    )
    labels = sort_rows(query_rows(untidy_dir, CHURN_LABELS_SQL))
    assert collect_sorted(scored_df, "wallet", "recent_txs", "label") == labels


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, sample_data, size):
    segments_df = queries.wallet_segments(spark, f"{sample_data}/{size}")
    features_sql = """SELECT wallet, count(*), count(*) FILTER (spends),
                       count(*) FILTER (tx_id IN (SELECT tx_id FROM program_tx_ids)),
                       sum(received) * 0.000001
                FROM wallet_txs GROUP BY wallet"""
    assert collect_sorted(segments_df, "wallet", *FEATURES) == sort_rows(
        query_rows(f"{sample_data}/{size}", features_sql)
    )

    pdf = segments_df.toPandas()
    points = np.log1p(pdf[FEATURES].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances[pdf.index, pdf.segment].sum() <= 0.35 * (points**2).sum()
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


@pytest.mark.parametrize("kinds", [1, 2])
def test_handles_fewer_distinct_feature_vectors_than_segments(spark, kinds):
    features_df = spark.range(10).selectExpr(
        f"id % {kinds} AS txs", *(f"3 AS {name}" for name in FEATURES[1:])
    )
    assert set(collect_sorted(segment_wallets(features_df), "txs", "segment")) == {
        (n, n) for n in range(kinds)
    }


def test_forecast_beats_last_value_baseline(spark, folder):
    forecast_df = queries.next_airdrop_forecast(spark, folder)
    history_sql = """
        SELECT wallet, count(*) FILTER (month < '2024-12') AS months_paid,
               arg_max(total, month) FILTER (month < '2024-12'),
               max(total) FILTER (month = '2024-12')
        FROM (SELECT wallet, month, sum(amount) AS total FROM payouts
              WHERE program = 'coin_airdrop' GROUP BY ALL)
        GROUP BY wallet HAVING months_paid > 0"""
    assert collect_sorted(forecast_df.drop("predicted")) == sort_rows(
        query_rows(folder, history_sql)
    )
    model_error, baseline_error = forecast_df.selectExpr(
        "avg(abs(ln(predicted) - ln(actual)))", "avg(abs(ln(last_total) - ln(actual)))"
    ).first()
    assert model_error < 0.9 * baseline_error


def test_target_month_does_not_leak_into_forecast(untidy):
    payouts_df = payouts(untidy.ledger, untidy.wallets, untidy.watchlist)
    full_forecast, truncated_forecast = (
        dict(
            collect_sorted(forecast_month(df, date(2024, 7, 1)), "wallet", "predicted")
        )
        for df in (payouts_df, payouts_df.where("tx_time < TIMESTAMP_NTZ'2024-07-01'"))
    )
    assert (
        full_forecast == pytest.approx(truncated_forecast)
        and min(truncated_forecast.values()) > 0
    )


def test_constant_amounts_are_forecast_exactly(spark):
    payouts_df = spark.range(120).selectExpr(
        "string(id % 10) AS wallet",
        "make_timestamp_ntz(2024, int(id / 10) + 1, 15, 0, 0, 0) AS tx_time",
        "CAST(1234567 + id % 10 AS decimal(38,0)) AS amount",
    )
    forecast = collect_sorted(
        forecast_month(payouts_df, date(2024, 12, 1)), "actual", "predicted"
    )
    assert forecast == [(amount, float(amount)) for amount in range(1234567, 1234577)]
