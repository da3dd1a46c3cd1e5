"""Test ML models and approximate queries against held-out data, simple baselines and exact results."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from leadhouse.models import queries
from leadhouse.models.store import ModelStore
from leadhouse.quality.queries import inspection_sample
from leadhouse.reports.queries import approx_budget_quantiles, approx_customer_reach
from tests.building import december, write_source
from tests.comparing import run_sql


@pytest.fixture
def data_dir(sample_dir):
    """Use the largest sample, since smaller ones hold out too few rows for reliable metrics."""
    return sample_dir("sf0.1")


def roc_area(scores, labels):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_conversion_model_auc_beats_lead_source_baseline(
    spark, sample_dir, tmp_path, scale
):
    data_dir = sample_dir(scale)
    store = ModelStore(spark, str(tmp_path))
    scored = (
        queries.lead_conversion_model(spark, data_dir, model_dir=store.folder)
        .toPandas()
        .set_index("lead_id")
    )
    ground_truth = run_sql(
        data_dir,
        """WITH ${leads}, ${sales}
        SELECT id, coalesce(lead_source, '(none)'), EXISTS (
            FROM sales WHERE lead_id = leads.id AND date_of_reservation::DATE - created_at::DATE BETWEEN 0 AND 90
        ) FROM leads WHERE created_at IS NOT NULL""",
    )
    assert scored.converted.to_dict() == {
        lead_id: converted for lead_id, _, converted in ground_truth
    }
    assert scored.score.between(0, 1).all()

    scored["source"] = pd.Series(
        {lead_id: source for lead_id, source, _ in ground_truth}
    )
    train, test = (scored[scored.data_split == split] for split in ("train", "test"))
    baseline_scores = test.source.map(train.groupby("source").converted.mean()).fillna(
        train.converted.mean()
    )
    assert roc_area(test.score, test.converted) > roc_area(
        baseline_scores, test.converted
    )
    assert store.quality()["roc_area"] == pytest.approx(
        roc_area(test.score, test.converted)
    )


def test_price_model_beats_median_baseline(spark, sample_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    sales = queries.unit_price_model(
        spark, sample_dir("sf0.01"), model_dir=store.folder
    ).toPandas()
    train, test = (sales[sales.data_split == split] for split in ("train", "test"))
    error = (test.predicted_price / test.price - 1).abs().median()
    assert error < 0.7 * (train.price.median() / test.price - 1).abs().median()
    assert store.quality()["median_relative_error"] == pytest.approx(error, abs=0.02)


def test_price_predictions_are_finite_for_edge_cases_and_null_without_training_data(
    spark, awkward_dir, tmp_path
):
    assert all(
        0 < sale.predicted_price < math.inf
        for sale in queries.unit_price_model(spark, awkward_dir).collect()
    )
    recent_dir = write_source(
        tmp_path,
        raw_sales=[{"id": 1, "date_of_reservation": december(1), "unit_value": 9.5}],
    )
    assert queries.unit_price_model(spark, recent_dir).collect() == [
        (1, "test", 9, None)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_customer_segments_form_compact_clusters(spark, sample_dir, scale):
    customers = queries.customer_segments(spark, sample_dir(scale)).toPandas()
    features = np.log(
        customers[["recency_days", "lead_count", "mean_budget"]].to_numpy(float)
        + [1, 0, 0]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.97
    assert (
        distances[customers.index, customers.segment].sum() < 0.5 * (features**2).sum()
    )


def get_customer_interests(data_dir):
    """Return two mappings of customer to compounds: for leads created before July 2022, and from then on."""
    earlier = defaultdict(set)
    later = defaultdict(set)
    for customer, compound, is_earlier in run_sql(
        data_dir,
        """WITH ${leads} SELECT customer_id, compound_id, created_at < '2022-07-01' FROM leads
        WHERE customer_id IS NOT NULL AND compound_id IS NOT NULL AND created_at IS NOT NULL""",
    ):
        (earlier if is_earlier else later)[customer].add(compound)
    return earlier, later


def get_validated_recommendations(spark, data_dir):
    history = get_customer_interests(data_dir)[0]
    recommended = defaultdict(list)
    for customer, rank, compound in sorted(
        queries.compound_recommendations(spark, data_dir).collect()
    ):
        recommended[customer].append(compound)
        assert rank == len(recommended[customer])
    known = set().union(*history.values())
    assert set(recommended) <= set(history)
    for customer, seen in history.items():
        assert (
            len(set(recommended[customer]) & known - seen)
            == len(recommended[customer])
            == min(5, len(known - seen))
        )
    return recommended


def test_recommendations_exclude_seen_compounds_when_few_candidates_remain(
    spark, awkward_dir
):
    get_validated_recommendations(spark, awkward_dir)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, data_dir):
    (history, holdout), recommended = get_customer_interests(
        data_dir
    ), get_validated_recommendations(spark, data_dir)
    popularity = Counter(compound for seen in history.values() for compound in seen)
    ranking = sorted(popularity, key=lambda compound: (-popularity[compound], compound))
    returning_customers = history.keys() & holdout.keys()
    baseline = {
        customer: [c for c in ranking if c not in history[customer]][:5]
        for customer in returning_customers
    }

    def count_hits(recommendations):
        return sum(
            not holdout[customer].isdisjoint(recommendations[customer])
            for customer in returning_customers
        )

    assert count_hits(recommended) > 1.2 * count_hits(baseline)


def test_forecast_beats_recent_mean_baseline(spark, data_dir):
    forecast = queries.lead_volume_forecast(spark, data_dir).collect()
    daily_counts = run_sql(
        data_dir,
        "WITH ${leads} SELECT region, created_at::DATE, count(*) FROM leads JOIN areas USING (area_id) GROUP BY ALL",
    )
    actual = {(region, day): count for region, day, count in daily_counts}
    recent_mean = Counter()
    for region, day, count in daily_counts:
        recent_mean[region] += count / 28 * ("2022-11-03" <= str(day) <= "2022-11-30")
    assert len(forecast) == 31 * len(recent_mean.keys() - {None})
    assert all(row.actual_leads == actual.get(row[:2], 0) for row in forecast)
    error = sum(abs(row.forecast_leads - row.actual_leads) for row in forecast)
    assert error < 0.9 * sum(
        abs(recent_mean[row.region] - row.actual_leads) for row in forecast
    )


def test_call_time_model_classifies_misspellings_and_ignores_unrelated_text(
    spark, data_dir, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    phrases = queries.call_time_text_model(spark, data_dir, model_dir=store.folder)
    predictions = dict(phrases.select("phrase", "time_to_call").collect())
    expected = {
        "mornng": "MORNING",
        "evning": "EVENING",
        "text first": "NA",
        "back\\slash": "NA",
        "asap": "NA",
    }
    expected |= dict.fromkeys(["tonight", "بالليل", "بعد الظهر"], "EVENING")
    assert phrases.where("phrase = 'text first'").first().best_guess is None
    assert {phrase: predictions[phrase] for phrase in expected} == expected
    assert store.quality()["accuracy"] > 0.8


def test_customer_reach_is_within_five_percent(spark, data_dir, awkward_dir):
    for source_dir in (data_dir, awkward_dir):
        exact = run_sql(
            source_dir,
            """SELECT ['month_source', 'month', 'source', 'total'][1 + grouping(month, lead_source)], month,
                lead_source, count(*), count(DISTINCT customer_id)
            FROM (SELECT *, date_trunc('month', created_at)::DATE AS month FROM raw_leads)
            WHERE customer_id IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (month, lead_source)""",
        )
        estimates = {
            row[:4]: row.customer_estimate
            for row in approx_customer_reach(spark, source_dir).collect()
        }
        assert estimates == {
            row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in exact
        }


def test_budget_quantile_rank_error_is_within_half_a_percent(
    spark, data_dir, awkward_dir
):
    sql = "WITH ${leads} SELECT area_id, list_sort(list(whole_budget)) FROM leads WHERE whole_budget > 0 GROUP BY 1"
    for source_dir in (data_dir, awkward_dir):
        budgets = dict(run_sql(source_dir, sql))
        estimates = approx_budget_quantiles(spark, source_dir).collect()
        assert len(estimates) == 6 * len(budgets)
        for area, percent, size, budget in estimates:
            first = bisect.bisect_left(budgets[area], budget) + 1
            last = bisect.bisect_right(budgets[area], budget)
            assert size == len(budgets[area]) and first <= last
            assert (
                first - size / 200 - 1 <= percent * size / 100 <= last + size / 200 + 1
            )


def test_inspection_sample_meets_quota_for_every_stratum(spark, data_dir, awkward_dir):
    for source_dir in (data_dir, awkward_dir):
        leads = run_sql(
            source_dir,
            """WITH ${leads} SELECT id, coalesce(lead_type_id, 1) AS kind, status_name,
                count(*) OVER (PARTITION BY kind, status_name), best_time_to_call, updated_at FROM leads""",
        )
        sample = [tuple(row) for row in inspection_sample(spark, source_dir).collect()]
        assert len(set(sample) & set(leads)) == len(sample)
        quotas = {
            lead[1:3]: min(lead[3], max(5, math.ceil(lead[3] / 100))) for lead in leads
        }
        assert Counter(lead[1:3] for lead in sample) == quotas
