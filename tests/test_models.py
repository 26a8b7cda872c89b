"""Tests that the models beat simple baselines on holdout data and that no holdout data leaks into training."""

import math
import random
import string
from datetime import datetime, timedelta
from itertools import product

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import create_duckdb_session, collect_sorted_rows, write_input_tables
from waybill.plans.models.shipments import cancellation_risk_model, transit_time_model
from waybill.plans.models.spending import maintenance_spend_forecast, repair_cost_model
from waybill.plans.models.training import TRAINING_CUTOFF

pytestmark = pytest.mark.concurrent


def mean_absolute_error(actual, predicted) -> float:
    return (actual.astype(float) - predicted).abs().mean()


def test_transit_time_model_beats_median_baseline(spark, sample_dir):
    deliveries = (
        create_duckdb_session(sample_dir)
        .sql(
            """
        SELECT shipment_id, epoch(end_date - start_date) / 3600 AS hours, start_date >= '2025-08-01' AS scored
        FROM shipments JOIN routes USING (route_id)
        WHERE status = 'Delivered' AND end_date > start_date AND distance_km > 0 ORDER BY 1"""
        )
        .df()
    )
    result = transit_time_model(spark, sample_dir).toPandas().sort_values("shipment_id")

    assert list(result.shipment_id) == list(deliveries.shipment_id[deliveries.scored])
    assert list(result.actual_hours) == pytest.approx(
        list(deliveries.hours[deliveries.scored])
    )
    baseline = deliveries.hours[~deliveries.scored].median()
    assert mean_absolute_error(
        result.actual_hours, result.predicted_hours
    ) < 0.4 * mean_absolute_error(result.actual_hours, baseline)


def test_cancellation_risk_model_exceeds_auc_threshold(spark, sample_dir):
    holdout_labels = create_duckdb_session(sample_dir).sql(
        """
        SELECT shipment_id, status <> 'Delivered' FROM shipments
        WHERE status IN ('Delivered', 'Cancelled', 'Canceled') AND start_date >= '2025-08-01' ORDER BY 1"""
    )
    result = (
        cancellation_risk_model(spark, sample_dir).toPandas().sort_values("shipment_id")
    )

    assert list(zip(result.shipment_id, result.cancelled)) == holdout_labels.fetchall()
    assert result.risk.between(0, 1).all()
    num_cancelled = result.cancelled.sum()
    num_delivered = (~result.cancelled).sum()
    mann_whitney_u = (
        result.risk.rank()[result.cancelled].sum()
        - num_cancelled * (num_cancelled + 1) / 2
    )
    assert mann_whitney_u / (num_cancelled * num_delivered) > 0.65


def test_repair_cost_model_beats_median_baseline(spark, sample_dir):
    bills = create_duckdb_session(sample_dir).sql("""
        SELECT maintenance_id, cost, maintenance_date >= '2025-08-01' AS scored FROM maintenance
        WHERE cost > 0 AND maintenance_date IS NOT NULL ORDER BY 1""").df()
    result = (
        repair_cost_model(spark, sample_dir).toPandas().sort_values("maintenance_id")
    )

    assert list(result.maintenance_id) == list(bills.maintenance_id[bills.scored])
    baseline = bills.cost[~bills.scored].median()
    assert mean_absolute_error(
        result.cost, result.expected_cost
    ) < 0.5 * mean_absolute_error(result.cost, baseline)


def test_spend_forecast_beats_previous_period_baseline(spark, sample_dir):
    actual_spend = (
        create_duckdb_session(sample_dir)
        .sql(
            """
        SELECT vehicle_id,
               coalesce(sum(cost) FILTER (maintenance_date::DATE BETWEEN '2025-05-01' AND '2025-07-31'), 0) AS last,
               coalesce(sum(cost) FILTER (maintenance_date::DATE BETWEEN '2025-08-01' AND '2025-10-31'), 0) AS next
        FROM vehicles LEFT JOIN (FROM maintenance WHERE cost >= 0) USING (vehicle_id) GROUP BY 1"""
        )
        .df()
    )
    result = (
        maintenance_spend_forecast(spark, sample_dir)
        .toPandas()
        .merge(actual_spend, how="outer")
    )

    assert list(result.actual_cost.astype(float)) == pytest.approx(list(result["next"]))
    assert mean_absolute_error(
        result.actual_cost, result.forecast_cost
    ) < mean_absolute_error(result.actual_cost, result["last"])
    assert result.forecast_cost.sum() == pytest.approx(result["next"].sum(), rel=0.25)


def test_repair_cost_model_generalizes_to_unseen_action_and_part_combination(
    spark, tmp_path
):
    action_factors = {"Clean": 1, "Refit": 3, "Renew": 9}
    part_prices = {"horn": 10, "pump": 40, "axle": 200}
    prices = [
        (f"{action} {part}", action_factors[action] * part_prices[part])
        for action in action_factors
        for part in part_prices
    ]
    training_examples = [
        (f"{text} (job {n})", cost)
        for n in range(40)
        for text, cost in prices
        if text != "Refit pump"
    ]
    bills = [
        (key, 1, "2025-01-01", cost, text)
        for key, (text, cost) in enumerate(training_examples)
    ]
    input_dir = write_input_tables(
        tmp_path,
        maintenance=[*bills, (-1, None, "2025-09-01", 1, "  REFIT pump (job 7) ")],
    )
    assert repair_cost_model(spark, input_dir).collect() == [
        (-1, 1, pytest.approx(120, rel=0.05))
    ]


def test_repair_cost_model_learns_per_part_prices_with_large_vocabulary(
    spark, tmp_path
):
    rng = random.Random(0)
    prices = {
        "".join(letters): rng.randint(10, 2_000)
        for letters in product(string.ascii_lowercase[:18], repeat=3)
    }
    repairs = [
        (day, part) for part in prices for day in ["2025-01-01"] * 12 + ["2025-09-01"]
    ]
    bills = [
        (key, 1, day, prices[part], f"Renew {part}")
        for key, (day, part) in enumerate(repairs)
    ]
    result = repair_cost_model(
        spark, write_input_tables(tmp_path, maintenance=bills)
    ).toPandas()
    assert len(result) > 5_000
    assert mean_absolute_error(
        result.cost, result.expected_cost
    ) < 0.2 * mean_absolute_error(result.cost, 1_000)


def test_out_of_vocabulary_word_affects_predicted_cost(spark, tmp_path):
    prices = (
        [("Renew horn", 10)] * 300
        + [("Renew pump", 40)] * 200
        + [("Renew axle", 900)] * 100
    )
    bills = [
        (key, 1, "2025-01-01", cost, text) for key, (text, cost) in enumerate(prices)
    ]
    bills += [
        (-1, 1, "2025-09-01", 1, "Renew axle"),
        (-2, 1, "2025-09-01", 1, "Renew pump"),
    ]
    prices = collect_sorted_rows(
        repair_cost_model(
            spark, write_input_tables(tmp_path, maintenance=bills), max_words=2
        )
    )
    assert [price for *_, price in prices] == pytest.approx([40, 900], rel=0.05)


def test_repair_cost_model_extrapolates_beyond_training_range(spark, tmp_path):
    prices = {"Clean horn": 10, "Clean axle": 100, "Renew horn": 100}
    bills = [
        (key, 1, "2025-01-01", cost, text)
        for key, (text, cost) in enumerate([*prices.items()] * 200)
    ]
    input_dir = write_input_tables(
        tmp_path, maintenance=[*bills, (-1, 1, "2025-09-01", 1, "Renew axle")]
    )
    assert repair_cost_model(spark, input_dir).first().expected_cost == pytest.approx(
        1_000, rel=0.05
    )


@pytest.mark.parametrize(
    ("swing", "days", "expected"),
    [(1.49, 90, 1.43), (1.51, 90, 1.45), (2, 90, 1.87), (2, 1, 1.07)],
)
def test_seasonal_factor_is_weighted_by_days_of_history(
    spark, tmp_path, swing, days, expected
):
    periods = {
        datetime(2024, 5, 1): 100,
        datetime(2024, 8, 1): round(100 * swing),
        datetime(2025, 5, 1): 100,
    }
    daily_costs = [
        (start + timedelta(day), cost)
        for start, cost in periods.items()
        for day in range(days)
    ]
    bills = [(key, 1, date, cost, None) for key, (date, cost) in enumerate(daily_costs)]
    input_dir = write_input_tables(
        tmp_path, vehicles=[{"vehicle_id": 1}], maintenance=bills
    )
    forecast_df = maintenance_spend_forecast(spark, input_dir)
    assert forecast_df.first().forecast_cost / (100 * days) == pytest.approx(
        expected, abs=0.01
    )


def write_dataset_altered_after_cutoff(output_dir) -> str:
    """Write the edge-case tables with altered transit times and repair costs on or after the training cutoff."""
    tables = generate_edge_case_tables(seed=1)

    def is_holdout(timestamp):
        return timestamp is not None and timestamp >= TRAINING_CUTOFF

    def double_transit_time(shipment):
        *ids, start, end, status = shipment
        return (
            (*ids, start, end + (end - start), status)
            if is_holdout(start) and end
            else shipment
        )

    def override_cost(bill):
        *ids, date, cost, description = bill
        return (
            (*ids, date, "777", description)
            if is_holdout(date) and cost and float(cost) > 0
            else bill
        )

    altered_tables = {
        "shipments": map(double_transit_time, tables["shipments"]),
        "maintenance": map(override_cost, tables["maintenance"]),
    }
    return write_input_tables(output_dir, **tables | altered_tables)


@pytest.mark.parametrize(
    "job",
    [
        transit_time_model,
        cancellation_risk_model,
        repair_cost_model,
        maintenance_spend_forecast,
    ],
)
def test_edge_case_predictions_are_finite_and_free_of_data_leakage(
    spark, awkward_dir, tmp_path, job
):
    predictions = [row[2] for row in collect_sorted_rows(job(spark, awkward_dir))]
    assert predictions and all(
        math.isfinite(value) and value >= 0 for value in predictions
    )
    altered_data_predictions = [
        row[2]
        for row in collect_sorted_rows(
            job(spark, write_dataset_altered_after_cutoff(tmp_path))
        )
    ]
    assert altered_data_predictions == pytest.approx(predictions, rel=1e-4)
