"""Tests comparing estimates with exact results, and models with held-out or synthetic ground truth."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, trim

from tallylake.jobs import risk
from tallylake.plans import anomalies, forecast, identity
from tallylake.queries import estimates, monitoring, platforms
from tallylake.sources.datasets import read
from tallylake.storage.lake import Lake
from tests.support import (
    assert_rows,
    parse_timestamp,
    make_df,
    get_test_data_dir,
    run_sql,
    values,
)


@pytest.fixture(params=["sf0.1", "awkward_tables", "empty_tables"])
def data_dir(request):
    return (
        get_test_data_dir(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def test_attendee_estimates_are_within_tolerance(spark, data_dir):
    exact = {
        tuple(key): count
        for *key, count in run_sql(estimates.EXACT_EVENT_ATTENDEES_SQL, data_dir)[1]
    }
    approx = {
        tuple(key): count
        for *key, count in estimates.approx_event_attendees(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(
        approx[key] >= 1 and abs(approx[key] - count) <= max(1, 0.05 * count)
        for key, count in exact.items()
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags_by_day = dict(run_sql(estimates.SORTED_LOAD_LAGS_SQL, data_dir)[1])
    actual = estimates.approx_load_lag_quantiles(spark, data_dir).collect()
    assert sorted(row.load_date for row in actual) == sorted(lags_by_day)
    for day, count, *quantiles, max_lag in actual:
        lags = lags_by_day[day]
        assert (count, max_lag) == (len(lags), lags[-1])
        for prob, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (
                lag
                in lags[
                    max(math.floor((prob - 0.005) * count), 1)
                    - 1 : math.ceil((prob + 0.005) * count)
                ]
            )


def test_forecast_matches_least_squares_fit(spark, data_dir):
    _, sales = run_sql(
        """SELECT category, purchase_timestamp::DATE, coalesce(sum(price), 0) FROM fact_tickets
        WHERE category IS NOT NULL AND purchase_timestamp IS NOT NULL AND ticket_status NOT IN ('cancelled', 'refunded')
        GROUP BY 1, 2""",
        data_dir,
    )
    revenue, expected = defaultdict(dict), []
    for category, day, amount in sales:
        revenue[category][day] = float(amount)
    for category, daily_revenue in revenue.items():
        days = pd.date_range(
            min(row[1] for row in sales),
            max(row[1] for row in sales) + timedelta(days=7),
        ).date
        design_matrix = np.array(
            [[index, *np.eye(7)[day.weekday()]] for index, day in enumerate(days)]
        )
        weights = np.linalg.lstsq(
            design_matrix[:-7], [daily_revenue.get(day, 0.0) for day in days[:-7]]
        )[0]
        predictions = zip(days[-7:], design_matrix[-7:] @ weights, strict=True)
        expected += [
            (category, day, float(value) if value >= 0.005 else 0.0)
            for day, value in predictions
        ]
    assert_rows(estimates.revenue_forecast(spark, data_dir), expected)


@pytest.mark.parametrize(("last_day", "rows"), [("2025-06-13", 0), ("2025-06-14", 7)])
def test_forecast_requires_two_weeks_of_history(spark, last_day, rows):
    sale = {"category": "VIP", "ticket_status": "confirmed", "price": Decimal(5)}
    tickets = make_df(
        spark,
        "fact_tickets",
        [
            sale | {"purchase_timestamp": parse_timestamp(day)}
            for day in ("2025-06-01", last_day)
        ],
    )
    assert forecast.forecast_revenue(tickets).count() == rows


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_model_beats_category_baseline_on_holdout_and_is_persisted(spark, lake):
    data_dir = get_test_data_dir("sf0.1")
    scored_df = estimates.cancellation_risk(spark, data_dir, lake)
    _, rates = run_sql(
        f"""SELECT category, avg((ticket_status <> 'confirmed')::INT) FROM fact_tickets
        WHERE ticket_status IN ('confirmed', 'cancelled', 'refunded')
            AND purchase_timestamp < '{estimates.TRAINING_CUTOFF}'
        GROUP BY 1""",
        data_dir,
    )
    labeled = scored_df.dropna(subset=["was_lost"]).toPandas()
    baseline_auc = area_under_roc(
        labeled.category.map(dict(rates)).fillna(labeled.was_lost.mean()),
        labeled.was_lost,
    )
    assert area_under_roc(labeled.risk, labeled.was_lost) > baseline_auc + 0.03
    assert labeled.risk.mean() == pytest.approx(labeled.was_lost.mean(), abs=0.02)

    holdout_df = read(spark, data_dir, "fact_tickets").where(
        f"purchase_timestamp >= '{estimates.TRAINING_CUTOFF}'"
    )
    rescored_df = risk.score(
        Lake(spark, lake.root), holdout_df.withColumn("ticket_status", lit("refunded"))
    )
    assert values(rescored_df, "risk") == pytest.approx(values(scored_df, "risk"))


@pytest.mark.parametrize(
    "statuses",
    [[], ["pending"], ["confirmed"] * 3, ["refunded"] * 3, ["confirmed", "refunded"]],
)
def test_risk_is_valid_probability_with_degenerate_training_data(
    spark, lake, awkward_tables, statuses
):
    risk.train(
        lake,
        make_df(
            spark, "fact_tickets", [{"ticket_status": status} for status in statuses]
        ),
    )
    tickets = read(spark, awkward_tables, "fact_tickets")
    scores = values(risk.score(lake, tickets), "risk")
    assert len(scores) == tickets.count() and all(0 <= value <= 1 for value in scores)


def test_detects_injected_anomalies_and_ignores_daily_seasonality(spark):
    rng = random.Random(0)
    start = parse_timestamp("2025-05-05")
    outage = (parse_timestamp("2025-05-14 10:00"), parse_timestamp("2025-05-14 18:00"))
    injected_sizes = {
        parse_timestamp("2025-05-20 12:00"): 5000,
        parse_timestamp("2025-05-21 19:00"): 20,
    }
    audit = []
    for created_at in (
        start + timedelta(minutes=15 * step) for step in range(4 * 24 * 28)
    ):
        baseline_size = round(
            (400 if created_at.hour == 19 else 20) * rng.uniform(0.8, 1.25)
        )
        if 8 <= created_at.hour < 20:
            if not outage[0] < created_at < outage[1]:
                audit.append(
                    (
                        f"web {created_at}",
                        "web",
                        created_at,
                        injected_sizes.get(created_at, baseline_size),
                    )
                )
            if created_at < parse_timestamp("2025-05-30"):
                audit.append((f"door {created_at}", "door", created_at, baseline_size))
    schema = "batch_id string, entity_name string, created_at timestamp_ntz, record_count_expected bigint"
    findings = anomalies.detect_batch_anomalies(
        make_df(spark, schema, [*audit, *audit[:50], ("odd", None, None, None)])
    )
    assert_rows(
        findings.select("entity_name", "finding", "started_at", "ended_at"),
        [
            (
                "web",
                "large_batch",
                parse_timestamp("2025-05-20 12:00"),
                parse_timestamp("2025-05-20 12:00"),
            ),
            (
                "web",
                "small_batch",
                parse_timestamp("2025-05-21 19:00"),
                parse_timestamp("2025-05-21 19:00"),
            ),
            ("web", "silence", *outage),
            (
                "door",
                "silence",
                parse_timestamp("2025-05-29 19:45"),
                parse_timestamp("2025-06-01 19:45"),
            ),
        ],
    )


def test_detects_anomalies_in_short_histories_using_per_feed_baselines(spark):
    start = parse_timestamp("2025-05-05")
    feeds = {
        "busy": [20] * 500,
        **{f"dead after {count}": [20] * count for count in (5, 29, 30)},
    }
    audit = [
        (name, hour, size)
        for name, sizes in feeds.items()
        for hour, size in enumerate(sizes)
    ]
    audit += [("steady", hour, 9000) for hour in range(480, 500)] + [
        ("lone", 499, 10**6)
    ]
    audit += [("spiked", hour, 5000 if hour == 490 else 50) for hour in range(488, 500)]
    schema = "batch_id string, entity_name string, created_at timestamp_ntz, record_count_expected bigint"
    rows = [
        (f"{name} {hour}", name, start + timedelta(hours=hour), size)
        for name, hour, size in audit
    ]
    assert_rows(
        anomalies.detect_batch_anomalies(make_df(spark, schema, rows)).select(
            "entity_name", "finding"
        ),
        [
            ("spiked", "large_batch"),
            *((name, "silence") for name in feeds if name != "busy"),
        ],
    )


def test_detects_permanently_stopped_partner_feeds(spark):
    data_dir = get_test_data_dir("sf0.01")
    findings = monitoring.partner_feed_anomalies(spark, data_dir).collect()
    _, stopped_feeds = run_sql(
        """SELECT entity_name, max(created_at) FROM partner_batches WHERE entity_name IS NOT NULL
        GROUP BY 1 HAVING max(created_at) < (SELECT max(created_at) FROM partner_batches) - INTERVAL 10 DAY""",
        data_dir,
    )
    detected_gaps = {
        (row.entity_name, row.started_at)
        for row in findings
        if row.finding == "silence"
    }
    assert stopped_feeds and set(stopped_feeds) <= detected_gaps
    assert len(findings) <= 0.02 * read(spark, data_dir, "partner_batches").count()


def test_listing_without_venue_matches_by_title(spark):
    tickets = make_df(
        spark,
        "fact_tickets",
        [{"event_id": "E1", "event_name": "Macbeth", "venue": "Hall"}],
    )
    venues = {"same": "hall", "none": None, "other": "Barn"}
    listings = [
        {"platform": "p", "listing_id": key, "title": "Macbeth", "place": venues[key]}
        for key in venues
    ]
    matches = identity.match_listings(
        tickets, make_df(spark, "platform_tickets", listings)
    )
    assert_rows(
        matches.select("listing_id", "event_id"),
        [("same", "E1"), ("none", "E1"), ("other", None)],
    )


def test_anomaly_rate_is_at_most_one_percent(spark, data_dir):
    findings = monitoring.batch_volume_anomalies(spark, data_dir)
    assert findings.count() <= 0.01 * read(spark, data_dir, "batch_audit").count()


def test_fuzzy_matching_returns_one_row_per_listing(spark, data_dir):
    listings = (
        read(spark, data_dir, "platform_tickets")
        .select("platform", "listing_id")
        .dropna()
        .distinct()
    )
    assert_rows(
        platforms.fuzzy_event_matching(spark, data_dir).select(
            "platform", "listing_id"
        ),
        listings,
    )


def test_fuzzy_matching_resolves_corrupted_event_names(spark):
    """The listings are made up for the test, from real names with one typo, a suffix or both."""
    tickets = read(spark, get_test_data_dir("sf0.1"), "fact_tickets")
    rng = random.Random(0)
    events = sorted(
        tickets.select("event_id", trim("event_name"), "venue")
        .dropna()
        .distinct()
        .collect()
    )
    listings, expected = [], []
    for index, (event_id, name, venue) in enumerate(events):
        typo = rng.choice(
            [name[:2] + name[3:], f"{name[:2]}ß{name[2:]}", f"{name[:2]}ß{name[3:]}"]
        )
        titles = {"exact": f" {name}", "suffix": f"{name} (Late Show)"}
        titles |= {"misspelt": typo, "misspelt_with_suffix": f"{typo} | Live"}
        match_kind = rng.choice([*titles, "unmatched"])
        title = titles.get(match_kind, f"Not {name}")
        listings.append(
            {
                "platform": "other",
                "listing_id": str(index),
                "title": title,
                "place": venue,
            }
        )
        expected.append(
            (str(index), event_id if match_kind in titles else None, match_kind)
        )
    matches = identity.match_listings(
        tickets, make_df(spark, "platform_tickets", listings)
    )
    assert_rows(matches.select("listing_id", "event_id", "match_kind"), expected)
