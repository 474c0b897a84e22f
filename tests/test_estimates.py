"""Tests validating estimates, samples and models against exact values and held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

from keyrelay.functions.times import HOUR, WEEK
from keyrelay.jobs import capacity
from keyrelay.jobs.registrations import sample_alarm_histories
from keyrelay.plans.activity import (
    forecast_load,
    score_quick_deletes,
    detect_unusual_bursts,
)
from keyrelay.plans.registrations import sample_histories
from tests.models import channel, fields, filter_keyed_records, position
from tests.support import (
    START,
    assert_same_rows,
    make_log_df,
    make_record,
    registration,
    collect_rows,
    parse_log_shorthand,
)


def area_under_curve(labels: list[bool], scores: list[float]) -> float:
    negatives = sorted(score for label, score in zip(labels, scores) if not label)
    return fmean(
        (bisect_left(negatives, score) + bisect_right(negatives, score))
        / 2
        / len(negatives)
        for label, score in zip(labels, scores)
        if label
    )


def test_hot_keys_are_counted_exactly(spark, dataset):
    rows = dataset.rows("registrations")
    counts = Counter(("alarm", row["alarm"]) for row in rows)
    starts = (row for row in rows if channel(row) is not None)
    counts.update(("channel", fields(row["registration"])["pv"]) for row in starts)
    expected = [
        {"key_type": key_type, "key_text": key_text, "estimated_rows": count}
        for (key_type, key_text), count in counts.items()
        if key_text is not None and count >= 0.0015 * len(rows)
    ]
    assert_same_rows(capacity.hot_keys(spark, dataset.path), expected)


def test_state_growth_is_within_five_percent(spark, dataset):
    starts = [
        row
        for row in filter_keyed_records(dataset.records("registrations"))
        if channel(row) is not None
    ]
    estimates = collect_rows(capacity.approx_state_growth(spark, dataset.path))
    assert sorted(e["log_day"] for e in estimates) == sorted(
        {s["log_time"].date() for s in starts}
    )
    for estimate in estimates:
        starts_to_date = [
            start for start in starts if start["log_time"].date() <= estimate["log_day"]
        ]
        exact_counts = {
            "state_entries": len(
                {(start["log_partition"], start["alarm"]) for start in starts_to_date}
            ),
            "channels": len({channel(start) for start in starts_to_date}),
        }
        for metric, exact_count in exact_counts.items():
            assert abs(estimate[metric] - exact_count) <= max(2, 0.05 * exact_count)


def test_tombstone_age_quantiles_are_within_rank_tolerance(spark, dataset):
    last_start_by_key = {}
    ages_by_action = defaultdict(list)
    for row in filter_keyed_records(dataset.records("registrations")):
        key = row["log_partition"], row["alarm"]
        if channel(row) is not None:
            last_start_by_key[key] = row
        elif row["registration"] is None and key in last_start_by_key:
            age = (row["log_time"] - last_start_by_key[key]["log_time"]) // timedelta(
                milliseconds=1
            )
            action = last_start_by_key[key]["registration"]["action"]
            ages_by_action["(none)" if action is None else action].append(max(age, 0))

    result = collect_rows(capacity.tombstone_age_quantiles(spark, dataset.path))
    assert {r["action"]: r["tombstones"] for r in result} == {
        a: len(v) for a, v in ages_by_action.items()
    }
    for row in result:
        sorted_ages = sorted(ages_by_action[row["action"]])
        for column, quantile in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            ranks = [
                rank for rank, age in enumerate(sorted_ages, 1) if age == row[column]
            ]
            assert (
                min(abs(r - quantile * len(sorted_ages)) for r in ranks)
                <= 0.005 * len(sorted_ages) + 1
            )


def test_sample_contains_full_histories_for_ten_percent_of_alarms(
    spark, dataset, tmp_path
):
    log = filter_keyed_records(dataset.records("registrations"))
    result = collect_rows(sample_alarm_histories(spark, dataset.path, str(tmp_path)))
    sampled_alarms = {row["alarm"] for row in result}
    all_alarms = {row["alarm"] for row in log}
    assert (
        abs(len(sampled_alarms) - len(all_alarms) / 10)
        <= 1.5 * math.sqrt(len(all_alarms)) + 1
    )
    expected = [row for row in log if row["alarm"] in sampled_alarms]
    assert_same_rows(spark.read.parquet(str(tmp_path / "sample")), expected)
    assert_same_rows(list(map(position, result)), list(map(position, expected)))

    log_subset = log[::3]
    subset_sample_df = sample_histories(make_log_df(spark, log_subset), 0.1)
    assert_same_rows(
        subset_sample_df, [row for row in log_subset if row["alarm"] in sampled_alarms]
    )


def test_forecast_mse_does_not_exceed_weekly_mean_baseline(spark, dataset):
    counts = Counter(
        (
            row["log_partition"],
            row["log_time"].replace(minute=0, second=0, microsecond=0),
        )
        for row in dataset.records("registrations")
    )
    last_hour = max(hour for _, hour in counts)
    expected_keys = {
        (partition, last_hour - n * HOUR) for partition, _ in counts for n in range(168)
    }

    result = collect_rows(capacity.forecast_registration_load(spark, dataset.path))
    assert sorted(
        (row["log_partition"], row["hour_start"]) for row in result
    ) == sorted(expected_keys)
    errors, baseline_errors = [], []
    for row in result:
        partition, hour = row["log_partition"], row["hour_start"]
        assert row["records"] == counts[partition, hour] and row["forecast"] >= 0
        baseline = fmean(counts[partition, hour - n * WEEK] for n in range(1, 8))
        errors.append((row["forecast"] - row["records"]) ** 2)
        baseline_errors.append((baseline - row["records"]) ** 2)
    assert fmean(errors) <= fmean(baseline_errors)


def test_forecast_preserves_partition_seasonality_without_leaking_holdout_week(spark):
    seasonal_load_sql = (
        "if(log_partition = 0, 5000, if(hour % 24 BETWEEN 9 AND 16, 1000, 100))"
    )
    hourly_df = spark.range(2 * 8 * 168).selectExpr(
        "int(id % 2) AS log_partition", "id div 2 AS hour"
    )
    hourly_df = hourly_df.selectExpr(
        "*", f"bigint(if(hour < 7 * 168, {seasonal_load_sql}, 1)) AS records"
    )
    forecast_df = forecast_load(hourly_df, 7).selectExpr(
        "*", "unix_seconds(hour_start) div 3600 AS hour"
    )
    assert forecast_df.where(f"forecast = {seasonal_load_sql}").count() == 2 * 168


def test_quick_delete_auc_meets_historical_rate_baseline(spark, sample):
    log = sample.records("registrations")
    cutoff = max(row["log_time"] for row in log) - 2 * WEEK
    holdout = {}
    training_labels = defaultdict(list)
    next_row_by_key = {}
    for row in reversed(filter_keyed_records(log)):
        key = row["log_partition"], row["alarm"]
        next_row, next_row_by_key[key] = next_row_by_key.get(key), row
        if row["registration"] is None:
            continue
        next_is_delete = next_row is not None and next_row["registration"] is None
        label = next_is_delete and next_row["log_time"] <= row["log_time"] + HOUR
        headers = {header["key"]: header["value"] for header in row["headers"] or []}
        features = row["registration"]["action"], headers.get("producer")
        if row["log_time"] > cutoff:
            holdout[row["log_partition"], row["log_offset"]] = label, features
        else:
            training_labels[features].append(label)

    result = collect_rows(capacity.predict_quick_deletes(spark, sample.path))
    log_positions = [(row["log_partition"], row["log_offset"]) for row in result]
    assert sorted(log_positions) == sorted(holdout)
    labels, holdout_features = zip(
        *(holdout[log_position] for log_position in log_positions)
    )
    assert tuple(row["deleted_soon"] for row in result) == labels
    scores = [row["score"] for row in result]
    assert 0 <= min(scores) and max(scores) <= 1
    baseline_scores = [
        fmean(training_labels[features] or [0]) for features in holdout_features
    ]
    assert (
        area_under_curve(labels, scores)
        >= area_under_curve(labels, baseline_scores) - 0.02
    )


def test_holdout_deletes_do_not_leak_into_quick_delete_scores(spark):
    history = parse_log_shorthand(
        " ".join(f"a{n}=x a{n}=- b{n}=x b{n}=x" for n in range(10))
    )
    holdout_second = 10**7
    recent = [
        make_record(100 + n, f"new{n}", registration("x"), second=holdout_second)
        for n in range(5)
    ]
    deletes = [
        make_record(200 + n, f"new{n}", None, second=holdout_second) for n in range(5)
    ]
    without_deletes_df, with_deletes_df = (
        score_quick_deletes(
            make_log_df(spark, history + recent + extra_records), HOUR, WEEK
        )
        for extra_records in ([], deletes)
    )
    assert [row["deleted_soon"] for row in collect_rows(with_deletes_df)] == [True] * 5
    assert_same_rows(
        without_deletes_df.drop("deleted_soon"), with_deletes_df.drop("deleted_soon")
    )


def test_flags_delete_burst_only_for_user_with_low_delete_rate(spark):
    log = []
    for hour in range(30):
        for user, num_deletes in (
            (b"careful", 20 if hour == 7 else hour % 2),
            (b"cleaner", 20),
        ):
            headers = [{"key": "user", "value": user}]
            for _ in range(num_deletes):
                log.append(
                    make_record(len(log), f"a{len(log)}", None, 0, hour * 3600, headers)
                )
    bursts = collect_rows(
        detect_unusual_bursts(make_log_df(spark, log), timedelta(minutes=10), 3, 0.1)
    )
    actual = [
        (b["user_name"], b["span_start"], b["edit_type"], b["edits"]) for b in bursts
    ]
    assert actual == [("careful", START + 7 * HOUR, "delete", 20)]


def test_detects_move_burst_in_steady_traffic(spark):
    rng = random.Random(0)
    log = []
    channel_by_alarm = Counter()
    for window_index in range(400):
        for user in range(5):
            is_injected_burst = (window_index, user) == (200, 3)
            for alarm in (
                f"{user}-{n}"
                for n in range(30 if window_index == 0 or is_injected_burst else 12)
            ):
                channel_by_alarm[alarm] += is_injected_burst or rng.random() < 0.05 * (
                    1 + user
                )
                is_delete = (
                    not is_injected_burst and window_index > 0 and rng.random() < 0.1
                )
                value = (
                    None if is_delete else registration(f"pv{channel_by_alarm[alarm]}")
                )
                headers = [{"key": "user", "value": f"user{user}".encode()}]
                log.append(
                    make_record(len(log), alarm, value, 0, window_index * 600, headers)
                )
    bursts = collect_rows(
        detect_unusual_bursts(make_log_df(spark, log), timedelta(minutes=10), 3, 0.1)
    )
    actual = {(b["user_name"], b["span_start"], b["edit_type"]) for b in bursts}
    # Allow at most one false positive among the roughly 4,000 other user/window/edit-type groups.
    assert ("user3", START + timedelta(minutes=2000), "move") in actual and len(
        actual
    ) <= 2
