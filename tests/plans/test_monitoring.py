from collections import Counter
from datetime import timedelta

from millrace.plans import monitoring
from tests.support.frames import assert_same_rows, collect_rows
from tests.support.inputs import TOPIC_SCHEMAS, group_by, truncate_to_hour


def test_hourly_counters_match_batch_aggregation(data):
    expected = []
    for key, group in group_by(
        data.deliveries(*TOPIC_SCHEMAS),
        lambda d: (d.topic, truncate_to_hour(d.event_time)),
    ).items():
        loaded_count = sum(d.ok for d in group)
        parse_error_count = sum(d.outcome == "parse_error" for d in group)
        max_payload_bytes = max(len(d.payload or b"") for d in group)
        expected.append(
            (
                *key,
                loaded_count,
                parse_error_count,
                len(group) - loaded_count - parse_error_count,
                max_payload_bytes,
            )
        )
    assert_same_rows(data.run(monitoring.stream_hourly_counters), expected)


def test_alerts_fire_for_sliding_windows_that_reach_error_rate_threshold(data):
    delivery_counts = Counter()
    failure_counts = Counter()
    for d in data.deliveries(*TOPIC_SCHEMAS):
        for hour_offset in range(3):
            window = d.topic, truncate_to_hour(d.event_time) - timedelta(
                hours=hour_offset
            )
            delivery_counts[window] += 1
            failure_counts[window] += not d.ok
    expected = [
        (*window, total, failure_counts[window], failure_counts[window] / total)
        for window, total in delivery_counts.items()
        if total >= 5 and 2 * failure_counts[window] >= total
    ]
    assert_same_rows(data.run(monitoring.stream_error_rate_alerts), expected)


def test_failure_bursts_use_thirty_minute_session_gap(data):
    failures = sorted(
        (d for d in data.deliveries(*TOPIC_SCHEMAS) if not d.ok),
        key=lambda d: d.event_time,
    )
    bursts = []
    for first, *rest in group_by(failures, lambda d: d.ordering_key).values():
        bursts.append([first])
        for d in rest:
            if d.event_time - bursts[-1][-1].event_time > timedelta(minutes=30):
                bursts.append([])
            bursts[-1].append(d)
    expected = []
    for burst in bursts:
        parse_error_count = sum(d.outcome == "parse_error" for d in burst)
        expected.append(
            (
                burst[0].ordering_key,
                burst[0].event_time,
                burst[-1].event_time,
                len(burst),
                parse_error_count,
            )
        )
    assert_same_rows(data.run(monitoring.stream_failure_bursts), expected)


def test_failures_are_matched_to_first_successful_retry_within_six_hours(data):
    messages = data.messages(*TOPIC_SCHEMAS)
    retries = group_by((d for d in messages if d.ok), lambda d: (d.topic, d.retry_of))

    def to_expected_row(failure):
        retries_in_window = [
            (retry.event_time, retry.message_id)
            for retry in retries.get((failure.topic, str(failure.message_id)), [])
            if timedelta(0)
            <= retry.event_time - failure.event_time
            <= timedelta(hours=6)
        ]
        recovered_at, retry_id = min(retries_in_window, default=(None, None))
        return (
            failure.topic,
            failure.message_id,
            failure.event_time,
            retry_id,
            recovered_at,
        )

    assert_same_rows(
        data.run(monitoring.stream_unrecovered_failures),
        [to_expected_row(d) for d in messages if not d.ok],
    )


def test_hot_sender_estimates_are_within_error_bounds(data):
    exact_counts = Counter(
        (d.topic, d.ordering_key)
        for d in data.deliveries()
        if d.ordering_key is not None
    )
    topic_totals = Counter(topic for topic, _ in exact_counts.elements())
    hot_senders = {
        (row["topic"], row["ordering_key"]): row
        for row in collect_rows(data.run(monitoring.approx_hot_senders))
    }
    assert hot_senders.keys() >= {
        sender
        for sender, count in exact_counts.items()
        if count > 0.02 * topic_totals[sender[0]]
    }
    for sender, row in hot_senders.items():
        assert row["topic_deliveries"] == topic_totals[sender[0]]
        assert exact_counts[sender] >= 0.01 * row["topic_deliveries"]
        assert (
            abs(row["estimated_deliveries"] - exact_counts[sender])
            <= 0.001 * row["topic_deliveries"]
        )
