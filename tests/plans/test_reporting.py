import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import localcontext

from millrace.plans import reporting
from tests.support import rules
from tests.support.frames import assert_same_rows, collect_rows
from tests.support.inputs import TOPIC_SCHEMAS, group_by, get_payload_text


def _count_ordering_keys(deliveries):
    return len({d.ordering_key for d in deliveries} - {None})


def test_outcomes_are_aggregated_by_topic_and_day(data):
    expected = []
    groups = group_by(
        data.deliveries(*TOPIC_SCHEMAS),
        lambda d: (d.topic, d.event_time.date(), d.outcome),
    )
    for key, group in groups.items():
        amounts = [
            d.record["amount"]
            for d in group
            if d.ok and d.record.get("amount") is not None
        ]
        with localcontext(prec=60):
            total = sum(amounts) if amounts else None
        expected.append(
            (*key, len(group), sum(len(d.payload or b"") for d in group), total)
        )
    assert_same_rows(data.run(reporting.ingest_outcome_report), expected)


def test_schema_drift_counts_each_message_once_per_violation(data):
    messages_by_violation = defaultdict(list)
    for d in data.messages(*TOPIC_SCHEMAS):
        for violation in d.verdict.violations:
            messages_by_violation[d.topic, *violation.split(":", 1)].append(d)
    expected = []
    for key, group in messages_by_violation.items():
        single_violation_count = sum(len(d.verdict.violations) == 1 for d in group)
        event_times = [d.event_time for d in group]
        expected.append(
            (
                *key,
                len(group),
                single_violation_count,
                _count_ordering_keys(group),
                min(event_times),
                max(event_times),
            )
        )
    assert_same_rows(data.run(reporting.schema_drift_report), expected)


def test_proposed_schemas_are_compared_with_current_schema(data):
    transitions = defaultdict(list)
    for d in data.deliveries("usage"):
        for schema_id in ("usage_v2", "usage_strict"):
            transitions[
                schema_id,
                d.outcome,
                rules.validate_text(d.text, data.schemas[schema_id]).outcome,
            ].append(d)
    expected = [
        (
            *key,
            len(group),
            _count_ordering_keys(group),
            min(d.message_id for d in group),
        )
        for key, group in transitions.items()
    ]
    assert_same_rows(data.run(reporting.schema_change_impact), expected)


def test_senders_are_ranked_by_failure_count(data):
    expected = []
    for topic in TOPIC_SCHEMAS:
        sender_stats = []
        for sender, messages in group_by(
            data.messages(topic), lambda d: d.ordering_key
        ).items():
            failures = Counter(sorted(d.outcome for d in messages if not d.ok))
            if sender is not None and failures:
                sender_stats.append(
                    (
                        sender,
                        len(messages),
                        failures.total(),
                        failures.total() / len(messages),
                        failures.most_common(1)[0][0],
                    )
                )
        sender_stats.sort(key=lambda row: (-row[2], row[0]))
        expected += [
            (topic, rank, *row) for rank, row in enumerate(sender_stats[:20], 1)
        ]
    assert_same_rows(data.run(reporting.top_failing_senders), expected)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(data):
    timestamped_deliveries = [
        d for d in data.deliveries("usage") if d.ok and d.record["seen_at"]
    ]
    by_day = group_by(timestamped_deliveries, lambda d: d.event_time.date())
    actual = collect_rows(data.run(reporting.approx_publish_lag))
    assert sorted(row["publish_day"] for row in actual) == sorted(by_day)
    for row in actual:
        lags = sorted(
            (d.event_time - d.record["seen_at"]) // timedelta(microseconds=1)
            for d in by_day[row["publish_day"]]
        )
        assert row["deliveries"] == len(lags)
        for percentile in (50, 90, 99):
            ranks = range(
                bisect_left(lags, row[f"p{percentile}"]) + 1,
                bisect_right(lags, row[f"p{percentile}"]) + 1,
            )
            assert any(
                abs(rank - percentile / 100 * len(lags)) <= 0.002 * len(lags) + 1
                for rank in ranks
            )


def test_reconciliation_compares_rows_by_value(data):
    source_by_id = group_by(data.sound_lines, lambda row: row["record_id"])
    target_by_id = group_by(data.table("usage_records"), lambda row: row["record_id"])

    def get_status(left, right):
        if not left or not right:
            return "not_loaded" if left else "not_in_source"
        if any(row not in right for row in left) or any(
            row not in left for row in right
        ):
            return "differs"
        return "matches" if len(left) == len(right) else "count_differs"

    cogrouped = {
        key: (source_by_id.get(key, []), target_by_id.get(key, []))
        for key in source_by_id | target_by_id
    }
    expected = [
        (key, len(left), len(right), get_status(left, right))
        for key, (left, right) in cogrouped.items()
    ]
    assert_same_rows(data.run(reporting.reconcile_files_with_table), expected)


def _walk_json_paths(value, path=None):
    if isinstance(value, dict):
        children = [
            (key if path is None else f"{path}.{key}", member)
            for key, member in value.items()
        ]
    else:
        children = (
            [(f"{path}[]", element) for element in value]
            if isinstance(value, list)
            else []
        )
    for child_path, child in children:
        yield child_path, rules.get_json_type(child)
        yield from _walk_json_paths(child, child_path)


def test_field_profile_counts_every_value(data):
    occurrence_counts = Counter()
    delivery_counts = Counter()
    for d in data.deliveries():
        profile_keys = [
            (d.topic, *path_and_type)
            for path_and_type in _walk_json_paths(rules.parse(d.text))
        ]
        occurrence_counts.update(profile_keys)
        delivery_counts.update(set(profile_keys))
    assert_same_rows(
        data.run(reporting.payload_field_profile),
        [(*key, n, delivery_counts[key]) for key, n in occurrence_counts.items()],
    )


def test_cardinality_estimates_are_within_tolerance(data):
    values_by_field = defaultdict(list)
    for d in data.deliveries():
        for origin, fields in (
            ("attribute", d.attributes or []),
            ("payload", (rules.parse(d.text) or {}).items()),
        ):
            for name, value in fields:
                if isinstance(value, str):
                    values_by_field[d.topic, origin, name].append(value)
    actual = collect_rows(data.run(reporting.approx_field_cardinality))
    assert len(actual) == len(values_by_field)
    for row in actual:
        field_values = values_by_field[row["topic"], row["origin"], row["field_name"]]
        assert 1 <= row["distinct_values"] <= row["value_count"] == len(field_values)
        assert abs(row["distinct_values"] - len(set(field_values))) <= max(
            2, 0.05 * len(set(field_values))
        )


def _infer_expected_fields(records, prefix=""):
    for key in {key for record in records for key in record}:
        values = [record[key] for record in records if record.get(key) is not None]
        non_array_values = [value for value in values if not isinstance(value, list)]
        items = non_array_values + [
            item
            for value in values
            if isinstance(value, list)
            for item in value
            if item is not None
        ]
        json_types = set(map(rules.get_json_type, items))
        if json_types == {"number"}:
            field_type = (
                "INTEGER"
                if all(-(2**63) <= item < 2**63 and item == int(item) for item in items)
                else "FLOAT"
            )
        elif json_types & {"object", "array"}:
            field_type = "RECORD" if json_types == {"object"} else "CONFLICT"
        else:
            field_type = "BOOLEAN" if json_types == {"boolean"} else "STRING"
        if len(non_array_values) < len(values):
            mode = "CONFLICT" if non_array_values else "REPEATED"
        else:
            mode = "REQUIRED" if len(values) == len(records) else "NULLABLE"
        yield prefix + key, field_type, mode
        yield from _infer_expected_fields(
            [item for item in items if isinstance(item, dict)], f"{prefix}{key}."
        )


def test_inferred_types_and_modes_fit_all_values(data):
    records = [
        row
        for d in data.deliveries("sandbox")
        if (row := rules.parse(d.text)) is not None
    ]
    assert_same_rows(
        data.run(reporting.infer_payload_schema), _infer_expected_fields(records)
    )


def test_dead_letters_are_grouped_by_first_successful_remedy(data):
    def get_topic_and_remedy(dead_letter):
        text = get_payload_text(dead_letter)
        schema = data.schemas[TOPIC_SCHEMAS[dead_letter["topic"]]]
        candidates = {
            "replay": text,
            "repair": rules.repair_json(text or "")[1],
            "unwrap": rules.unwrap_json_strings(text)[1],
        }
        reasons = {
            violation.partition(":")[0]
            for violation in rules.validate_text(text, schema).violations
        }
        successful_remedies = (
            name
            for name, candidate in candidates.items()
            if rules.validate_text(candidate, schema).ok
        )
        return dead_letter["topic"], next(
            successful_remedies, "widen" if reasons == {"unknown_field"} else "none"
        )

    dead_letters = [
        row for row in data.table("error_records") if row["topic"] in TOPIC_SCHEMAS
    ]
    expected = [
        (
            *key,
            len(group),
            min(row["error_time"] for row in group),
            min(row["error_id"] for row in group),
        )
        for key, group in group_by(dead_letters, get_topic_and_remedy).items()
    ]
    assert_same_rows(data.run(reporting.dead_letter_remedies), expected)


def test_each_dead_letter_belongs_to_one_template_cluster(data):
    clusters = collect_rows(data.run(reporting.error_template_clusters))
    assert sum(row["failures"] for row in clusters) == len(data.table("error_records"))
    assert len({row["template"] for row in clusters}) == len(clusters) <= 40
    errors = {
        row["error_id"]: row["error_message"] or ""
        for row in data.table("error_records")
    }
    first_word_counts = Counter(
        error.split()[0] for error in errors.values() if re.match("[A-Za-z]+ ", error)
    )
    for word, failure_count in first_word_counts.items():
        assert (
            sum(
                row["failures"]
                for row in clusters
                if row["template"].startswith(f"{word} ")
            )
            == failure_count
        )
    for row in clusters:
        literal_tokens = row["template"].replace("<*>", " ").split()
        assert all(
            token.strip(":;") in errors[row["example_id"]] for token in literal_tokens
        )


def test_samples_up_to_ten_dead_letters_per_topic_and_week(data):
    def get_topic_and_week(dead_letter):
        day = dead_letter["error_time"].date()
        return dead_letter["topic"], day - timedelta(day.weekday())

    strata = group_by(data.table("error_records"), get_topic_and_week)
    samples = group_by(
        collect_rows(data.run(reporting.sample_dead_letters)),
        lambda row: (row["topic"], row["week_start"]),
    )
    assert samples.keys() == strata.keys()
    for key, sample in samples.items():
        distinct_rows = {
            (row["error_id"], row["payload_string"], row["error_message"])
            for row in sample
        }
        assert sorted(row["slot"] for row in sample) == list(
            range(1, min(10, len(strata[key])) + 1)
        )
        assert {row["group_size"] for row in sample} == {len(strata[key])}
        assert len(distinct_rows) == len(sample)
        assert distinct_rows <= {
            (row["error_id"], row["payload_string"], row["error_message"])
            for row in strata[key]
        }


def test_triage_predicts_held_out_labels(data):
    labels = {row["error_id"]: row["cause"] for row in data.table("triage_labels")}

    def assign_split(dead_letter):
        if dead_letter["error_id"] not in labels:
            return "unlabelled"
        return (
            "train" if dead_letter["error_time"] < reporting.TRAINED_BEFORE else "test"
        )

    actual = collect_rows(data.run(reporting.triage_dead_letters))
    expected = [
        (dead_letter["error_id"], assign_split(dead_letter))
        for dead_letter in data.table("error_records")
    ]
    assert sorted((row["error_id"], row["split"]) for row in actual) == sorted(expected)
    train_rows, test_rows = (
        [row for row in actual if row["split"] == name] for name in ("train", "test")
    )
    assert {row["predicted_cause"] for row in actual} <= {
        labels[row["error_id"]] for row in train_rows
    }
    assert all(0 <= row["confidence"] <= 1 for row in actual)
    if len(train_rows) >= 200 and len(test_rows) >= 50:
        assert sum(
            row["predicted_cause"] == labels[row["error_id"]] for row in test_rows
        ) >= 0.7 * len(test_rows)
