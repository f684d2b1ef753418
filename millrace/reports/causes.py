"""Dead-letter backlog analysis: root causes, remedies, error message templates and samples."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, sha2

from millrace.batch.recovery import STORED_TEXT
from millrace.functions import sql, times
from millrace.functions.coercion import UNKNOWN_FIELD
from millrace.operators.conform import OK, validate_by_topic
from millrace.operators.dead_letters import parse_errors
from millrace.operators.parsing import PARSE_ERROR_PREFIX
from millrace.operators.salvage import repair_payloads, unwrap_payloads
from millrace.operators.skew import join_lookup
from millrace.schema import Schema
from millrace.session import materialize, materialize_and_count

WILDCARD = "<*>"

_QUOTED = r'"(?:[^"\\]++|\\.)*+"?'
_JSON_RUN = rf"[\[{{](?:\s*+(?:{_QUOTED}|[\[\]{{}}:,]|[-+.0-9][-+.0-9eE]*+|(?:true|false|null)\b))*+"
_BRACKETED = r'\[[^\[\]"]*+\]|\{[^{}"]*+\}|<[^<>]*+>'
# Parts of an error message that are always treated as variable data: the payload quoted by a parse error,
# bracketed text, JSON fragments, quoted names and tokens containing a digit.
_VARIABLE_PARTS = rf"(?s)(?<=\A{PARSE_ERROR_PREFIX}).+|(?<!\S)(?:{_BRACKETED}|{_JSON_RUN})|{_QUOTED}|(?<!\S)[^\s0-9]*+[0-9]\S*+"


def summarize_root_causes(backlog_df: DataFrame) -> DataFrame:
    """Summarize failures by topic and innermost stack trace exception, using the latest failure as the example."""
    # Prefix the first line with "Caused by: " too, so the root cause always follows the last marker.
    prefixed_trace = (
        r"concat('\nCaused by: ', regexp_replace(stacktrace, '\\ACaused by: ', ''))"
    )
    innermost_cause = rf"substring_index({prefixed_trace}, '\nCaused by: ', -1)"
    cause_line = (
        rf"regexp_replace(substring_index({innermost_cause}, '\n', 1), '\r\\z', '')"
    )
    failures_df = backlog_df.selectExpr(
        "topic",
        f"substring_index({cause_line}, ':', 1) AS root_cause",
        "unhex(sha2(payload_bytes, 256)) AS digest",
        "error_time",
        "error_id",
    )
    return failures_df.groupBy("topic", "root_cause").agg(
        expr("count(1) AS failures"),
        expr("count(DISTINCT digest) AS distinct_payloads"),
        expr("min(error_time) AS first_seen"),
        expr("max(error_time) AS last_seen"),
        expr("max_by(error_id, struct(error_time, ~error_id)) AS example_id"),
    )


def summarize_remedies(
    backlog_df: DataFrame, schemas: Mapping[str, Schema]
) -> DataFrame:
    """Count the dead letters each ``remedy`` would recover per topic, to show which recovery job to run.

    ``replay`` payloads are valid as is, ``repair`` and ``unwrap`` payloads are valid after that step,
    ``widen`` payloads fail only on unknown fields, and ``none`` payloads must be fixed by the sender.
    """
    payloads_df = backlog_df.selectExpr(
        "topic", "error_id", "error_time", f"{STORED_TEXT} AS payload"
    )
    recovered_df = unwrap_payloads(repair_payloads(payloads_df)).selectExpr(
        "*", "coalesce(repaired_text, inner_text) AS best"
    )
    remedy_expr = f"""CASE
        WHEN outcome = '{OK}' THEN if(unparseable, if(layers > 0, 'unwrap', 'repair'), 'replay')
        WHEN unparseable OR outcome != '{UNKNOWN_FIELD}' THEN 'none'
        WHEN forall(violations, violation -> startswith(violation, '{UNKNOWN_FIELD}')) THEN 'widen'
        ELSE 'none' END AS remedy"""
    by_remedy = validate_by_topic(recovered_df, schemas, "best").groupBy(
        "topic", expr(remedy_expr)
    )
    return by_remedy.agg(
        expr("count(1) AS dead_letters"),
        expr("min(error_time) AS oldest"),
        expr("min(error_id) AS example_id"),
    )


def sample_by_week(backlog_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of up to ``size`` rows per topic and week.

    Rows are ordered by a seeded hash of their id, so the sample is independent of input partitioning.
    Spark applies the limit within each task first, so only the selected rows' payloads are shuffled.
    """
    week_expr = f"trunc({times.to_utc_date('error_time')}, 'week') AS week_start"
    errors_df = backlog_df.selectExpr(
        "topic", week_expr, "error_id", "payload_string", "error_message"
    )
    rank_expr = f"row_number() OVER (PARTITION BY topic, week_start ORDER BY xxhash64({seed}L, error_id), error_id) AS slot"
    group_sizes_df = errors_df.groupBy("topic", "week_start").agg(
        expr("count(1) AS group_size")
    )
    sampled_df = (
        errors_df.selectExpr("*", rank_expr)
        .filter(f"slot <= {size}")
        .join(group_sizes_df, ["topic", "week_start"])
    )
    return sampled_df.select(
        "topic",
        "week_start",
        "slot",
        "group_size",
        "error_id",
        "payload_string",
        "error_message",
    )


def cluster_by_template(
    backlog_df: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Cluster dead letters by templates mined from their error messages.

    Variable data is masked and messages are initially clustered by first token. A template keeps a token
    if most of the cluster's patterns (distinct token sequences) have it at that position; other tokens
    become ``WILDCARD``. Clusters are then split by template until convergence, which lets minority
    patterns recover their own tokens. Clusters never merge, so the loop always terminates, and each
    pattern ends up retaining most of its tokens.
    ``is_new`` flags templates first seen within ``lookback`` of the latest dead letter.
    """
    patterns_df = materialize(
        _aggregate_failures(_tokenize_errors(backlog_df), "words")
    )
    patterns_df = patterns_df.selectExpr(
        "*", "'' AS cluster", "coalesce(get(words, 0), '') AS template"
    )
    changed = True
    while changed:
        patterns_df, changed = materialize_and_count(
            _refine_templates(patterns_df), "template != earlier"
        )
    latest_error_time = patterns_df.select(F.max("last_seen")).scalar()
    return _aggregate_failures(patterns_df, "template").withColumn(
        "is_new", col("first_seen") > latest_error_time - lit(lookback)
    )


def _tokenize_errors(backlog_df: DataFrame) -> DataFrame:
    """Mask and tokenize each error message. For JSON errors, only ``reason`` and ``message`` are used."""
    error_details = f"transform({parse_errors('error_message')}, error -> concat_ws(': ', error.reason, error.message))"
    error_text = f"coalesce(array_join({error_details}, '; '), error_message, '')"
    masked_text = (
        f"regexp_replace({error_text}, {sql.text(_VARIABLE_PARTS)}, '{WILDCARD}')"
    )
    return backlog_df.selectExpr(
        rf"regexp_extract_all({masked_text}, '\\S+', 0) AS words",
        "1L AS failures",
        "error_time AS first_seen",
        "error_time AS last_seen",
        "error_id AS example_id",
    )


def _aggregate_failures(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("failures").alias("failures"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example_id").alias("example_id"),
    )


def _refine_templates(patterns_df: DataFrame) -> DataFrame:
    """Assign each pattern a template built from the tokens it shares with the majority of its cluster."""
    column_updates = {
        "cluster": sha2(concat("cluster", "template"), 256),
        "earlier": col("template"),
    }
    clustered_df = patterns_df.withColumns(column_updates).drop("template")
    cluster_sizes_df = clustered_df.groupBy("cluster").agg(expr("count(1) AS wordings"))
    tokens_df = clustered_df.selectExpr("cluster", "posexplode(words) AS (place, word)")
    token_counts_df = tokens_df.groupBy("cluster", "place", "word").count()
    top_tokens_df = (
        token_counts_df.groupBy("cluster", "place")
        .agg(expr("max(struct(count, word)) AS leader"))
        .join(cluster_sizes_df, "cluster")
    )
    # Only one token per position remains, so the collected list is bounded by the cluster's longest message.
    majority_token = (
        "struct(place, if(2 * leader.count > wordings, leader.word, NULL) AS word)"
    )
    consensus_df = top_tokens_df.groupBy("cluster").agg(
        expr(f"sort_array(collect_list({majority_token})).word AS agreed")
    )
    shared_tokens = f"transform(words, (word, place) -> if(word = agreed[place], word, '{WILDCARD}'))"
    masked_df = join_lookup(clustered_df, consensus_df, ["cluster"], "left").selectExpr(
        "* EXCEPT (agreed)", f"{shared_tokens} AS shared"
    )
    # A pattern that would lose at least half its tokens keeps its first mismatched token,
    # so it splits into a new cluster with the patterns that share that token.
    is_outlier = f"2 * size(array_remove(shared, '{WILDCARD}')) <= size(array_remove(words, '{WILDCARD}'))"
    first_mismatch = (
        "array_position(zip_with(words, shared, (word, kept) -> word = kept), false)"
    )
    outlier_tokens = (
        "transform(shared, (kept, place) -> if(place < _departs, words[place], kept))"
    )
    raw_template = f"array_join(if({is_outlier}, {sql.bind('_departs', first_mismatch, outlier_tokens)}, shared), ' ')"
    template_expr = rf"regexp_replace({raw_template}, '<\\*>(?: <\\*>)++', '{WILDCARD}') AS template"
    return masked_df.selectExpr("* EXCEPT (shared)", template_expr)
