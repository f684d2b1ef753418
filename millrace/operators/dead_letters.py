"""Format failed records for dead-letter tables and error topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions import rendering, sql, times
from millrace.functions.coercion import MISSING_REQUIRED, UNKNOWN_FIELD
from millrace.operators.conform import OK, PARSE_ERROR, outcome_from_reasons
from millrace.operators.envelopes import wrap_texts
from millrace.operators.parsing import parse_error_message, parse_error_trace
from millrace.schema import Field, Schema

DEAD_LETTER_SCHEMA = Schema.from_json("""[
      {"name": "timestamp", "type": "TIMESTAMP", "mode": "REQUIRED"},
      {"name": "payloadString", "type": "STRING"},
      {"name": "payloadBytes", "type": "BYTES"},
      {"name": "attributes", "type": "RECORD", "mode": "REPEATED",
       "fields": [{"name": "key", "type": "STRING"}, {"name": "value", "type": "STRING"}]},
      {"name": "errorMessage", "type": "STRING"},
      {"name": "stacktrace", "type": "STRING"}
    ]""")

ERRORS_TYPE = "array<struct<reason: string, location: string, message: string>>"

_NO_ATTRIBUTES = "cast(array() AS array<struct<key: string, value: string>>)"


def attribute_records(attributes: str) -> str:
    """Build SQL that converts a map to ``{key, value}`` structs sorted by key, so new keys need no new column."""
    return f"coalesce(sort_array(map_entries({attributes})), {_NO_ATTRIBUTES})"


def message_error_rows(envelopes: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert message envelopes to dead-letter rows, preserving the original bytes."""
    return envelopes.selectExpr(
        *keep_cols, f"{_message_dead_letter_expr()} AS letter"
    ).selectExpr(*keep_cols, "letter.*")


def text_error_rows(envelopes: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert text envelopes to dead-letter rows."""
    return envelopes.selectExpr(
        *keep_cols, f"{_text_dead_letter_expr('original')} AS letter"
    ).selectExpr(*keep_cols, "letter.*")


def build_typed_dead_letters(rejected_df: DataFrame, schema: Schema) -> DataFrame:
    """Convert typed rows and their schema ``violations`` to dead-letter rows with the current timestamp."""
    row_expr = (
        f"struct({', '.join(map(sql.name, rejected_df.drop('violations').columns))})"
    )
    insert_errors_df = rejected_df.selectExpr(
        "current_timestamp() AS event_time",
        f"{rendering.to_json_line(row_expr)} AS row_json",
        f"{violations_to_errors('violations', schema)} AS errors",
    )
    return text_error_rows(wrap_insert_errors(insert_errors_df))


def errors_to_messages(envelopes: DataFrame, *keep_cols: str) -> DataFrame:
    """Build error-topic messages with the original text as payload and the timestamp and error as attributes."""
    attributes = f"map('timestamp', {times.format_failure_timestamp('event_time')}, 'errorMessage', error_message)"
    return envelopes.selectExpr(
        *keep_cols,
        "event_time",
        "cast(original AS binary) AS payload",
        f"map_filter({attributes}, (_key, _value) -> _value IS NOT NULL) AS attributes",
    )


def wrap_insert_errors(insert_errors_df: DataFrame) -> DataFrame:
    """Wrap failed inserts in text envelopes, with ``row_json`` as the text and ``errors`` as a JSON error message."""
    envelopes = wrap_texts(insert_errors_df, "row_json").withColumn(
        "error_message", expr(errors_to_json("errors"))
    )
    return envelopes.drop("row_json", "errors")


def add_failure_details(validated_df: DataFrame, schema: Schema) -> DataFrame:
    """Populate the error columns from each envelope's validation outcome, preserving errors from earlier stages."""
    message = f"""CASE outcome WHEN '{OK}' THEN NULL WHEN '{PARSE_ERROR}' THEN {parse_error_message("payload")}
        ELSE {errors_to_json(violations_to_errors("violations", schema))} END"""
    stacktrace = f"if(outcome = '{PARSE_ERROR}', {parse_error_trace('payload')}, NULL)"
    return validated_df.withColumns(
        {
            "error_message": expr(f"coalesce(error_message, {message})"),
            "stacktrace": expr(f"coalesce(stacktrace, {stacktrace})"),
        }
    )


def ingest_dead_letter_expr() -> str:
    """Build SQL for the dead-letter struct of a message envelope with failure details; null if its outcome is ok.

    Unparseable messages are stored as received. For rejected messages, the rejected row's JSON is stored.
    """
    return f"""CASE outcome WHEN '{OK}' THEN NULL WHEN '{PARSE_ERROR}' THEN {_message_dead_letter_expr()}
        ELSE {_text_dead_letter_expr("row_json")} END"""


def violations_to_errors(violations: str, schema: Schema) -> str:
    """Build SQL that converts ``reason:path`` pairs to structs of reason, location and message."""
    expected_types = {
        path: _describe_expected_type(field) for path, field in schema.paths()
    }
    expected_type_expr = f"map({', '.join(sql.string_literals(entry) for entry in expected_types.items())})[_pair[1]]"
    message = f"""CASE _pair[0] WHEN '{UNKNOWN_FIELD}' THEN 'the schema has no such field'
        WHEN '{MISSING_REQUIRED}' THEN 'a value is required' ELSE concat('expected ', {expected_type_expr}) END"""
    error = sql.struct(
        {"reason": "_pair[0]", "location": "_pair[1]", "message": message}
    )
    return f"transform(transform({violations}, _violation -> split(_violation, ':', 2)), _pair -> {error})"


def errors_to_json(errors: str) -> str:
    """Build SQL that serializes an array of errors as ``{"errors": [...]}``."""
    return rendering.to_json_line(
        sql.struct({"errors": f"coalesce(array_compact({errors}), array())"})
    )


def parse_errors(message: str) -> str:
    """Build SQL that parses the errors array from a stored error message; null for free text."""
    return f"from_json({message}, 'errors {ERRORS_TYPE}').errors"


def extract_violations(message: str) -> str:
    """Build SQL that extracts sorted ``reason:path`` pairs from a stored error message; null for free text."""
    return f"sort_array(transform({parse_errors(message)}, _error -> concat(_error.reason, ':', _error.location)))"


def extract_outcome(message: str) -> str:
    """Build SQL that derives the outcome from a stored error message."""
    return sql.bind(
        "_reasons",
        f"{parse_errors(message)}.reason",
        outcome_from_reasons("_reasons", sql.text(PARSE_ERROR)),
    )


def _describe_expected_type(field: Field) -> str:
    item_type = (
        f"{field.type} that fits {field.stored_as.simpleString()}"
        if field.stored_as
        else field.type
    )
    return f"a list of {item_type}" if field.repeated else item_type


def _message_dead_letter_expr() -> str:
    return _dead_letter_expr(
        sql.decode_utf8("original.payload"),
        "original.payload",
        attribute_records("original.attributes"),
    )


def _text_dead_letter_expr(text: str) -> str:
    return _dead_letter_expr(text, f"cast({text} AS binary)", _NO_ATTRIBUTES)


def _dead_letter_expr(payload_text: str, payload_bytes: str, attributes: str) -> str:
    values = (
        times.floor_to("event_time", times.MILLISECOND),
        payload_text,
        payload_bytes,
        attributes,
        "error_message",
        "stacktrace",
    )
    return sql.struct(dict(zip(DEAD_LETTER_SCHEMA.names, values, strict=True)))
