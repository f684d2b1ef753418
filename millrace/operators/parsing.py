"""Parse JSON strings into schemaless rows, stored in the VARIANT column ``row``."""

from pyspark.sql import DataFrame

from millrace.functions import json_text, sql
from millrace.operators.envelopes import mark_failures, wrap_messages
from millrace.session import allow_duplicate_keys

PARSE_ERROR_PREFIX = "Failed to serialize json to table row: "

_PARSER_LIMIT_ERROR = (
    f"Spark's parser takes no key of over {json_text.MAX_KEY_CHARACTERS:,} characters "
    f"and no string of over {json_text.MAX_STRING_CHARACTERS:,}"
)


def parse_error_message(text: str) -> str:
    return f"concat('{PARSE_ERROR_PREFIX}', coalesce({text}, ''))"


def parse_error_trace(text: str) -> str:
    """Build SQL for a trace naming the stage and error type, since Spark's parser exposes no exception."""
    is_blank = sql.matches(text, r"\s*")
    object_start_pattern = sql.text(r"\A\s*\{")
    return f"""concat('parse_json: ', CASE
        WHEN {text} IS NULL THEN 'there is no payload'
        WHEN {is_blank} THEN 'the payload is blank'
        WHEN NOT {text} RLIKE {object_start_pattern} THEN 'the payload does not start with a JSON object'
        WHEN {json_text.exceeds_parser_limits(text)} THEN {sql.text(_PARSER_LIMIT_ERROR)}
        ELSE 'the object is cut off or malformed' END)"""


def parse_texts(df: DataFrame, text_col: str = "payload") -> DataFrame:
    """Parse ``text_col`` into ``row``, which is null if the text does not start with a strict JSON object."""
    allow_duplicate_keys(df.sparkSession)
    return df.selectExpr(
        "*", f"{sql.evaluate_once(json_text.parse_object(sql.name(text_col)))} AS row"
    )


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse each current payload. The error columns reflect this stage only; earlier errors are overwritten."""
    return mark_failures(
        parse_texts(envelopes),
        "row IS NULL",
        parse_error_message("payload"),
        parse_error_trace("payload"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Wrap raw messages in envelopes and parse them."""
    return parse_envelopes(wrap_messages(messages))
