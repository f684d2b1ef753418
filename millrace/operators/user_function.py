"""Transform payloads with a user-defined function, capturing errors per record."""

import traceback
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, isnull

from millrace.functions import sql

# A string-to-string Python function, or a SQL expression over ``payload``, which is much faster.
UserFunction = Callable[[str | None], str] | str

_RESULT_COLUMNS = ("payload", "error_message", "stacktrace")


def apply_user_function(
    envelopes: DataFrame, function: UserFunction | None
) -> DataFrame:
    """Replace each text payload with the function's result. This is a no-op if ``function`` is None.

    If a call raises or returns a non-string, only that envelope fails: its payload becomes null and
    the error columns record the cause. A SQL expression signals failure by returning null, so it should
    use ``try_`` functions. Envelopes that have already failed pass through unchanged.
    """
    if function is None:
        return envelopes
    result_struct = (
        _apply_sql_expression(function)
        if isinstance(function, str)
        else _apply_python_udf(function)
    )
    result_cols = {
        name: expr(f"if(error_message IS NULL, _call.{name}, {name})")
        for name in _RESULT_COLUMNS
    }
    return (
        envelopes.withColumn("_call", result_struct)
        .withColumns(result_cols)
        .drop("_call")
    )


def _apply_sql_expression(expression: str) -> Column:
    error = "if(_result IS NULL, 'the expression gave null', NULL)"
    result_fields = dict(
        zip(
            _RESULT_COLUMNS,
            ("_result", error, f"concat('user_function: ', {error})"),
            strict=True,
        )
    )
    return expr(
        sql.evaluate_once(
            sql.bind("_result", f"string({expression})", sql.struct(result_fields))
        )
    )


def _apply_python_udf(function: Callable[[str | None], str]) -> Column:
    """Return a struct column with each call's result or error. Payloads are sent to Python in Arrow batches."""
    result_type = pa.struct([(name, pa.string()) for name in _RESULT_COLUMNS])

    def try_transform(payload: str | None) -> tuple[bytes | None, ...]:
        try:
            result = function(payload)
            if not isinstance(result, str):
                raise TypeError(
                    f"the function returned {type(result).__name__}, not text"
                )
            return result.encode(), None, None
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            return (
                None,
                message.encode(errors="replace"),
                traceback.format_exc().encode(errors="replace"),
            )

    @arrow_udf(", ".join(f"{name} string" for name in _RESULT_COLUMNS))
    def transform_batch(payloads: pa.Array, valid_mask: pa.Array) -> pa.Array:
        pairs = zip(payloads.to_pylist(), valid_mask.to_pylist(), strict=True)
        return pa.array(
            [
                try_transform(payload) if is_valid else None
                for payload, is_valid in pairs
            ],
            result_type,
        )

    # Spark may re-evaluate a deterministic UDF for each filter on its result.
    return transform_batch.asNondeterministic()("payload", isnull("error_message"))
