"""Retry chain analysis: trace republished messages back to their first attempt."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.operators.skew import join_lookup
from millrace.session import materialize, materialize_and_count

_MESSAGE_KEY = ["topic", "message_id"]
_ANCESTOR_KEY = ["topic", "ancestor"]


def extract_retry_parent_id(attributes: str) -> str:
    """Return a SQL expression for the id in the ``retry_of`` attribute, null unless it is a canonical decimal integer."""
    retry_of = f"{attributes}['retry_of']"
    return f"if(string(try_cast({retry_of} AS bigint)) = {retry_of}, try_cast({retry_of} AS bigint), NULL)"


def find_chain_roots(deliveries_df: DataFrame) -> DataFrame:
    """Return each message's ``root_id``, ``depth`` and ``family_size``, or nulls if its ancestry contains a cycle."""
    messages_df = materialize(
        deliveries_df.selectExpr(
            *_MESSAGE_KEY, f"{extract_retry_parent_id('attributes')} AS ancestor"
        ).distinct()
    )
    known_ids_df = messages_df.selectExpr("topic", "message_id AS ancestor")
    links_df, link_count = _resolve_roots(
        join_lookup(
            messages_df.filter("ancestor IS NOT NULL"),
            known_ids_df,
            _ANCESTOR_KEY,
            "left_semi",
        )
    )
    resolved_df = links_df.filter("at_root")
    family_sizes_df = resolved_df.groupBy(*_ANCESTOR_KEY).agg(
        expr("count(1) + 1 AS family_size")
    )
    descendants_df = join_lookup(
        resolved_df, family_sizes_df, _ANCESTOR_KEY, row_count=link_count
    ).selectExpr(*_MESSAGE_KEY, "ancestor AS root_id", "depth", "family_size")
    roots_df = (
        messages_df.join(links_df, _MESSAGE_KEY, "left_anti")
        .join(
            family_sizes_df.withColumnRenamed("ancestor", "message_id"),
            _MESSAGE_KEY,
            "left",
        )
        .selectExpr(
            *_MESSAGE_KEY,
            "message_id AS root_id",
            "0L AS depth",
            "coalesce(family_size, 1) AS family_size",
        )
    )
    cyclic_df = links_df.filter("NOT at_root").select(*_MESSAGE_KEY)
    return roots_df.unionByName(descendants_df).unionByName(
        cyclic_df, allowMissingColumns=True
    )


def _resolve_roots(parents_df: DataFrame) -> tuple[DataFrame, int]:
    """Resolve each message's root by pointer doubling and return the links and their count.

    Each iteration doubles the distance spanned by unresolved links, so a chain of length n takes about
    log2(n) iterations, and only unresolved links are rematerialized. If any unresolved link can reach a
    root, at least one resolves in the next iteration, so no progress means that only cycles remain.
    """
    initial_links_df = parents_df.selectExpr(
        *_MESSAGE_KEY, "ancestor", "1L AS depth", "false AS at_root"
    )
    current_df, unresolved_count = materialize_and_count(
        initial_links_df, "NOT at_root"
    )
    link_count = unresolved_count
    resolved_df = current_df.limit(0)
    prev_unresolved_count = None
    while unresolved_count and unresolved_count != prev_unresolved_count:
        ancestors_df = resolved_df.union(current_df).selectExpr(
            "topic",
            "message_id AS ancestor",
            "struct(ancestor, depth, at_root) AS above",
        )
        next_df = join_lookup(
            current_df.filter("NOT at_root"),
            ancestors_df,
            _ANCESTOR_KEY,
            "left",
            unresolved_count,
        ).selectExpr(
            *_MESSAGE_KEY,
            "coalesce(above.ancestor, ancestor) AS ancestor",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.at_root, true) AS at_root",
        )
        resolved_df = resolved_df.union(current_df.filter("at_root"))
        prev_unresolved_count = unresolved_count
        current_df, unresolved_count = materialize_and_count(next_df, "NOT at_root")
    return resolved_df.union(current_df), link_count
