"""URL filtering: hand-written rules label matching URLs; language models trained on those labels classify the rest."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, when

from millrace.errors import OptionError
from millrace.llm.frames import digest, salted_join, pack_rows, unpack_rows
from millrace.llm.text import ascii_lower, text_or_empty
from millrace.llm.url_model import ModelSettings, score_urls
from millrace.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Matches URLs on a lowercase ``host`` or any of its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    block_threshold: float = 0.5,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Add a ``verdict`` of allow or block to each row of ``pages`` (``page_id``, ``url``).

    The longest matching rule applies, and block takes precedence in a tie. All URLs that match a rule are
    used to train and calibrate the models. An unmatched URL is blocked if its calibrated probability exceeds
    ``block_threshold``. If the rules label examples of only one class, unmatched URLs are allowed.

    Also adds ``host``, ``path``, ``rule``, ``score`` and ``block_probability``. Existing columns with these
    names are overwritten, and other columns pass through. URLs are scored without truncation. A null URL is
    treated as empty and, like a URL without ``://``, has an empty host and path. Duplicate URLs count once
    in training and get the same verdict regardless of id. Empty input returns an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise OptionError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    url = text_or_empty("url")
    packed_df = pack_rows(
        pages,
        url=url,
        url_key=digest(url),
        host=extract_host(url),
        path=extract_path(url),
    )
    packed_df = packed_df.withColumn("rule", _longest_matching_rule(rules))
    urls_df = packed_df.groupBy(
        "url_key", "url", (col("rule.verdict") == BLOCK).alias("rejected")
    ).count()
    scores_df = score_urls(materialize(urls_df), settings).drop("url", "rejected")
    scored_pages_df = salted_join(
        packed_df.drop("url"), scores_df, "url_key", "count", col("row.page_id")
    )
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return unpack_rows(
        scored_pages_df,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", model_verdict),
        score=col("score"),
        block_probability=col("block_probability"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
