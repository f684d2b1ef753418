"""Convert between JSON text and VARIANT at any nesting depth, without losing numeric precision.

Values that a VARIANT cannot hold safely are encoded as tagged strings, which ``render``, ``kind``,
``strip_tag`` and ``expand_container`` handle transparently:

* Spark parses a number with an exponent or more than 38 digits as a double, and drops the sign of negative
  zero. Exponents are expanded first, and a number that still does not fit a decimal gets ``NUMBER_TAG``.
* Spark recurses once per level, so a deeply nested payload could overflow an executor's stack. Such input is
  parsed in slices of ``SLICE_DEPTH`` levels, and each value below the first slice gets ``_DEEP_TAG``.
* An input string that starts like a tag is escaped with ``_STRING_TAG``, so it is never mistaken for one.

Duplicate keys require ``spark.sql.variant.allowDuplicateKeys``; see ``session.allow_duplicate_keys``.
"""

from millrace.functions import sql

NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Tags are delimited by Unicode noncharacters, which are reserved for internal use by applications.
_TAG_START, _TAG_END = chr(0xFDD0), chr(0xFDD1)
NUMBER_TAG, _DEEP_TAG, _STRING_TAG = (
    f"{_TAG_START}{name}{_TAG_END}" for name in ("number", "deep", "string")
)

SLICE_DEPTH = 250

# Spark's JSON parser rejects keys and strings longer than these limits.
MAX_KEY_CHARACTERS = 50_000
MAX_STRING_CHARACTERS = 20_000_000

_SPACE = r"[ \t\r\n]*+"
_LOOSE_STRING = r'(?s:"(?:[^"\\]++|\\.?)*+"?)'
_ARRAY_START = r"\["
_OBJECT_START = rf'\{{{_SPACE}["}}]'
_TAG_LIKE_STRING = rf'"(?:{_TAG_START}|\\u[fF][dD][dD]0)'
_MAY_NEED_NORMALIZATION = rf"[:,\[]{_SPACE}(?:-0[0.]*+(?![1-9])|-?+(?:[0-9.]{{39}}|[0-9.]++[eE])|{_TAG_LIKE_STRING})"

# Tokenizes JSON into strings, numbers and everything else. Keys include their colon, so they are never normalized.
_TOKEN = rf'(?:{_LOOSE_STRING}|[-0-9][-+.0-9eE]*+)(?:{_SPACE}:)?|[^-"0-9]++'
# Splits JSON before each bracket that is outside a string.
_BRACKET_SEGMENT = rf'[\[\]{{}}](?:{_LOOSE_STRING}|[^"\[\]{{}}]++)*+'

# A ten-byte number can expand to a billion digits, so exponent expansion is capped. Each number may add its share
# of the payload limit or the per-number limit, whichever is larger. Beyond that it keeps its exponent and
# cannot be coerced to STRING.
_MAX_ZEROS_PER_PAYLOAD = 10_000_000
_MAX_ZEROS_PER_NUMBER = 400


def parse(text: str, condition: str = "true") -> str:
    """Parse the leading JSON value in ``text``, or return null. Only attempted where ``condition`` is true."""
    number = sql.bind_if(
        "_number",
        "_piece",
        sql.matches("_number", NUMBER),
        _to_lossless_number("_number", "_zeros"),
    )
    is_tag_like = (
        f"""_piece RLIKE {sql.text("^" + _TAG_LIKE_STRING)} AND endswith(_piece, '"')"""
    )
    escaped = (
        f"""if({is_tag_like}, concat('"{_STRING_TAG}', substr(_piece, 2)), _piece)"""
    )
    tokens = f"transform(regexp_extract_all(_json, {sql.text(_TOKEN)}, 0), _piece -> coalesce({number}, {escaped}))"
    max_zeros = f"greatest({_MAX_ZEROS_PER_PAYLOAD} div greatest(regexp_count(_json, '[0-9][eE]'), 1), {_MAX_ZEROS_PER_NUMBER})"
    rewritten = sql.bind("_zeros", max_zeros, f"array_join({tokens}, '')")
    normalized = sql.bind_if(
        "_json",
        "_source",
        f"_json RLIKE {sql.text(_MAY_NEED_NORMALIZATION)}",
        rewritten,
    )
    return sql.bind_if(
        "_source", text, condition, _parse_in_slices(f"coalesce({normalized}, _source)")
    )


def parse_object(text: str) -> str:
    """Parse the leading JSON object in ``text``, or return null. Trailing content is ignored."""
    # Each failed parse costs Spark two exceptions, so skip input that cannot be an object.
    return parse(
        text, f"{_starts_with(text, _OBJECT_START)} AND contains({text}, '}}')"
    )


def parse_whole_array(text: str) -> str:
    """Return the parsed elements if ``text`` is exactly one JSON array, otherwise null."""
    is_array = f"{_starts_with(text, _ARRAY_START)} AND {_is_single_value(text)}"
    return f"try_cast({parse(text, is_array)} AS array<variant>)"


def parse_whole_string(text: str) -> str:
    """Return the decoded content if ``text`` is exactly one JSON string, otherwise null."""
    is_single_string = sql.matches(text, rf'{_SPACE}"(?:[^"\\]++|\\.)*+"{_SPACE}')
    return f"CASE WHEN {is_single_string} THEN try_cast(try_parse_json({text}) AS string) END"


def render(value: str) -> str:
    """Serialize a parsed value as single-line JSON."""
    # Match tags only at the start of string values: skip escaped quotes, and keys (followed by a colon).
    deep_pattern = sql.text(rf'(?<!\\)"{_DEEP_TAG}(?=[0-9A-F]++"(?!:))')
    number_pattern = sql.text(rf'(?<!\\)"{NUMBER_TAG}({NUMBER})"(?!:)')
    string_pattern = sql.text(rf'(?<!\\)"{_STRING_TAG}(?=(?:[^"\\]++|\\.)*+"(?!:))')
    decoded = """concat(string(unhex(substring_index(_part, '"', 1))), substr(_part, instr(_part, '"') + 1))"""
    expanded = f"array_join(transform(split(_json, {deep_pattern}), (_part, _place) -> if(_place = 0, _part, {decoded})), '')"
    restored = f"""regexp_replace(regexp_replace({expanded}, {number_pattern}, '$1'), {string_pattern}, '"')"""
    return sql.bind(
        "_json",
        f"to_json({value})",
        f"if(contains(_json, '{_TAG_START}'), {restored}, _json)",
    )


def keys(value: str) -> str:
    """Return an object's keys in unspecified order, or null for a non-object. Member values are not read."""
    return f"map_keys(try_cast({value} AS map<string, struct<>>))"


def is_absent(value: str) -> str:
    """Check whether a member is missing or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def kind(value: str) -> str:
    """Return the JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    kind_from_tag = f"""CASE WHEN startswith(_string, '{NUMBER_TAG}') THEN 'number'
        WHEN startswith(_string, '{_DEEP_TAG}' || hex('[')) THEN 'array'
        WHEN startswith(_string, '{_DEEP_TAG}') THEN 'object' ELSE 'string' END"""
    return f"""CASE
        WHEN try_cast({value} AS binary) IS NOT NULL THEN {sql.bind("_string", f"string({value})", kind_from_tag)}
        WHEN try_cast({value} AS struct<>) IS NOT NULL THEN 'object'
        WHEN try_cast({value} AS array<struct<>>) IS NOT NULL THEN 'array'
        WHEN {is_absent(value)} THEN 'null'
        WHEN schema_of_variant({value}) = 'BOOLEAN' THEN 'boolean'
        ELSE 'number' END"""


def strip_tag(scalar_text: str) -> str:
    """Remove the tag prefix, if any, from a scalar's text."""
    untagged = f"substr({scalar_text}, instr({scalar_text}, '{_TAG_END}') + 1)"
    return f"if(startswith({scalar_text}, '{_TAG_START}'), {untagged}, {scalar_text})"


def has_unexpanded_exponent(scalar_text: str) -> str:
    """Check whether a scalar is a number whose exponent exceeded the expansion limit."""
    return f"(startswith({scalar_text}, '{NUMBER_TAG}') AND {scalar_text} RLIKE '[0-9][eE]')"


def expand_container(container: str) -> str:
    """Return an array or object with accessible members, parsing it first if it is encoded with ``_DEEP_TAG``."""
    text = f"string(unhex({strip_tag('string(_deep)')}))"
    parsed = sql.bind_if(
        "_deep",
        container,
        "try_cast(_deep AS binary) IS NOT NULL",
        _parse_in_slices(text),
    )
    return f"coalesce({parsed}, {container})"


def exceeds_parser_limits(text: str) -> str:
    """Check whether ``text`` contains a key or string that may be too long for Spark's parser."""
    is_too_long = f"length(_piece) > if(endswith(_piece, ':'), {MAX_KEY_CHARACTERS}, {MAX_STRING_CHARACTERS}) + 2"
    tokens = f"regexp_extract_all({text}, {sql.text(_TOKEN)}, 0)"
    return f"(octet_length({text}) > {MAX_KEY_CHARACTERS} AND exists({tokens}, _piece -> {is_too_long}))"


def depth_upper_bound(text: str) -> str:
    """Return an upper bound on the first value's nesting depth, exact above ``SLICE_DEPTH`` opening brackets."""
    return f"if({_count_opening_brackets(text)} <= {SLICE_DEPTH}, {_count_opening_brackets(text)}, array_max({_stretches(text)}.level))"


def _count_opening_brackets(text: str) -> str:
    return f"(octet_length({text}) - octet_length(replace(replace({text}, '{{'), '[')))"


def _parse_in_slices(text: str) -> str:
    """Parse JSON, slicing it only if it is nested deeper than ``SLICE_DEPTH``.

    Depth is measured only when the opening bracket count exceeds that limit. Sliced input is parsed as
    an array of the value followed by all its slices, each of which must be valid JSON.
    """
    is_closed = "element_at(_stretches, -1).level = 1"
    slice_array = (
        f"if({is_closed}, concat('[', {_first_slice()}, {_all_slices()}, ']'), '')"
    )
    may_be_deep = f"octet_length(_whole) > {2 * SLICE_DEPTH} AND {_count_opening_brackets('_whole')} > {SLICE_DEPTH}"
    sliced = sql.bind("_stretches", _stretches("_whole"), slice_array)
    sliced_if_deep = sql.bind_if(
        "_whole", "_text", f"{may_be_deep} AND {_exceeds_slice_depth('_whole')}", sliced
    )
    value = "if(_sliced IS NULL, _parsed, variant_get(_parsed, '$[0]'))"
    parsed = sql.bind("_parsed", "try_parse_json(coalesce(_sliced, _text))", value)
    return sql.bind("_text", text, sql.bind("_sliced", sliced_if_deep, parsed))


def _exceeds_slice_depth(text: str) -> str:
    """Check whether nesting exceeds ``SLICE_DEPTH`` by counting brackets, which is much cheaper than ``_stretches``.

    The counter stops changing once the first value is closed or exceeds the limit.
    """
    non_bracket_pattern = sql.text(rf'{_LOOSE_STRING}|[^"\[\]{{}}]+')
    brackets = f"split(regexp_replace({text}, {non_bracket_pattern}, ''), '')"
    step = f"if(_level IN (0, {SLICE_DEPTH + 1}), _level, coalesce(_level, 0) + if(_bracket IN ('{{', '['), 1, -1))"
    return f"aggregate({brackets}, int(NULL), (_level, _bracket) -> {step}) > {SLICE_DEPTH}"


def _stretches(text: str) -> str:
    """Split the first JSON value into segments that each start at a bracket.

    Each segment is a struct of ``place`` (index), ``level`` (nesting depth), ``opens`` and ``text``. The depth
    is derived from the bracket's index among all brackets and its rank among the opening or closing ones.
    """

    def select_segments(is_opening: str, level: str) -> str:
        segment = sql.struct(
            {
                "place": "_one.place",
                "level": level,
                "opens": is_opening,
                "text": "_one.text",
            }
        )
        filtered = (
            f"filter(_all, _one -> (left(_one.text, 1) IN ('{{', '[')) = {is_opening})"
        )
        return f"transform({filtered}, (_one, _rank) -> {segment})"

    indexed = sql.struct({"place": "_place", "text": "_one"})
    segments = f"transform(regexp_extract_all({text}, {sql.text(_BRACKET_SEGMENT)}, 0), (_one, _place) -> {indexed})"
    with_levels = f"concat({select_segments('true', '2 * _rank + 1 - _one.place')}, {select_segments('false', '_one.place - 2 * _rank')})"
    count = "coalesce(get(filter(_ordered, _one -> _one.level = 1), 1).place + 1, size(_ordered))"
    return sql.bind(
        "_all",
        segments,
        sql.bind(
            "_ordered", f"sort_array({with_levels})", f"slice(_ordered, 1, {count})"
        ),
    )


def _all_slices() -> str:
    """Render every slice of ``_stretches``, each prefixed with a comma and with deeper containers replaced by ``[]``."""

    def build_fragment(level: str, text: str) -> str:
        return sql.struct(
            {
                "slice": f"({level} - 1) div {SLICE_DEPTH}",
                "place": "_one.place",
                "text": text,
            }
        )

    child_text = "if(_one.opens, concat(',', _one.text), left(_one.text, 1))"
    parent_text = "if(_one.level = 1, '', if(_one.opens, '[]', substr(_one.text, 2)))"
    at_boundary = f"array({build_fragment('_one.level', child_text)}, {build_fragment('_one.level - 1', parent_text)})"
    fragments = f"if(_one.level % {SLICE_DEPTH} = 1, {at_boundary}, array({build_fragment('_one.level', '_one.text')}))"
    return f"array_join(sort_array(flatten(transform(_stretches, _one -> {fragments}))).text, '')"


def _first_slice() -> str:
    """Render ``_stretches`` as JSON, encoding each value below the first slice as a tagged hex string."""
    hex_encoded = r"hex(translate(_one.text, '\t\r\n', ''))"
    text = f"""CASE WHEN _one.level = 1 AND NOT _one.opens THEN left(_one.text, 1)
        WHEN _one.level <= {SLICE_DEPTH} THEN _one.text
        WHEN _one.level > {SLICE_DEPTH + 1} THEN {hex_encoded}
        WHEN _one.opens THEN concat('"{_DEEP_TAG}', {hex_encoded})
        ELSE concat(hex(left(_one.text, 1)), '"', substr(_one.text, 2)) END"""
    return f"array_join(transform(_stretches, _one -> {text}), '')"


def _starts_with(text: str, pattern: str) -> str:
    prefix_pattern = rf"\A{_SPACE}{pattern}"
    return f"{text} RLIKE {sql.text(prefix_pattern)}"


def _is_single_value(text: str) -> str:
    """Check that only whitespace follows the first value's closing bracket, since Spark ignores trailing text."""
    is_last = f"size(_first) = regexp_count({text}, {sql.text(_BRACKET_SEGMENT)})"
    has_no_trailing_text = sql.matches("try_element_at(_first, -1).text", f".{_SPACE}")
    return sql.bind("_first", _stretches(text), f"{is_last} AND {has_no_trailing_text}")


def _to_lossless_number(number: str, max_zeros: str) -> str:
    """Normalize a JSON number to a representation that Spark parses losslessly."""
    fits_decimal = (
        "length(translate(_plain, '-.', '')) <= 38 AND NOT _plain RLIKE '[eE]|^-0$'"
    )
    encoded = f"""if({fits_decimal}, _plain, concat('"{NUMBER_TAG}', _plain, '"'))"""
    return sql.bind("_plain", _to_plain_decimal(number, max_zeros), encoded)


def _to_plain_decimal(number: str, max_zeros: str) -> str:
    """Expand a JSON number's exponent, then strip leading zeros and trailing fractional zeros.

    The number is returned unchanged if the magnitude of its exponent exceeds ``max_zeros``.
    """
    exponent = (
        f"try_cast(regexp_extract(concat({number}, 'e0'), '[eE]([-+0-9]+)', 1) AS int)"
    )
    parts = sql.struct(
        {
            "whole": f"regexp_extract({number}, '[0-9]+', 0)",
            "fraction": f"regexp_extract({number}, '[.]([0-9]+)', 1)",
            "exponent": f"if({number} RLIKE '^[-0.]+[eE]', 0, {exponent})",
        }
    )
    digits = "concat(repeat('0', -_n.exponent), _n.whole, _n.fraction, repeat('0', _n.exponent))"
    decimal_text = f"overlay({digits} PLACING '.' FROM length(_n.whole) + greatest(_n.exponent, 0) + 1 FOR 0)"
    trimmed = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM regexp_replace({decimal_text}, '^0+(?=[0-9])', '')))"
    signed = f"concat(if(startswith({number}, '-'), '-', ''), {trimmed})"
    return sql.bind(
        "_n",
        parts,
        f"if(_n.exponent BETWEEN -{max_zeros} AND {max_zeros}, {signed}, {number})",
    )
