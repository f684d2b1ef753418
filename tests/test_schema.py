import pytest

from millrace.errors import OptionError, SchemaError
from millrace.schema import Field, Schema
from millrace.tables.address import (
    TableAddress,
    to_catalog_identifier,
    dead_letter_address,
)

NESTED_SCHEMA = Schema.of(
    Field("id", "INTEGER", "REQUIRED"),
    Field("props", "RECORD", fields=Schema.of(Field("k"))),
)


def test_unknown_type_defaults_to_string_and_missing_mode_to_nullable():
    schema = Schema.from_json(
        '[{"name": "a", "type": "INT64"}, {"name": "b", "type": "integer", "mode": "REPEATED"}]'
    )
    assert schema == Schema.of(
        Field("a", "STRING", "NULLABLE"), Field("b", "STRING", "REPEATED")
    )


def test_schema_round_trips_through_json():
    assert Schema.from_json(NESTED_SCHEMA.to_json()) == NESTED_SCHEMA


@pytest.mark.parametrize(
    "text",
    [
        None,
        "[",
        "{}",
        "[]",
        "[1]",
        '[{"name": "a"}]',
        '[{"name": "a", "type": "STRING", "mode": "required"}]',
        '[{"name": "a", "type": "RECORD"}]',
        '[{"name": "a", "type": "STRING"}, {"name": "a", "type": "DATE"}]',
    ],
)
def test_rejects_invalid_schema_json(text):
    with pytest.raises(SchemaError):
        Schema.from_json(text)


def test_from_ddl_maps_supported_spark_types_and_rejects_others(spark):
    schema = Schema.from_ddl("a int, b float, c decimal(5, 2)")
    assert [field.type for field in schema] == ["INTEGER", "FLOAT", "NUMERIC"]
    for ddl in ("a map<string, string>", "a decimal(38, 10)", "a array<array<int>>"):
        with pytest.raises(SchemaError):
            Schema.from_ddl(ddl)


@pytest.mark.parametrize(
    ("inner", "problems"),
    [
        ([Field("unit"), Field("k")], []),
        ([Field("unit")], ["props.k is dropped"]),
        ([Field("k", "TIME")], ["props.k changes type"]),
        ([Field("k", mode="REPEATED")], ["props.k changes type"]),
        ([Field("k", mode="REQUIRED")], ["props.k becomes REQUIRED"]),
        (
            [Field("k"), Field("unit", mode="REQUIRED")],
            ["props.unit is new and REQUIRED"],
        ),
    ],
)
def test_only_optional_additions_and_relaxed_modes_are_non_breaking(inner, problems):
    proposed_schema = Schema.of(
        Field("id", "INTEGER"), Field("props", "RECORD", fields=Schema.of(*inner))
    )
    assert list(NESTED_SCHEMA.breaking_changes(proposed_schema)) == problems


@pytest.mark.parametrize(
    "address",
    [None, "", "table", "a.b", "a:b", "a:b.c.d", "a:b.c\n", "a:b.../c", "a b:c.d"],
)
def test_rejects_malformed_table_addresses(address):
    with pytest.raises(OptionError):
        TableAddress.parse(address)


def test_dead_letter_address_defaults_only_when_unset():
    assert dead_letter_address("p:d.t") == "p:d.t_error_records"
    assert dead_letter_address("p:d.t", "") == ""
    assert dead_letter_address(None) is None


def test_similar_names_map_to_distinct_catalog_identifiers():
    names = ["a_b", "a-b", "A_b", "a__b", "_a_b", "-"]
    assert len({to_catalog_identifier(name).lower() for name in names}) == len(names)
    assert to_catalog_identifier("a_b") == "a_b"
