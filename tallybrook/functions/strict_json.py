"""Strict JSON parsing against a declared schema.

Plain `from_json` accepts trailing garbage, reads "12" as a number, cannot distinguish a missing key from a null
and may reject a whole document over one malformed field. Here the text is first parsed into a *raw* struct whose
values keep their JSON type; `cast_to_schema_sql` then nulls out mismatched values and preserves the rest.

A schema is a Spark type name, a dict of schemas (an object) or a single-element list of a schema (an array).
The helpers return SQL strings, because wide schemas are slow to build from Column objects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

JsonSchema = str | list | dict

_READER_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"


def to_spark_type(schema: JsonSchema, map_leaf: Callable[[str], str] = str) -> str:
    """Convert the schema to a Spark type string, applying `map_leaf` to each primitive type."""
    if isinstance(schema, dict):
        fields = ",".join(
            f"`{name}`:{to_spark_type(child, map_leaf)}"
            for name, child in schema.items()
        )
        return f"struct<{fields}>"
    return (
        f"array<{to_spark_type(schema[0], map_leaf)}>"
        if isinstance(schema, list)
        else map_leaf(schema)
    )


def parse_iso_date_sql(text: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date, yielding null for any other input."""
    return rf"try_cast(regexp_extract({text}, r'\A(?!0000)\d{{4}}-\d\d-\d\d\z', 0) AS date)"


def cast_to_schema_sql(value: str, schema: JsonSchema) -> str:
    """Return SQL that casts the raw `value` to the type declared by `schema`."""
    if isinstance(schema, dict):
        fields = ", ".join(
            f"{cast_to_schema_sql(f'{value}.`{name}`', child)} AS `{name}`"
            for name, child in schema.items()
        )
        return f"if({value} IS NULL, NULL, struct({fields}))"
    if schema in ("string", ["string"]):
        # Casting through binary rejects non-strings, since only JSON strings can be cast to binary.
        return f"cast(try_cast({value} AS {to_spark_type(schema, lambda _: 'binary')}) AS {to_spark_type(schema)})"
    if isinstance(schema, list):
        return (
            f"transform({value}, element -> {cast_to_schema_sql('element', schema[0])})"
        )
    if schema == "date":
        return parse_iso_date_sql(value)
    if schema == "boolean":
        return (
            f"CASE to_json({value}) WHEN 'false' THEN false WHEN 'true' THEN true END"
        )
    # Serializing to JSON keeps a string's quotes, so only actual numbers pass the numeric cast.
    return f"if(is_variant_null({value}), NULL, try_cast(to_json({value}) AS {schema}))"


def with_parsed_json(
    df: DataFrame,
    json_col: str,
    schema: dict,
    output_col: str,
    any_value_as_text: bool = False,
) -> DataFrame:
    """Parse `json_col` into the raw struct `output_col`, which is null unless the input is exactly one JSON object.

    With `any_value_as_text`, string fields also accept numbers and any other JSON value, preserved verbatim.
    """
    string_types = ("string", "date") if any_value_as_text else ("date",)
    raw_type = to_spark_type(
        schema, lambda type_name: "string" if type_name in string_types else "variant"
    )
    # The parser stops after its first value, so it only reaches the `whole` sentinel if there is no trailing content.
    envelope = f"""concat('{{"documents":[[', {json_col}, ']],"whole":true}}')"""
    envelope_type = (
        f"struct<documents:array<array<{raw_type}>>,whole:boolean,misfit:string>"
    )
    # A document with mismatched nesting is reparsed as a VARIANT, whose cast nulls only the mismatched fields.
    reparsed = f"if(_read.misfit IS NULL, _read, try_cast(try_parse_json(_read.misfit) AS {envelope_type}))"
    single_document = "if(_frame.whole AND size(get(_frame.documents, 0)) = 1, get(_frame.documents, 0)[0], NULL)"
    # Exploding a one-element array stops Catalyst from inlining the parse into every downstream filter.
    return (
        df.selectExpr(
            "*",
            f"explode(array(from_json({envelope}, '{envelope_type}', {_READER_OPTIONS}))) AS _read",
        )
        .selectExpr("*", f"explode(array({reparsed})) AS _frame")
        .selectExpr(
            "* EXCEPT (_read, _frame)",
            f"explode(array({single_document})) AS {output_col}",
        )
    )
