"""Strict JSON parsing that returns null for malformed documents instead of failing the job."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from cityflow.functions.binding import let

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'rejected_text')"""


def parse_json_strict(
    column: str, data_type: str, any_value_in: Collection[str] = ()
) -> Column:
    """Parse a column holding exactly one JSON value of ``data_type``; otherwise return null.

    Unknown fields are ignored. A ``string`` field must hold a JSON string unless it is listed in
    ``any_value_in``. Spark would also coerce numbers and objects to strings, so these fields are
    parsed as variants, which preserve the JSON type, and cast to strings after validation.
    """
    schema, mismatch_sql = _build_string_type_check(
        "document", DataType.fromDDL(data_type), any_value_in
    )
    if not mismatch_sql:
        return parse_json_lenient(column, data_type)
    validated_sql = f"if({mismatch_sql}, NULL, CAST(document AS {data_type}))"
    return F.expr(
        let("document", _single_json_value_sql(column, schema), validated_sql)
    )


def parse_json_lenient(column: str, data_type: str) -> Column:
    """Parse like ``parse_json_strict``, but coerce any JSON value in a ``string`` field to text."""
    return F.expr(_single_json_value_sql(column, data_type))


def is_json_document(column: str) -> Column:
    """Return whether the entire string is one well-formed JSON object or array."""
    return (
        col(column).rlike(r"\A\s*+[\[{]")
        & parse_json_lenient(column, "string").isNotNull()
    )


def is_json(column: str) -> Column:
    """Return whether the entire string is one well-formed JSON value; false for SQL NULL."""
    is_json_null = col(column).rlike(r"\A[ \t\r\n]*+null[ \t\r\n]*+\z")
    return coalesce(
        parse_json_lenient(column, "string").isNotNull() | is_json_null, lit(False)
    )


def _single_json_value_sql(column: str, data_type: str) -> str:
    """Build SQL that parses a column as exactly one JSON value.

    On its own, ``from_json`` returns partial results for malformed documents and ignores anything
    after the first value, so the input is wrapped in an array inside an envelope object. A schema
    mismatch then populates the corrupt record column, and trailing content changes the element
    count or the keys. Both envelope keys contain a hash of the input, so it cannot forge them.
    """
    envelope_sql = f"""from_json(
        concat('{{"sealed":{{"', seal, '":[', `{column}`, '],"/', seal, '":[]}}}}'),
        'sealed map<string, array<{data_type}>>, rejected_text string',
        {_STRICT_JSON_OPTIONS})"""
    is_valid_sql = """parsed.rejected_text IS NULL
        AND map_keys(parsed.sealed) = array(seal, concat('/', seal))
        AND size(parsed.sealed[seal]) = 1"""
    value_sql = let(
        "parsed", envelope_sql, f"if({is_valid_sql}, parsed.sealed[seal][0], NULL)"
    )
    return let("seal", f"md5(`{column}`)", value_sql)


def _build_string_type_check(
    expr: str, data_type: DataType, any_value_in: Collection[str]
) -> tuple[str, str]:
    """Return the DDL type with strings replaced by variants, and a type mismatch predicate.

    The SQL predicate is true if any of those variants holds a non-null value other than a string.
    It is empty if the type has no strings to check.
    """
    match data_type:
        case StringType():
            return "variant", f"schema_of_variant({expr}) NOT IN ('STRING', 'VOID')"
        case ArrayType():
            item_type, check = _build_string_type_check(
                "item", data_type.elementType, any_value_in
            )
            return f"array<{item_type}>", check and f"exists({expr}, item -> {check})"
        case MapType():
            item_type, check = _build_string_type_check(
                "item", data_type.valueType, any_value_in
            )
            return (
                f"map<string, {item_type}>",
                check and f"exists(map_values({expr}), item -> {check})",
            )
        case StructType():
            field_ddls, checks = [], []
            for field in data_type:
                field_type = field.dataType.simpleString()
                check = ""
                if field.name not in any_value_in:
                    field_type, check = _build_string_type_check(
                        f"{expr}.{field.name}", field.dataType, any_value_in
                    )
                field_ddls.append(f"{field.name}: {field_type}")
                checks.append(check)
            return f"struct<{', '.join(field_ddls)}>", " OR ".join(filter(None, checks))
    return data_type.simpleString(), ""
