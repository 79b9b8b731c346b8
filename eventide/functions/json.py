"""Strictly typed access to JSON fields kept as VARIANT values.

``from_json`` turns a number in a string field into its text; these helpers give
null for a field whose JSON type is wrong, as the access-log format requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT)$"
_NUMBER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"


def json_type(var: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(var, path, "variant"))


def is_object(var: Column) -> Column:
    return F.coalesce(F.try_variant_get(var, "$", "map<string,variant>").isNotNull(), F.lit(False))


def string_field(var: Column, path: str) -> Column:
    return F.when(json_type(var, path) == "STRING", F.try_variant_get(var, path, "string"))


def long_field(var: Column, path: str) -> Column:
    return F.when(json_type(var, path).rlike(_INTEGER_TYPES), F.try_variant_get(var, path, "bigint"))


def int_field(var: Column, path: str) -> Column:
    return F.when(json_type(var, path).rlike(_INTEGER_TYPES), F.try_variant_get(var, path, "int"))


def double_field(var: Column, path: str) -> Column:
    return F.when(json_type(var, path).rlike(_NUMBER_TYPES), F.try_variant_get(var, path, "double"))


def digits_or_integer_field(var: Column, path: str) -> Column:
    """An integer, or a string made only of digits, as a long."""
    kind = json_type(var, path)
    text = F.try_variant_get(var, path, "string")
    return (
        F.when(kind.rlike(_INTEGER_TYPES), F.try_variant_get(var, path, "bigint"))
        .when((kind == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def text_map_field(var: Column, path: str) -> Column:
    """A JSON object as map<string,string>; non-string values become their JSON text."""
    return F.try_variant_get(var, path, "map<string,string>")


#: JSON as its standard has it; Spark's reader is laxer by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Set behind each text. The reader stops where it finds an end, so this shows that it read on.
_MARK = "end of text"


def _read_object(text: Column, fields: str) -> Column:
    """``text`` as a struct of ``fields``; null unless it is one JSON object and nothing else but white space."""
    schema = f"array<struct<`{_MARK}`: int{fields}>>"
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":1}}]')), schema, STRICT)

    def only(found: Column) -> Column:
        whole = (F.size(found) == 2) & (F.get(found, F.lit(1))[_MARK] == 1)
        return F.when(whole, F.get(found, F.lit(0)))
    return F.get(F.transform(F.array(parsed), only), F.lit(0))


def parse_object(text: Column, fields: list[str]) -> Column:
    """One pass of Spark's JSON reader into a struct of VARIANT fields; null unless ``text`` is one JSON object.

    Each field keeps its JSON type, so the strict helpers above can check it on a small
    scalar instead of looking it up in a whole-document variant.
    """
    return _read_object(text, "".join(f", `{f}`: variant" for f in fields))


def is_one_object(text: Column) -> Column:
    """Whether a text is one JSON object (never null)."""
    return _read_object(text, "").isNotNull()
