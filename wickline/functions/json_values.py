"""Extract typed values from inconsistently typed JSON.

Leaf fields are parsed as VARIANT, so a type mismatch affects only that field rather than the whole
record or page, and numbers can be distinguished from numeric strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, column
from wickline.functions.numbers import parse_double


def parse_strict(body: ColumnOrName, schema: str) -> Column:
    """Parse strict JSON with an explicit schema. Fields of an invalid document are null."""
    body = column(body)
    # from_json ignores anything after the first value. To detect trailing content, wrap the body in an array with a
    # hash sentinel it cannot predict. The sentinel is the second element only if the body is exactly one value.
    sentinel = F.xxhash64(body).cast("string")
    second_element = F.get_json_object(
        F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]')), "$[1]"
    )
    return F.from_json(
        F.when(second_element == sentinel, body), schema, {"allowSingleQuotes": "false"}
    )


def parse_with_pushdown_barrier(body: ColumnOrName, schema: str) -> Column:
    """Wrap `parse_strict` in a single-row generator to block predicate pushdown, which would repeat the parsing."""
    return F.explode(F.array(parse_strict(body, schema)))


def get_field(value: ColumnOrName, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def as_list(value: ColumnOrName) -> Column:
    return column(value).try_cast("array<variant>")


def as_text(value: ColumnOrName) -> Column:
    return column(value).try_cast("string")


def as_number(value: ColumnOrName, data_type: str = "double") -> Column:
    """Cast a finite JSON number to `data_type`, or return null. Integer types reject fractional values.

    Strings and non-finite values are quoted when serialized back to JSON, so they fail the cast.
    """
    text = F.to_json(value)
    return (
        to_exact_integer(text.try_cast("decimal(38, 18)"), data_type)
        if data_type in ("int", "bigint")
        else text.try_cast(data_type)
    )


def coerce_number(value: ColumnOrName) -> Column:
    """Convert a finite number or numeric string to a double; anything else is null."""
    return parse_double(as_text(value))


def to_exact_integer(number: Column, data_type: str = "bigint") -> Column:
    """Cast the number to an integer, or return null if it has a fractional part or overflows."""
    return F.when(number % 1 == 0, number).try_cast(data_type)
