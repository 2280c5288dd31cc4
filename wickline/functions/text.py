"""String expressions for names, paths and delimited lists."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, column


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(" \t\r\n\f\v")), F.lit(""))


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether the string is null or empty. Whitespace does not count as empty."""
    return F.coalesce(text, F.lit("")) == ""


def symbol_without_suffix(file_name: ColumnOrName, suffix: str = "_15.csv") -> Column:
    """Extract the symbol from an exchange file name. The symbol may contain underscores."""
    return F.replace(file_name, F.lit(suffix))


def symbol_before_underscore(file_name: ColumnOrName) -> Column:
    """Extract the symbol from a scraped file's name. One symbol may span several files."""
    return F.substring_index(file_name, "_", 1)


def table_name(layer: ColumnOrName, asset_type: ColumnOrName) -> Column:
    """Build the catalog name of a lake table, such as silver_t_forex."""
    return F.concat(layer, F.lit("_t_"), F.lower(asset_type))


def partition_values(path: ColumnOrName) -> Column:
    """Parse the Hive-style name=value partition folders of a path into a map."""
    pattern = F.lit(r"(?<![^/])([^/=]+)=([^/]*)/")
    return F.map_from_arrays(
        F.regexp_extract_all(path, pattern, 1), F.regexp_extract_all(path, pattern, 2)
    )


def clean_comma_list(text: ColumnOrName, drop_prefix: str) -> Column:
    """Remove spaces, line breaks and entries starting with `drop_prefix` from a comma-separated list."""
    entries = F.split(F.translate(F.coalesce(text, F.lit("")), " \r\n", ""), ",")
    return F.array_join(
        F.filter(entries, lambda entry: ~entry.startswith(drop_prefix)), ","
    )


def lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the key in `mapping`, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), column(key)
    )
