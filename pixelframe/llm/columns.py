"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace, matching ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Catalyst would otherwise inline the expression into each lambda and evaluate it per element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a new column that downstream filters and projections do not recompute."""
    return F.explode(F.array(value))


def indexes(count: Column) -> Column:
    """Return an array from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def url_host(url: Column | str) -> Column:
    """Extract the URL host with ASCII letters lowercased, or an empty string without ``://``.

    The host is the text after the first ``://``, up to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the URL path up to ``?`` or ``#``, or an empty string without ``://``."""
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no lowercased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
