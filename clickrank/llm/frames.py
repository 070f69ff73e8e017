"""Column expressions and DataFrame helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    md5,
    regexp_extract_all,
    transform,
    unhex,
)

from clickrank.operators.rows import named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def digest_of(text: Column) -> Column:
    """Return the text's 16-byte MD5 digest, for use as a compact shuffle or join key."""
    return unhex(md5(text))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name.

    The struct is computed once per row: Spark inlines projection expressions into every
    downstream filter, but does not inline generator expressions.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_cols = [
        named(column) for column in df.columns if column.lower() not in field_names
    ]
    return df.select(*other_cols, inline(array(struct_col)))
