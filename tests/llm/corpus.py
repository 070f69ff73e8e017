"""Builders for small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

_SYLLABLES = "ka lo mi ne su ta vé ri dø ßa ño ul".split()
_FUNCTION_WORDS = "the of and to in".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_prose(seed, n_words: int) -> str:
    """Generate synthetic text resembling clean prose. Different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 3
            else "".join(rng.choices(_SYLLABLES, k=4))
        )
        for i in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Change the words at the given positions by prefixing them with ``mark``."""
    return " ".join(
        f"{mark}{word}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def number_to_letters(number: int) -> str:
    """Encode a number as a unique alphabetic word."""
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def table(
    spark: SparkSession, schema: pa.Schema, records: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, records)
