"""Licence detection: canonicalize texts and join them by digest to a licence catalogue."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    lit,
    lower,
    md5,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from clickrank.llm.frames import (
    digest_of,
    unused_column_name,
    bind_once,
    text_or_empty,
    with_struct_fields,
)
from clickrank.llm.licence_texts import iter_known_digests, iter_known_texts
from clickrank.operators.hot_keys import lookup_join

# Ordered from least to most restrictive.
LICENCE_CATEGORIES = ("permissive", "copyleft", "restricted")

# Maps spelling variants that are equivalent in a licence to their canonical form.
_CANONICAL_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "sub licens": "sublicens",
    "whilst": "while",
}

# Maps patterns for phrases that name the copyright holder to generic replacements.
_HOLDER_NAME_REPLACEMENTS = {
    r"provided by .{1,100}? as is": "provided by the holder as is",
    r"in no event shall .{1,100}? be liable": "in no event shall the holder be liable",
    r"(?:neither the names? of .{1,150}? may|the names? of .{1,100}? may not) be used to endorse": (
        "no name may be used to endorse"
    ),
}

_LINE_START_PATTERN = r"(?md)^[^\p{L}\p{N}\n(©]*+"
# Require a year or symbol so that a sentence wrapped just before "copyright" does not match.
_DATED_COPYRIGHT_PATTERN = (
    _LINE_START_PATTERN + r"(?:copyright[ :]*(?:\(c\)|[©\[<{]|\d{4})|©|\(c\) *\d{4})"
)
_LEADING_COPYRIGHT_PATTERN = r"\A[^\p{L}\p{N}]*+copyright "
_WRAPPED_RIGHTS_RESERVED_PATTERN = r"\n[^\p{L}\n]*+(?:rights )?reserved\b"
_COPYRIGHT_LINE_PATTERN = f"(?d)(?:{_LEADING_COPYRIGHT_PATTERN}|{_DATED_COPYRIGHT_PATTERN}).*(?:{_WRAPPED_RIGHTS_RESERVED_PATTERN})?"
_LIST_NUMBER_PATTERN = _LINE_START_PATTERN + r"\(?(?:\d{1,2}|[a-z])[.)] +(?=\S)"
_ALL_RIGHTS_RESERVED = "all rights reserved"


def build_licence_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as ``licence, terms, digest``, one row per text variant."""

    def to_dataframe(
        entries: Iterable[tuple[str, str, str]], value_col: str
    ) -> DataFrame:
        rows = from_json(lit(json.dumps(list(entries))), "array<array<string>>")
        df = spark.range(1, numPartitions=1).select(explode(rows).alias("row"))
        return df.select(*(col("row")[i] for i in range(3))).toDF(
            "licence", "terms", value_col
        )

    return _hash_catalogue(to_dataframe(iter_known_texts(), "text")).union(
        to_dataframe(iter_known_digests(), "digest")
    )


def licence_digest(text: Column) -> Column:
    """Return the MD5 hex digest of the canonicalized full text, as stored in a catalogue."""
    return md5(_canonical_full_text(canonicalize_lines(text)))


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Add the detected ``licences``, their most restrictive ``terms``, and ``is_licence_text``.

    A full-text match sets ``is_licence_text``. Otherwise, whole paragraphs and lines are matched
    to detect notices embedded in other text. A mention within a sentence does not match.
    ``catalogue`` overrides :func:`build_licence_catalogue` and may have a ``text`` column instead
    of ``digest``. Unmatched texts, including nulls, get an empty list and null terms. Identical
    texts get identical results regardless of their ids.
    """
    catalogue = (
        build_licence_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    if "text" in catalogue.columns:
        catalogue = _hash_catalogue(catalogue)
    licence_lookup = catalogue.select(
        "licence", "terms", unhex("digest").alias("unit")
    ).distinct()
    digest_col = unused_column_name(docs, "digest")
    result_col = unused_column_name(docs, "finding")
    segments = docs.select(
        digest_of(text_or_empty()).alias(digest_col), text_or_empty().alias("text")
    ).select(
        digest_col,
        posexplode(
            bind_once(canonicalize_lines(col("text")), _text_and_segment_digests)
        ).alias("at", "unit"),
    )
    is_full_text = col("at") == 0
    summary = when(bool_or(is_full_text), _summarize_matches(is_full_text)).otherwise(
        _summarize_matches(~is_full_text)
    )
    matches = (
        lookup_join(segments, licence_lookup, "unit")
        .groupBy(digest_col)
        .agg(summary.alias(result_col))
    )
    empty_result = struct(
        array().cast("array<string>").alias("licences"),
        lit(None).cast("string").alias("terms"),
        lit(False).alias("is_licence_text"),
    )
    joined = lookup_join(
        docs.withColumn(digest_col, digest_of(text_or_empty())),
        matches,
        digest_col,
        how="left",
    )
    return with_struct_fields(joined, coalesce(result_col, empty_result)).drop(
        digest_col, result_col
    )


def canonicalize_lines(text: Column) -> Column:
    """Lowercase, normalize spelling, and strip punctuation, list numbers and copyright lines."""
    text = regexp_replace(
        lower(text), f"{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN}", ""
    )
    text = replace(text, lit(" & "), lit(" and "))
    # The pattern skips single spaces, which avoids most replacements.
    text = regexp_replace(text, r"[^\p{L}\p{N}\n]{2,}|[^\p{L}\p{N}\n ]", " ")
    text = array_join(transform(split(text, "\n"), lambda line: trim(line)), "\n")
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        for search_term in dict.fromkeys([variant, variant.replace(" ", "\n")]):
            text = replace(text, lit(search_term), lit(canonical))
    return text


def _hash_catalogue(catalogue: DataFrame) -> DataFrame:
    """Replace catalogue texts with digests, dropping texts that are empty once canonicalized."""
    hashed = with_struct_fields(
        catalogue, struct(licence_digest(text_or_empty()).alias("digest"))
    )
    return hashed.filter(col("digest") != md5(lit(""))).select(
        "licence", "terms", "digest"
    )


def _summarize_matches(condition: Column) -> Column:
    """Return an aggregate expression summarizing a text's matches that satisfy ``condition``."""
    ranked_terms = struct(
        array_position(lit(list(LICENCE_CATEGORIES)), col("terms")), "terms"
    )
    return struct(
        sort_array(collect_set(when(condition, col("licence")))).alias("licences"),
        F.max(when(condition, ranked_terms))["terms"].alias("terms"),
        bool_or(col("at") == 0).alias("is_licence_text"),
    )


def _unwrap_lines(lines: Column) -> Column:
    return bind_once(
        array_join(array_remove(split(lines, "\n"), ""), " "), _normalize_holder_names
    )


def _normalize_holder_names(text: Column) -> Column:
    """Replace holder names with generic wording, only in texts with a liability disclaimer."""
    normalized = text
    for pattern, replacement in _HOLDER_NAME_REPLACEMENTS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return when(text.contains(" be liable "), normalized).otherwise(text)


def _canonical_full_text(lines: Column) -> Column:
    """Join all lines into one and remove any "all rights reserved" that precedes other text.

    In that position the phrase is part of the copyright line rather than the licence.
    """
    return replace(_unwrap_lines(lines), lit(f"{_ALL_RIGHTS_RESERVED} "), lit(""))


def _text_and_segment_digests(lines: Column) -> Column:
    """Return an array of the full-text digest followed by the paragraph and line digests."""
    paragraphs = when(
        lines.contains("\n\n"), transform(split(lines, "\n\n"), _unwrap_lines)
    )
    segments = concat(coalesce(paragraphs, array()), split(lines, "\n"))
    return transform(
        array_prepend(array_remove(segments, ""), _canonical_full_text(lines)),
        digest_of,
    )
