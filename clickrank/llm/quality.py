"""Threshold-based quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clickrank.llm.frames import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    with_struct_fields,
    split_words,
)

# The most common function words in each language.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 8


class QualityRule(NamedTuple):
    """Inclusive bounds on a count, or on its ratio to the count named by ``per``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", most=0.3),
)
RULES = (
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("few_letters", "n_letters", per="word_chars", least=0.5),
    QualityRule("shouting", "n_capitals", per="n_letters", most=0.5),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.03),
    QualityRule("stuttering", "n_echo_words", per="n_words", most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", least=3),
)


def judge_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Add the counts available to rules, plus ``base_failed``, ``failed_rules`` and ``kept``.

    A document is kept if it passes both the base rules and ``rules``. Rows are evaluated
    independently, so null or duplicate ids have no effect. Null text has no words and fails
    ``too_short``. A ratio with a zero denominator never fails a rule. The stop word check is
    skipped when the optional ``lang`` column names a language with no stop word list.
    """
    return with_struct_fields(docs, _evaluate_rules(docs, rules))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, preserving the input schema."""
    return docs.filter(_evaluate_rules(docs, rules)["kept"])


def _evaluate_rules(docs: DataFrame, rules: Sequence[QualityRule]) -> Column:
    language = col("lang") if "lang" in docs.columns else lit(None)
    counts = _counts(text_or_empty(), language.cast("string"))
    count_names = docs.select(counts).schema[0].dataType.names

    def build_result(bound_counts: Column) -> Column:
        failed_rules = _failed_rule_names([*BASE_RULES, *rules], bound_counts)
        return struct(
            *(bound_counts[name].alias(name) for name in count_names),
            (size(_failed_rule_names(BASE_RULES, bound_counts)) > 0).alias(
                "base_failed"
            ),
            (size(failed_rules) == 0).alias("kept"),
            failed_rules.alias("failed_rules"),
        )

    return bind_once(counts, build_result)


def _failed_rule_names(rules: Sequence[QualityRule], counts: Column) -> Column:
    """Return the names of the rules that the counts violate."""

    def name_if_failed(rule: QualityRule) -> Column:
        value = try_divide(counts[rule.count], counts[rule.per] if rule.per else lit(1))
        return when((value < lit(rule.least)) | (value > lit(rule.most)), rule.name)

    return array_compact(array(*map(name_if_failed, rules)))


def _counts(text: Column, language: Column) -> Column:
    # Listing each word in lower, title and upper case is far cheaper than lowercasing the text.
    all_words = " ".join(STOP_WORDS.values())
    stop_words = sorted(
        set(f"{all_words} {all_words.title()} {all_words.upper()}".split())
    )
    check_stop_words = language.isNull() | language.isin(list(STOP_WORDS))

    def compute_counts(tokens: Column) -> Column:
        words = tokens["words"]
        lines = tokens["lines"]
        letter_runs = tokens["letter_runs"]
        matched_stop_words = F.filter(letter_runs, lambda run: run.isin(stop_words))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": length(array_join(letter_runs, "")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": when(check_stop_words, size(matched_stop_words)),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i + 1))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    tokens = struct(
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0).alias("letter_runs"),
    )
    return bind_once(tokens, compute_counts)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting the n-gram hashes."""

    def hash_ngrams(hashes: Column) -> Column:
        # Inside a lambda, slice would copy the whole array for every n-gram.
        return transform(
            sequence(lit(0), size(hashes) - _REPEAT_WINDOW),
            lambda i: xxhash64(
                *(get(hashes, i + offset) for offset in range(_REPEAT_WINDOW))
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            previous = get(sorted_ngrams, i - 1)
            following = get(sorted_ngrams, i + 1)
            return (ngram["hash"] == previous["hash"]) | (
                ngram["hash"] == following["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: F.least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            bind_once(
                bind_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        )

    ngram_hashes = bind_once(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    return coalesce(
        when(size(words) > _REPEAT_WINDOW, bind_once(ngram_hashes, count_from_hashes)),
        lit(0),
    )
