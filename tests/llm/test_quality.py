"""Tests for quality filtering rules. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from clickrank.llm.plans import quality_verdicts
from clickrank.llm.quality import QualityRule, judge_quality, filter_by_quality
from tests.llm.corpus import documents, make_prose, words
from tests.support import get_physical_plan, rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_metrics_reference(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "é𝄞",
        "#",
        "\n",
        "\n",
        "\t",
        "\x0b",
        "\r",
        " ",
        " ",
        "<|",
    ]
    texts = [
        None,
        "",
        " \n\n",
        "a " * 8,
        "a " * 9,
        "ab c " * 5 + "a bc " * 5,
        make_prose(1, 200_000),
    ]
    texts += [
        " ".join(rng.choices(fragments[: rng.randint(3, 13)], k=80)) for _ in range(150)
    ]
    result = judge_quality(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *compute_metrics_reference(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows(result, "doc_id", *METRIC_COLUMNS) == expected


def test_base_rules_allow_exactly_twenty_words_and_thirty_percent_repetition(spark):
    passage = make_prose("twice", 15)
    texts = [make_prose(1, 19), make_prose(1, 20)]
    texts += [
        f"{passage} {make_prose(2, n_filler_words)} {passage}"
        for n_filler_words in (69, 70)
    ]
    result = judge_quality(documents(spark, enumerate(texts)))
    assert rows(result, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    clean_words = make_prose(1, 60).split()
    lines = [" ".join(clean_words[i : i + 6]) for i in range(0, 60, 6)]
    failing_texts = {
        "word_length": " ".join(
            word * 3 if len(word) > 3 else word for word in clean_words
        ),
        "symbols": " ".join(f"{word}$$" for word in clean_words),
        "few_letters": " ".join(
            [*clean_words[:24], *map(str, range(10**6, 10**6 + 40))]
        ),
        "shouting": " ".join(clean_words).upper(),
        "few_stop_words": " ".join(word for word in clean_words if len(word) > 3),
        "stuttering": " ".join(f"{word} {word}" for word in clean_words),
        "repeated_lines": "\n".join([make_prose(2, 300), *["click here"] * 5]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}… " for line in lines),
        "short_lines": "\n".join(clean_words),
    }
    result = judge_quality(
        documents(spark, [(1, text, rule) for rule, text in failing_texts.items()])
    )
    assert rows(result, "source", "failed_rules") == sorted(
        (rule, (rule,)) for rule in failing_texts
    )


def test_custom_rules_replace_all_but_base_rules(spark):
    docs = documents(
        spark,
        enumerate([make_prose(1, 5), make_prose(1, 30).upper(), make_prose(1, 31)]),
    )
    assert rows(
        filter_by_quality(docs, [QualityRule("too_long", "n_words", most=30)]), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize("lang, kept", [("en", False), (None, False), ("fi", True)])
def test_skips_stop_word_rule_for_unsupported_languages(spark, lang, kept):
    text = " ".join(word for word in make_prose(1, 60).split() if len(word) > 3)
    docs = documents(spark, [(1, text)]).withColumn("lang", lit(lang))
    assert rows(judge_quality(docs), "kept") == [(kept,)]


def test_quality_filter_agrees_with_held_out_labels(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.01/labels.parquet"))
    result = quality_verdicts(spark, str(data_root / "sf0.01")).join(labels, "doc_id")
    confusion_matrix = Counter(
        rows(result.filter("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        <= 0.01 * confusion_matrix.total()
    )
    assert min(confusion_matrix[1, True], confusion_matrix[0, False]) > 20


def test_rules_run_in_one_pass_without_shuffles_or_python_udfs(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    plan = get_physical_plan(judge_quality(docs).filter("kept"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all(coalesce(text") <= 4
