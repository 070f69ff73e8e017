"""Tests for line template mining. The names, addresses and log lines are synthetic."""

from clickrank.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_template_lines,
)
from tests.llm.corpus import documents, replace_words, number_to_letters, make_prose
from tests.support import get_physical_plan, rows

TREE = TemplateTreeConfig(min_texts=4)


def test_masks_variable_fields_and_drops_only_template_lines(spark):
    def make_boilerplate(n: int) -> list[str]:
        return [
            "Accept all cookies",
            f"Posted by {number_to_letters(n)} in the {number_to_letters(n + 50)} section",
            f"2024-01-{n:02} request from 10.0.0.{n} took {7 * n} ms",
            f" Write to\t{number_to_letters(n)}@example.org  today\r",
        ]

    content = [
        [make_prose(n, 12), "", make_prose(-n - 1, 30), f"{n} {n + 1}"]
        for n in range(6)
    ]
    texts = [
        "\n".join(
            [
                content[n][0],
                *make_boilerplate(n),
                *content[n][1:],
                make_boilerplate(n)[0],
            ]
        )
        for n in range(6)
    ]
    docs = documents(spark, enumerate(texts))
    assert set(rows(find_template_lines(docs, TREE), "template", "n_texts")) == {
        ("Accept all cookies", 6),
        ("Posted by <*> in the <*> section", 6),
        ("<*> request from <*> took <*> ms", 6),
        ("Write to <*> today", 6),
    }
    cleaned = drop_template_lines(docs, TREE)
    expected = [(n, "\n".join(content[n]), 5) for n in range(6)]
    assert rows(cleaned, "doc_id", "text", "n_dropped_lines") == expected
    assert "Python" not in get_physical_plan(cleaned)


def test_template_requires_min_distinct_texts(spark):
    texts = [
        f"{make_prose(n, 9)}\nin four texts" + "\nin three texts" * 5 * (n > 0)
        for n in range(4)
    ]
    texts += [make_prose("copied", 9)] * 20
    matches = find_template_lines(documents(spark, enumerate(texts)), TREE)
    assert set(rows(matches, "template")) == {("in four texts",)}


def test_lines_in_same_leaf_form_template_only_if_similar(spark):
    def make_variant(seed: str, n: int, *positions: int) -> str:
        return replace_words(
            make_prose(seed, 16), *positions, mark=number_to_letters(n)
        )

    texts = [
        "\n".join(
            [
                make_variant("three fields", n, 2, 6, 10),
                make_variant("four fields", n, 2, 4, 5, 6),
                make_variant("another leaf each", n, 1),
                f"It is {make_prose(n, 3)}",
                make_variant("half are fields", n, 2, 3, 5, 7, 9, 11, 13, 15),
                make_variant("over half are fields", n, 2, 3, 4, 5, 7, 9, 11, 13, 15),
            ]
        )
        for n in range(8)
    ]
    matches = find_template_lines(documents(spark, enumerate(texts)), TREE)
    assert rows(matches, "line_nos") == [((0,),)] * 8 + [((1,),)] * 8 + [((4,),)] * 8


def test_template_allows_many_fields_throughout_line(spark):
    def make_boilerplate(n: int) -> str:
        a, b, c, d = (number_to_letters(100 * field + n) for field in range(1, 5))
        byline = f"This article was written by {a} {b} and reviewed by {c} {d} for the news desk"
        return f"{byline}\n{replace_words(make_prose('form', 40), *range(2, 40, 2), mark=number_to_letters(n))}"

    docs = documents(
        spark, [(n, f"{make_prose(n, 16)}\n{make_boilerplate(n)}") for n in range(10)]
    )
    cleaned = rows(drop_template_lines(docs), "doc_id", "text", "n_dropped_lines")
    assert cleaned == [(n, make_prose(n, 16), 2) for n in range(10)]


def test_lines_sharing_only_numeric_tokens_are_not_merged(spark):
    messages = [
        "disk is nearly full",
        "user has logged out",
        "job ended without errors",
    ]
    texts = [
        "\n".join(
            f"{n} {n}:00 10.0.0.{n} #{n} {message}"
            for message in [*messages, make_prose(n, 3) + " 1"]
        )
        for n in range(4)
    ]
    matches = find_template_lines(documents(spark, enumerate(texts)), TREE)
    assert set(rows(matches, "template", "line_nos")) == {
        (f"<*> <*> <*> <*> {message}", (line_no,))
        for line_no, message in enumerate(messages)
    }


def test_frequent_field_values_do_not_split_template(spark):
    texts = [
        f"Filed by {number_to_letters(a)} on the {number_to_letters(b)} desk today"
        for a in range(5)
        for b in range(5)
    ]
    matches = find_template_lines(documents(spark, enumerate(texts)), TREE)
    assert rows(matches, "template") == [("Filed by <*> on the <*> desk today",)] * 25


def test_rare_and_dominant_field_values_share_template(spark):
    authors = ["admin"] * 9 + ["Ann", "Bo"]
    texts = [
        f"{make_prose(n, 5)}\nPosted by {author} in the news"
        for n, author in enumerate(authors)
    ]
    matches = find_template_lines(documents(spark, enumerate(texts)), TREE)
    assert (
        rows(matches, "template", "n_texts") == [("Posted by <*> in the news", 11)] * 11
    )


def test_preserves_null_texts_and_cleans_duplicates_identically(spark):
    regular_records = [(n, f"{make_prose(n, 5)}\nshare this page") for n in range(2, 6)]
    edge_cases = [(None, None), (0, ""), (1, "share this page"), (1, "share this page")]
    cleaned = drop_template_lines(documents(spark, edge_cases + regular_records), TREE)
    actual = rows(
        cleaned.filter("doc_id IS NULL OR doc_id < 2"),
        "doc_id",
        "text",
        "n_dropped_lines",
    )
    assert actual == [(0, "", 0), (1, "", 1), (1, "", 1), (None, None, 0)]


def test_keep_first_preserves_near_duplicate_with_lowest_id(spark):
    article = make_prose("article", 40)
    near_duplicates = [
        (doc_id, replace_words(article, 10 + n))
        for n, doc_id in enumerate([None, 8, 3, 5, 9])
    ]
    cleaned = drop_template_lines(
        documents(spark, near_duplicates), TREE, keep_first=True
    )
    assert rows(cleaned.filter("text != ''"), "doc_id", "text") == [near_duplicates[2]]
