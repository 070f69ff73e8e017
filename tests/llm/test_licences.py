"""Tests for licence detection. The copyright holders and the in-house licence are fictional."""

import re
import textwrap
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clickrank.llm.licence_texts import LICENCE_DIGESTS, LICENCE_TEXTS
from clickrank.llm.licences import licence_digest, scan_licences
from tests.llm.corpus import documents, make_prose, table
from tests.support import get_physical_plan, rows

CATALOGUE_SCHEMA = pa.schema(
    {"licence": pa.string(), "terms": pa.string(), "text": pa.string()}
)
NO_MATCH = ((), None, False)
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")


def run_licence_scan(spark, texts, catalogue=None) -> list[tuple]:
    result = scan_licences(documents(spark, enumerate(texts)), catalogue)
    assert "Python" not in get_physical_plan(result)
    return [
        row[1:]
        for row in rows(result, "doc_id", "licences", "terms", "is_licence_text")
    ]


def test_detects_every_licence_regardless_of_case_layout_and_spelling(spark):
    def reformat(text: str) -> str:
        changed = (
            text.replace("icense", "icence")
            .replace("http:", "https:")
            .replace('"', "”")
        )
        unnumbered = re.sub(r"\n\d\. ", "\n- ", changed)
        lines = textwrap.wrap(unnumbered.upper().replace(" AND ", " & "), 57)
        notice = ["Copyright (c) 2031 Ann Example", "All rights reserved.", ""]
        return "\r\n".join(f" * {line} " for line in notice + lines)

    actual = run_licence_scan(spark, map(reformat, LICENCE_TEXTS.values()))
    expected = [((licence,), True) for licence in LICENCE_TEXTS]
    assert [
        (licences, is_licence_text) for licences, _, is_licence_text in actual
    ] == expected


def test_matching_ignores_copyright_holder_and_line_breaks(spark):
    bsd = " ".join(LICENCE_TEXTS["BSD-3-Clause"].split())
    with_holder = re.sub(
        "(?i)the copyright holders?", "Example, Inc.", LICENCE_TEXTS["BSD-3-Clause"]
    )
    unnumbered = re.sub(r" \d\. ", " ", bsd).replace("HOLDER", "OWNER")
    texts = [
        f"Copyright (c) 2031 Example, Inc.\nAll rights reserved.\n{with_holder}",
        f"Copyright Example, Inc. and others. All\nrights reserved.\n{with_holder}",
        unnumbered.replace(" ", "\n"),
        LICENCE_TEXTS["MIT"].replace("sublicense", "sub-\nlicence"),
    ]
    expected = [(("BSD-3-Clause",), "permissive", True)] * 3 + [
        (("MIT",), "permissive", True)
    ]
    assert run_licence_scan(spark, texts) == expected


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="the system has no licence texts"
)
def test_detects_long_licences_with_and_without_appendix(spark):
    texts, expected = [], []
    for licence in LICENCE_DIGESTS:
        name = licence.removesuffix(".0") if "GPL" in licence else licence
        text = (SYSTEM_LICENCES_DIR / name).read_text(encoding="utf-8")
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        texts += [
            text.replace("[yyyy] [name of copyright owner]", "2031 Ann Example"),
            terms + end_marker,
        ]
        expected += [((licence,), True)] * 2
    assert [
        (licences, is_licence_text)
        for licences, _, is_licence_text in run_licence_scan(spark, texts)
    ] == expected


def test_normalisation_used_by_stored_digests_is_unchanged(spark):
    digest = spark.range(1).select(
        licence_digest(lit(LICENCE_TEXTS["BSD-3-Clause"])).alias("digest")
    )
    assert rows(digest) == [("05e15e384a3111dcbd0c6e8f83d01ce5",)]


def test_modified_licence_text_does_not_match(spark):
    mit = LICENCE_TEXTS["MIT"]
    texts = [
        mit.replace("free of charge", "for a fee"),
        f"{mit} Not for evil.",
        mit[:-40],
    ]
    assert run_licence_scan(spark, texts) == [NO_MATCH] * 3


def test_notices_match_only_entire_lines_or_paragraphs(spark):
    before = make_prose(1, 100_000)
    after = make_prose(2, 30)
    texts = [
        f"{before}\nReleased under the MIT licence!\n{after}",
        f"{after}\n{LICENCE_TEXTS['MPL-2.0']}\n{after}",
        f"// SPDX-License-Identifier: GPL-3.0\n{after}\nLicensed under CC BY-NC 4.0.",
        f"{after}\nAll rights reserved.",
        f"{after}\nIt was never released under the MIT License.",
    ]
    assert run_licence_scan(spark, texts) == [
        (("MIT",), "permissive", False),
        (("MPL-2.0",), "copyleft", False),
        (("CC-BY-NC-4.0", "GPL-3.0"), "restricted", False),
        (("All-Rights-Reserved",), "restricted", False),
        NO_MATCH,
    ]


def test_custom_catalogue_allows_nulls_and_duplicates(spark):
    custom_licence = ("House-1", "restricted", "For our eyes only.")
    catalogue = table(
        spark,
        CATALOGUE_SCHEMA,
        [custom_licence, custom_licence, ("Blank", "permissive", None)],
    )
    texts = [None, "", "...", "for our\neyes ONLY", "Released under the MIT License."]
    actual = run_licence_scan(spark, texts, catalogue)
    assert actual == [NO_MATCH] * 3 + [(("House-1",), "restricted", True), NO_MATCH]
