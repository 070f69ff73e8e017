"""Tests for PII detection and redaction. All addresses, numbers, keys and passwords are fake."""

import random
import re
from hashlib import sha256

import pytest

from clickrank.llm.personal_data import (
    Scanner,
    find_personal_data,
    redact_personal_data,
)
from clickrank.llm.plans import personal_data_spans
from tests.llm.corpus import documents, make_prose
from tests.support import rows

SCANNER = Scanner()


def is_valid_card_number(digits: list[str]) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


CORE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda value, digits: is_valid_card_number(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def find_pii_reference(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in CORE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def test_anchor_expansion_matches_full_text_regex_scan():
    rng = random.Random(1)
    fragments = [*"@@...--++  ()\n_İ𝄞٣", "a", "b.c", "1", "007", "25.", "256", "1.2.3"]
    fragments += ["4111 1111", "55501"]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=30))
        expected = find_pii_reference(text)
        assert [
            span for span in SCANNER.spans(text) if span.kind in CORE_PII_RULES
        ] == expected, text
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(CORE_PII_RULES)


@pytest.mark.parametrize(
    "text, kind, value",
    [
        ("host 2001:db8::8a2e:7334, up", "ipv6", "2001:db8::8a2e:7334"),
        ("see ftp://ann:pw@files/x", "url_login", "ftp://ann:pw@files"),
        ("Tel: (020) 7946 0000.", "local_phone", "(020) 7946 0000"),
        ("at 12 Old Mill Road, then", "street_address", "12 Old Mill Road"),
        ("IBAN GB82 WEST 1234 5698 7654 32 is", "iban", "GB82 WEST 1234 5698 7654 32"),
        ("SSN: 078-05-1120", "ssn", "078-05-1120"),
        ("Account no. 12-345678 was", "account", "12-345678"),
        ('İ authToken = "0a1b2c3d4e"', "secret", "0a1b2c3d4e"),
        ("db_password=s3cr3t-x; next", "secret", "s3cr3t-x"),
        (f"key AKIA{'X' * 16}.", "access_key", f"AKIA{'X' * 16}"),
    ],
)
def test_detects_additional_pii_kinds_from_context(text, kind, value):
    (span,) = SCANNER.spans(text)
    assert (span.kind, text[span.start : span.end]) == (kind, value)


def test_detects_adjacent_numbers_as_separate_spans():
    text = "+1 (202) 555-0100 4111111111111111 4111 1111 1111 1111 a@b.cd"
    assert [
        (span.kind, text[span.start : span.end]) for span in SCANNER.spans(text)
    ] == [
        ("email", "a@b.cd"),
        ("card_in_run", "4111111111111111"),
        ("card_in_run", "4111 1111 1111 1111"),
        ("phone_in_run", "+1 (202) 555-0100"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Meet @ 10:30:15 or see https://example.org/a@b, version 1.2.3, std::vector",
        "The secret: patience. A token of thanks, on account of 3 roads and a hotel 123 456 789",
        "IBAN GB82 WEST 1234 5698 7654 33, 4111 1111 1111 1112, 1.2.3.256, +1 555",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "a:", "+1 ", "token=", "://", " road"]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    text = f"{unit * 100_000}\nann@example.org"
    assert ("email", len(text) - 15, len(text)) in SCANNER.spans(text)


def test_redacts_overlapping_spans_once(spark):
    text = "mail ann@10.0.0.1, pay 4111-1111-1111-1111"
    docs = documents(spark, [(1, text), (1, text), (None, None)])
    expected = [(1, "mail [EMAIL], pay [CARD]")] * 2 + [(None, "")]
    assert rows(redact_personal_data(docs), "doc_id", "text") == expected
    assert find_personal_data(docs).filter("doc_id IS NULL").first().spans == []


def test_report_uses_code_point_offsets_and_hashes_core_pii_spans(spark, tmp_path):
    long_text = make_prose(1, 200_000)
    texts = [None, "𝄞 1.2.3.4 a@b.cd token=abc123", f"{long_text} a@b.cd"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    core_spans = "email:10:16,ip:2:9"
    trailing_span = f"email:{len(long_text) + 1}:{len(long_text) + 7}"
    assert rows(personal_data_spans(spark, str(tmp_path))) == [
        (0, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
        (
            1,
            1,
            1,
            0,
            0,
            sha256(core_spans.encode()).hexdigest(),
            f"{core_spans},secret:23:29",
        ),
        (2, 1, 0, 0, 0, sha256(trailing_span.encode()).hexdigest(), trailing_span),
    ]
