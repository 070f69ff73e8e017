"""PII detection by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords such as
``iban``. Parsers run only at those positions, each extracting and validating one kind of value.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from clickrank.llm.batches import make_row_udf
from clickrank.llm.frames import text_or_empty

Bounds = tuple[int, int]
# Arguments: the text, the anchor's start and end, and the minimum start offset of a value.
Parser = Callable[[str, int, int, int], Bounds | None]


class Span(NamedTuple):
    """The kind and code point offsets of a detected value; the end is exclusive."""

    kind: str
    start: int
    end: int


class Detector(NamedTuple):
    """Lowercase anchors, a parser and a validator for one kind of PII.

    Adjacent numbers are parsed as a single run, which fails validation. Matches of ``parts``
    within that run that pass validation are reported as ``<kind>_in_run``.
    """

    kind: str
    anchors: Iterable[str]
    parse: Parser
    is_valid: Callable[[str], bool] = bool
    parts: re.Pattern | None = None

    def confirm(self, text: str, start: int, end: int) -> list[Span]:
        if self.is_valid(text[start:end]):
            return [Span(self.kind, start, end)]
        matches = self.parts.finditer(text, start, end) if self.parts else ()
        return [
            Span(f"{self.kind}_in_run", *m.span())
            for m in matches
            if self.is_valid(m[0])
        ]


def make_prefix_parser(value_pattern: str) -> Parser:
    """Build a parser for values that start with their anchor."""
    pattern = re.compile(value_pattern, re.ASCII)

    def parse(text: str, start: int, end: int, min_start: int) -> Bounds | None:
        match = pattern.match(text, start)
        return match and match.span()

    return parse


def make_keyword_parser(separator_pattern: str, value_pattern: str) -> Parser:
    """Build a parser for values after a keyword, which must not be the suffix of a longer word."""
    pattern = re.compile(f"(?i:{separator_pattern})({value_pattern})", re.ASCII)

    def parse(text: str, start: int, end: int, min_start: int) -> Bounds | None:
        if text[start - 1 : start].islower() and text[start].islower():
            return None
        match = pattern.match(text, end)
        return match and match.span(1)

    return parse


def make_infix_parser(
    left_chars: str, right_pattern: str, *, may_lead: bool = False
) -> Parser:
    """Build a parser for ``left_chars`` before the anchor and ``right_pattern`` starting at it."""
    allowed = frozenset(left_chars)
    pattern = re.compile(right_pattern, re.ASCII)

    def parse(text: str, start: int, end: int, min_start: int) -> Bounds | None:
        value_start = start
        while value_start > min_start and text[value_start - 1] in allowed:
            value_start -= 1
        match = pattern.match(text, start) if may_lead or value_start < start else None
        return match and (value_start, match.end())

    return parse


def make_suffix_parser(left_pattern: str, longest: int) -> Parser:
    """Build a parser for values ending in an anchor word, looking back ``longest`` characters."""
    pattern = re.compile(left_pattern + r"\Z")

    def parse(text: str, start: int, end: int, min_start: int) -> Bounds | None:
        if text[end : end + 1].isalnum():
            return None
        match = pattern.search(text, max(min_start, start - longest), start)
        return match and (match.start(), end)

    return parse


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_secret(value: str) -> bool:
    """Reject alphabetic values: a plain word after "password:" is most likely prose."""
    return not value.rstrip(".").isalpha()


_ALPHANUMERIC = string.ascii_letters + string.digits
_NUMBER_LABEL_PATTERN = r"(?: (?:number|no\.?|id))?[ :=#.]{1,4}"
_CARD_PART_PATTERN = re.compile(
    r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)"
)
_PHONE_PART_PATTERN = re.compile(r"\+(?:[ ().-]*+\d){9,15}?(?= )")

DETECTORS = (
    Detector(
        "email",
        "@",
        make_infix_parser(
            _ALPHANUMERIC + "._%+-", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
    ),
    Detector(
        "ip", string.digits, make_prefix_parser(r"(?<!\d)\d++(?:\.\d++){3}"), _is_ipv4
    ),
    Detector(
        "card",
        string.digits,
        make_prefix_parser(r"\d(?:[ -]?\d)++"),
        _is_card,
        _CARD_PART_PATTERN,
    ),
    Detector(
        "phone",
        "+",
        make_prefix_parser(r"\+\d[ ().\d-]+\d"),
        _is_phone,
        _PHONE_PART_PATTERN,
    ),
    Detector(
        "ipv6",
        ":",
        make_infix_parser(
            _ALPHANUMERIC, r"(?:::?[0-9A-Fa-f]{1,4}){1,7}(?!\w)", may_lead=True
        ),
        _is_ipv6,
    ),
    Detector(
        "url_login",
        ["://"],
        make_infix_parser(_ALPHANUMERIC + "+", r"://[^\s/@]++@[\w-]+(?:\.[\w-]+)*"),
    ),
    Detector(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        make_keyword_parser(_NUMBER_LABEL_PATTERN, r"\(?\d[ ().\d-]{5,20}\d"),
        _is_phone,
    ),
    Detector(
        "street_address",
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
        make_suffix_parser(
            r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w.'-]{0,19}){1,3}", longest=70
        ),
    ),
    Detector(
        "iban",
        ["iban"],
        make_keyword_parser(
            _NUMBER_LABEL_PATTERN,
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3}|[A-Z\d]{1,3})?\b",
        ),
        _is_iban,
    ),
    Detector(
        "ssn",
        ["ssn", "social security"],
        make_keyword_parser(
            _NUMBER_LABEL_PATTERN,
            r"(?!000|666|9)\d{3}[ -]?(?!00)\d\d[ -]?(?!0000)\d{4}\b",
        ),
    ),
    Detector(
        "account",
        ["account", "acct", "konto", "compte", "cuenta", "passport"],
        make_keyword_parser(_NUMBER_LABEL_PATTERN, r"[A-Z]{0,3}\d(?:-?\d){5,19}\b"),
    ),
    Detector(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
        make_keyword_parser(r"""["']? ?[:=] ?["']?""", r"""[^\s"',;]{6,}"""),
        _is_secret,
    ),
    # The published prefixes of AWS access keys and GitHub tokens.
    Detector(
        "access_key",
        ["akia", "ghp_"],
        make_prefix_parser(r"(?<![A-Za-z\d])(?:AKIA[A-Z\d]{16}|ghp_[A-Za-z\d]{36})\b"),
    ),
)


class Scanner:
    """Scan text for PII using a single Aho-Corasick automaton over all detector anchors."""

    def __init__(self, detectors: Iterable[Detector] = DETECTORS):
        self._detectors = list(detectors)
        self._anchors = ahocorasick.Automaton()
        for index, detector in enumerate(self._detectors):
            for anchor in detector.anchors:
                _, detector_indices = self._anchors.get(anchor, (0, ()))
                self._anchors.add_word(
                    anchor, (len(anchor), (*detector_indices, index))
                )
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in the text, ordered by kind and then by start."""
        # Unlike str.lower, this preserves code point offsets.
        lowercased = text.encode("ascii", "replace").lower().decode()
        consumed = [0] * len(self._detectors)
        matches = []
        for last, (length, detector_indices) in self._anchors.iter(lowercased):
            start = last + 1 - length
            for index in detector_indices:
                if start < consumed[index]:
                    continue
                detector = self._detectors[index]
                if bounds := detector.parse(text, start, last + 1, consumed[index]):
                    consumed[index] = bounds[1]
                    matches += [
                        (index, span) for span in detector.confirm(text, *bounds)
                    ]
        return [span for _, span in sorted(matches, key=self._order)]

    def redact(self, text: str) -> str:
        """Replace each PII span with ``[KIND]``; overlapping spans share the first placeholder."""
        parts, cursor = [], 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    def _order(self, match: tuple[int, Span]) -> tuple:
        index, span = match
        return span.kind != self._detectors[index].kind, index, span.start


def find_personal_data(
    docs: DataFrame, detectors: Iterable[Detector] = DETECTORS
) -> DataFrame:
    """Add ``spans``, the ``kind, start, end`` of each PII match, ordered by kind and then by start.

    Kinds follow detector order, with ``<kind>_in_run`` matches last. Each detector matches left to
    right without overlap; spans of different kinds may overlap. Rows are scanned independently, so
    null or duplicate ids have no effect. Null text yields no spans.
    """
    spans_udf = make_row_udf(
        Scanner(detectors).spans, "array<struct<kind:string,start:bigint,end:bigint>>"
    )
    return docs.withColumn("spans", spans_udf(text_or_empty()))


def redact_personal_data(
    docs: DataFrame, detectors: Iterable[Detector] = DETECTORS
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``; null text becomes empty."""
    return docs.withColumn(
        "text", make_row_udf(Scanner(detectors).redact, "string")(text_or_empty())
    )
