"""Detect and mask personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, URL schemes, digits and keywords.
A small parser for each kind then expands around its anchor and validates the match. The rest of
the text is not rescanned.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.batches import add_text_columns, temp_column_name

# Kinds identified by syntax alone. Their spans are reported even when they overlap.
CORE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE_CHARS = re.compile(r"[ ().0-9-]*+")
_PHONE_NUMBER = re.compile(r"\+?[0-9](?:[ ().-]{0,2}[0-9]){9,14}?(?![0-9])")
_CARD_LAYOUT = re.compile(
    r"(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
)
_IPV6_CANDIDATE = re.compile(r"[0-9A-Fa-f:]{6,39}+(?!\w)")
_URL_CREDENTIALS = re.compile(r"[^\s/?#@:\[]++:[^\s/?#@\[]++(?=@)")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ACCOUNT_VALUE = re.compile(
    r"(?i:\.? ?(?:number|no\.?|id))?[ :=#]{1,4}([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})\b"
)
_SECRET_VALUE = re.compile(
    r"[\"']? {0,2}[:=] {0,2}[\"']?([A-Za-z0-9_+/=@#$%^&*!~-]{8,}+)"
)
_ACCESS_KEY = re.compile(r"\b(?:A[KS]IA[A-Z0-9]{16}|gh[pos]_[A-Za-z0-9]{36})\b")
_STREET_PREFIX = re.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]{1,19}){1,3}\Z")
_MAX_STREET_PREFIX_CHARS = 68


class Span(NamedTuple):
    """A personal data match. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _Anchor(NamedTuple):
    """An anchor's offsets, with ``floor`` as the leftmost offset a parser may expand to."""

    start: int
    end: int
    floor: int


class _ParseResult(NamedTuple):
    """The range a parser consumed. Anchors before ``end`` are skipped for it, even if invalid."""

    start: int
    end: int
    valid: bool = True


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``, the (kind, start, end) of each personal data match, sorted by start then kind.

    Spans of each kind are the leftmost non-overlapping matches; substrings of a candidate that fails
    validation are not retried. Kinds outside ``CORE_KINDS`` are reported unless contained in a core
    span. Null or empty texts have no spans. Each row is scanned in full and independently, so
    duplicates are preserved and empty input yields empty output. An existing ``spans`` column is
    overwritten.
    """

    def scan_batch(texts: pa.Array) -> list:
        scanner = _Scanner()
        return [[scanner.spans(text) for text in texts.to_pylist()]]

    return add_text_columns(
        docs, text_col, "spans array<struct<kind:string,start:int,end:int>>", scan_batch
    )


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, and masking repeats until no matches remain.
    Null texts, texts without matches and all other columns are unchanged, and all rows are kept.
    """

    def mask_batch(texts: pa.Array) -> list:
        scanner = _Scanner()
        return [[scanner.masked(text) for text in texts.to_pylist()]]

    masked_col = temp_column_name()
    masked_df = add_text_columns(docs, text_col, f"{masked_col} string", mask_batch)
    return masked_df.withColumn(text_col, F.coalesce(masked_col, text_col)).drop(
        masked_col
    )


class _Scanner:
    """An Aho-Corasick scanner that dispatches each anchor match to its registered parsers."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for parser_id, (_, _, anchors) in enumerate(_PARSERS):
            for anchor in anchors:
                parsers_by_anchor[anchor].append(parser_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, parser_ids in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parser_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        min_starts, matches = [0] * len(_PARSERS), []
        # Lowercasing the bytes only affects A-Z, so offsets still match the original text.
        for last_index, (length, parser_ids) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            start = last_index + 1 - length
            for parser_id in parser_ids:
                if start < min_starts[parser_id]:
                    continue
                kind, parse, _ = _PARSERS[parser_id]
                if result := parse(
                    text, _Anchor(start, last_index + 1, min_starts[parser_id])
                ):
                    min_starts[parser_id] = result.end
                    if result.valid:
                        matches.append(
                            (
                                result.start,
                                parser_id,
                                Span(kind, result.start, result.end),
                            )
                        )
        spans, core_end = [], 0
        for _, _, span in sorted(matches):
            if span.kind in CORE_KINDS:
                core_end = max(core_end, span.end)
            elif span.end <= core_end or span in spans[-1:]:
                continue
            spans.append(span)
        return spans

    def masked(self, text: str) -> str | None:
        """Return the masked text, or None if there is nothing to mask."""
        result = None
        while spans := self.spans(text):
            parts, position = [], 0
            for span in spans:
                if span.start >= position:
                    parts += [text[position : span.start], f"[{span.kind.upper()}]"]
                position = max(position, span.end)
            result = text = "".join(parts) + text[position:]
        return result


def _parse_email(text: str, anchor: _Anchor) -> _ParseResult | None:
    start = anchor.start
    while start > anchor.floor and text[start - 1] in _EMAIL_LOCAL_CHARS:
        start -= 1
    domain = _DOMAIN.match(text, anchor.end)
    return (
        _ParseResult(start, domain.end()) if domain and start < anchor.start else None
    )


def _parse_ipv4(text: str, anchor: _Anchor) -> _ParseResult:
    address = _DOTTED_NUMBERS.match(text, anchor.start)
    octets = [octet.lstrip("0") or "0" for octet in address[0].split(".")]
    valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return _ParseResult(*address.span(), valid)


def _parse_card(text: str, anchor: _Anchor) -> _ParseResult:
    number = _GROUPED_DIGITS.match(text, anchor.start)
    return _ParseResult(*number.span(), _is_card_number(number[0]))


def _parse_phone(text: str, anchor: _Anchor) -> _ParseResult:
    number = _PHONE_CHARS.match(text, anchor.start + 1)[0].rstrip(" ().-")
    valid = 10 <= sum(map(str.isdigit, number)) <= 15
    return _ParseResult(anchor.start, anchor.start + 1 + len(number), valid)


def _parse_phone_in_context(text: str, anchor: _Anchor) -> _ParseResult | None:
    """Parse a number after ``tel:`` or ``sms:``, or an international one followed by other numbers."""
    is_international = text[anchor.start] == "+"
    number = _PHONE_NUMBER.match(text, anchor.start if is_international else anchor.end)
    return number and _ParseResult(*number.span(), _is_word_start(text, anchor.start))


def _parse_formatted_card(text: str, anchor: _Anchor) -> _ParseResult | None:
    """Parse a card number in a standard format, even when it is adjacent to other numbers."""
    number = (
        _CARD_LAYOUT.match(text, anchor.start)
        if _is_word_start(text, anchor.start)
        else None
    )
    return (
        _ParseResult(*number.span()) if number and _is_card_number(number[0]) else None
    )


def _parse_ipv6(text: str, anchor: _Anchor) -> _ParseResult | None:
    start = anchor.start
    while (
        start > max(anchor.floor, anchor.start - 4)
        and text[start - 1] in string.hexdigits
    ):
        start -= 1
    if not (address := _IPV6_CANDIDATE.match(text, start)) or not _is_word_start(
        text, start
    ):
        return None
    try:
        return _ParseResult(
            *address.span(), not ipaddress.IPv6Address(address[0]).is_reserved
        )
    except ValueError:
        return _ParseResult(*address.span(), valid=False)


def _parse_url_credentials(text: str, anchor: _Anchor) -> _ParseResult | None:
    credentials = _URL_CREDENTIALS.match(text, anchor.end)
    return credentials and _ParseResult(*credentials.span())


def _parse_iban(text: str, anchor: _Anchor) -> _ParseResult | None:
    if not (number := _IBAN.match(text, max(anchor.start - 2, anchor.floor))):
        return None
    compact = number[0].replace(" ", "")
    remainder = (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
    )
    return _ParseResult(*number.span(), len(compact) >= 15 and remainder == 1)


def _parse_account_number(text: str, anchor: _Anchor) -> _ParseResult | None:
    value = _ACCOUNT_VALUE.match(text, anchor.end)
    return value and _ParseResult(*value.span(1), _is_word_start(text, anchor.start))


def _parse_secret_assignment(text: str, anchor: _Anchor) -> _ParseResult | None:
    value = _SECRET_VALUE.match(text, anchor.end)
    return value and _ParseResult(*value.span(1), any(map(str.isdigit, value[1])))


def _parse_access_key(text: str, anchor: _Anchor) -> _ParseResult | None:
    key = _ACCESS_KEY.match(text, anchor.start)
    return key and _ParseResult(*key.span())


def _parse_street_address(text: str, anchor: _Anchor) -> _ParseResult | None:
    if (
        not text[anchor.start + 1].isupper()
        or text[anchor.end : anchor.end + 1].isalnum()
    ):
        return None
    prefix = _STREET_PREFIX.search(
        text, max(anchor.floor, anchor.start - _MAX_STREET_PREFIX_CHARS), anchor.start
    )
    return prefix and _ParseResult(prefix.start(), anchor.end)


def _is_word_start(text: str, position: int) -> bool:
    return position == 0 or not text[position - 1].isalnum()


def _is_card_number(number: str) -> bool:
    """Return whether ``number`` has 14 to 19 digits and passes the Luhn check."""
    digits = number.replace(" ", "").replace("-", "")
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


_DIGITS = tuple(string.digits)
_COUNTRY_PREFIXES = tuple(f"+{digit}" for digit in _DIGITS)

# (kind, parser, lowercase anchors). The order breaks ties between spans with the same start.
_PARSERS = (
    ("email", _parse_email, ("@",)),
    ("ip", _parse_ipv4, _DIGITS),
    ("card", _parse_card, _DIGITS),
    ("phone", _parse_phone, _COUNTRY_PREFIXES),
    ("tel", _parse_phone_in_context, (*_COUNTRY_PREFIXES, "tel:", "sms:")),
    ("address", _parse_ipv6, (":",)),
    (
        "address",
        _parse_street_address,
        (" street", " avenue", " road", " boulevard", " lane", " drive"),
    ),
    ("login", _parse_url_credentials, ("://",)),
    ("account", _parse_formatted_card, _DIGITS),
    ("account", _parse_iban, _DIGITS),
    (
        "account",
        _parse_account_number,
        ("account", "acct", "ssn", "passport", "routing"),
    ),
    (
        "secret",
        _parse_secret_assignment,
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
    ),
    ("secret", _parse_access_key, ("akia", "asia", "ghp_", "gho_", "ghs_")),
)
