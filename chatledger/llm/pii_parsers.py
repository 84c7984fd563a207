"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes text with ASCII letters lowercased, the anchor's offsets, and `floor`, the minimum
start offset of a span. It returns the offset it scanned to and the matched span, if any. Anchors
before that offset are not passed to it again, so parsing is linear in the text length.
"""

import ipaddress
import string
from collections.abc import Callable, Container
from functools import partial

ParseResult = tuple[int, tuple[int, int] | None]

DIGITS = frozenset(string.digits)
HEX = DIGITS | set("abcdef")
_LETTERS = frozenset(string.ascii_lowercase)
_ALNUM = DIGITS | _LETTERS
_DOMAIN_LABEL_CHARS = _ALNUM | {"-"}
_LOCAL_PART_CHARS = _ALNUM | set("._%+-")
# Limited to scripts that separate words with spaces, so address boundaries can be detected.
_NON_ASCII_LETTERS = frozenset(filter(str.isalpha, map(chr, range(0xC0, 0x800))))
_WIDE_LABEL = _DOMAIN_LABEL_CHARS | _NON_ASCII_LETTERS
_WIDE_LOCAL = _LOCAL_PART_CHARS | _NON_ASCII_LETTERS
_PHONE_CHARS = DIGITS | set(" ().-")
_GROUP_STARTS = tuple(
    separator + digit for separator in " -" for digit in string.digits
)
_IPV6_CHARS = HEX | set(":.")
_USER_INFO_CHARS = _ALNUM | set("-._~%!$&*+=:")
_SECRET_CHARS = _ALNUM | set("-_./+=~!@#$%^&*")
# Spellings of the dot in an email address, and the text allowed between a keyword and its value.
_DOT_VARIANTS = (" [dot] ", " (dot) ", "[dot]", "(dot)", "[.]", ".")
_FILLER_WORDS = ("number", "num", "no", "nr", "id", "is")
_SEPARATOR_CHARS = frozenset(" \t:=#.\"'")


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an ASCII email address whose domain has at least two labels."""
    return _parse_email_address(
        text, start, end, floor, _LOCAL_PART_CHARS, _DOMAIN_LABEL_CHARS, (".",)
    )


def mailbox(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address that may have non-ASCII letters or an obfuscated at-sign and dots."""
    return _parse_email_address(
        text, start, end, floor, _WIDE_LOCAL, _WIDE_LABEL, _DOT_VARIANTS
    )


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    first = _scan_backward(text, start, DIGITS, floor)
    last = _scan_forward(text, start, DIGITS)
    for _ in range(3):
        if text[last : last + 1] != "." or text[last + 1 : last + 2] not in DIGITS:
            return floor, None
        last = _scan_forward(text, last + 1, DIGITS)
    octets = [octet.lstrip("0") for octet in text[first:last].split(".")]
    return _make_parse_result(
        first, last, all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address, requiring at least three groups to exclude scoped names in code."""
    first = _scan_backward(text, start, _IPV6_CHARS, floor)
    scan_end = _scan_forward(text, end, _IPV6_CHARS)
    if _is_alnum_at(text, first - 1):
        first = text.index(":", first) + 1
    candidate = text[first:scan_end].rstrip(".")
    if (
        _is_alnum_at(text, first + len(candidate))
        or len(candidate.replace(":", " ").split()) < 3
    ):
        return scan_end, None
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return scan_end, None
    return _make_parse_result(
        first, first + len(candidate), not DIGITS.isdisjoint(candidate)
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a Luhn-valid card number of 12 to 19 digits, allowing single spaces or hyphens."""
    last = _scan_digit_groups(text, start)
    digits = _extract_digits(text[start:last])
    return _make_parse_result(
        start, last, 12 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number: `+` and 9 to 15 digits, allowing spaces, parentheses, dots and hyphens."""
    candidate = text[start : _scan_forward(text, end, _PHONE_CHARS)].rstrip(" ().-")
    return _make_parse_result(
        start, start + len(candidate), 9 <= len(_extract_digits(candidate)) <= 15
    )


def credentials(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the `user:password` between a URL's scheme and its host."""
    last = _scan_forward(text, end, _USER_INFO_CHARS)
    return _make_parse_result(
        end, last, text[last : last + 1] == "@" and ":" in text[end : last - 1]
    )


def _parse_after_keyword(
    value: Callable, text: str, start: int, end: int, floor: int
) -> ParseResult:
    """Parse the value after a whole-word keyword, skipping separators and filler words."""
    if _is_alnum_at(text, start - 1) or text[end : end + 1].isalpha():
        return end, None
    first = _scan_forward(text, end, _SEPARATOR_CHARS | {"_"})
    for filler in _FILLER_WORDS:
        filler_end = first + len(filler)
        if (
            text.startswith(filler, first)
            and text[filler_end : filler_end + 1] in _SEPARATOR_CHARS
        ):
            first = _scan_forward(text, filler_end, _SEPARATOR_CHARS)
    return value(text, first, text[end:first])


def _parse_local_phone_value(text: str, first: int, _: str) -> ParseResult:
    candidate = text[first : _scan_forward(text, first, _PHONE_CHARS)].rstrip(" ().-")
    return _make_parse_result(
        first, first + len(candidate), 7 <= len(_extract_digits(candidate)) <= 15
    )


def _parse_iban_value(text: str, first: int, _: str) -> ParseResult:
    """Consume groups until the IBAN checksum passes, since the next word can look like a group."""
    candidate, last = "", first - 1
    while len(candidate) < 34 and text[last + 1 : last + 2] in _ALNUM:
        group_start = last + 1
        last = _scan_forward(text, last + 1, _ALNUM)
        candidate += text[group_start:last]
        if (
            15 <= len(candidate) <= 34
            and candidate[:2].isalpha()
            and candidate[2:4].isdigit()
        ):
            number = "".join(
                str(int(char, 36)) for char in candidate[4:] + candidate[:4]
            )
            if int(number) % 97 == 1:
                return last, (first, last)
        if text[last : last + 1] != " ":
            break
    return first, None


def _parse_account_value(text: str, first: int, _: str) -> ParseResult:
    last = _scan_digit_groups(text, first)
    return _make_parse_result(
        first, last, 8 <= len(_extract_digits(text[first:last])) <= 20
    )


def _parse_ssn_value(text: str, first: int, _: str) -> ParseResult:
    last = _scan_digit_groups(text, first)
    digits = _extract_digits(text[first:last])
    is_valid_area = "000" < digits[:3] < "900" and digits[:3] != "666"
    return _make_parse_result(
        first, last, len(digits) == 9 and is_valid_area and digits[3:5] != "00"
    )


def _parse_secret_value(text: str, first: int, between: str) -> ParseResult:
    candidate = text[first : _scan_forward(text, first, _SECRET_CHARS)].rstrip(".")
    is_assignment = ":" in between or "=" in between
    looks_random = not DIGITS.isdisjoint(candidate) and not _LETTERS.isdisjoint(
        candidate
    )
    return _make_parse_result(
        first,
        first + len(candidate),
        is_assignment and looks_random and len(candidate) >= 8,
    )


local_phone = partial(_parse_after_keyword, _parse_local_phone_value)
iban = partial(_parse_after_keyword, _parse_iban_value)
account = partial(_parse_after_keyword, _parse_account_value)
social_security = partial(_parse_after_keyword, _parse_ssn_value)
secret = partial(_parse_after_keyword, _parse_secret_value)


def _parse_email_address(
    text: str,
    start: int,
    end: int,
    floor: int,
    local_chars: Container,
    label_chars: Container,
    dots: tuple,
) -> ParseResult:
    first, last, n_labels = (
        _scan_backward(text, start, local_chars, floor),
        _scan_forward(text, end, label_chars),
        1,
    )
    if first == start or last == end:
        return floor, None
    while dot := next((dot for dot in dots if text.startswith(dot, last)), None):
        if text[last + len(dot) : last + len(dot) + 1] not in label_chars:
            break
        last, n_labels = _scan_forward(text, last + len(dot), label_chars), n_labels + 1
    return (last, (first, last)) if n_labels > 1 else (floor, None)


def _make_parse_result(first: int, last: int, is_valid: bool) -> ParseResult:
    return last, (first, last) if is_valid else None


def _scan_forward(text: str, pos: int, allowed: Container) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: Container, floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _is_alnum_at(text: str, pos: int) -> bool:
    return 0 <= pos < len(text) and text[pos].isalnum()


def _scan_digit_groups(text: str, first: int) -> int:
    last = _scan_forward(text, first, DIGITS)
    while last > first and text.startswith(_GROUP_STARTS, last):
        last = _scan_forward(text, last + 1, DIGITS)
    return last


def _extract_digits(text: str) -> str:
    return "".join(filter(DIGITS.__contains__, text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
