"""Parsers that expand an anchor match into the surrounding PII span.

Each takes the text, the anchor's start (`at`) and end (`after`), and `floor`, the end of its previous match.
Parsers never scan back past `floor`, and anchors inside a match are skipped, so runtime is linear in text length.
"""

from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

DIGITS = frozenset(digits)
_ALPHANUMERIC = frozenset(ascii_letters + digits)
_UPPERCASE_AND_DIGITS = frozenset(ascii_uppercase + digits)
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = DIGITS | set(" ().-")
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | set("-_+/=!@#$%^&*~.")
_KEYWORD_SEPARATORS = frozenset(" \t\"':=#.")


class ParseResult(NamedTuple):
    """The span consumed by a parser, and whether it passed validation."""

    start: int
    end: int
    is_valid: bool = True


def email(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    start = _scan_backward(text, at, _LOCAL_PART_CHARS, floor)
    labels = _parse_dotted_parts(text, after, _DOMAIN_LABEL_CHARS)
    return (
        ParseResult(start, after + len(".".join(labels)))
        if start < at and len(labels) > 1
        else None
    )


def ip_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    octets = _parse_dotted_parts(text, at, DIGITS, limit=4)
    in_range = all(
        len(value := octet.lstrip("0")) <= 3 and int(value or 0) <= 255
        for octet in octets
    )
    return ParseResult(at, at + len(".".join(octets)), len(octets) == 4 and in_range)


def card(text: str, at: int, after: int, floor: int) -> ParseResult:
    end = _find_grouped_end(text, at, DIGITS)
    card_digits = _extract_digits(text[at:end])
    return ParseResult(
        at, end, 14 <= len(card_digits) <= 19 and _passes_luhn(card_digits)
    )


def phone(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    if text[after : after + 1] not in DIGITS:
        return None
    number = text[after : _scan_forward(text, after, _PHONE_CHARS)].rstrip(" ().-")
    return ParseResult(
        at, after + len(number), 10 <= len(_extract_digits(number)) <= 15
    )


def web_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a URL. It must have a scheme, and a host that contains a dot or is preceded by a username."""
    start = _scan_backward(text, at, _ALPHANUMERIC, floor)
    rest = text[after : _scan_forward(text, after, _URL_CHARS)].rstrip(".,;:!?")
    authority = rest.partition("/")[0]
    return ParseResult(
        start, after + len(rest), start < at and ("." in authority or "@" in authority)
    )


def account(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse the account number after a keyword: an IBAN with a valid checksum, or 6 to 20 optionally grouped digits."""
    start = _scan_forward(text, after, _KEYWORD_SEPARATORS)
    if (
        text[at - 1 : at].isalnum()
        or text[start : start + 1] not in _UPPERCASE_AND_DIGITS
    ):
        return None
    if text[start] in DIGITS:
        end = _find_grouped_end(text, start, DIGITS)
        return ParseResult(start, end, 6 <= len(_extract_digits(text[start:end])) <= 20)
    # An IBAN has at most 34 characters, or 42 in groups of four. A capitalised word may follow it.
    candidate = text[start : start + 42]
    lengths = range(_find_grouped_end(candidate, 0, _UPPERCASE_AND_DIGITS), 14, -1)
    ends = (
        start + length
        for length in lengths
        if not text[start + length : start + length + 1].isalnum()
    )
    return next(
        (ParseResult(start, end) for end in ends if _is_iban(text[start:end])), None
    )


def assigned_secret(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse a value assigned to a keyword with `=` or `:`. It must have at least 8 characters, not all letters."""
    start = _scan_forward(text, after, _KEYWORD_SEPARATORS)
    if not {"=", ":"} & set(text[after:start]):
        return None
    value = text[start : _scan_forward(text, start, _SECRET_CHARS)].rstrip(".")
    return ParseResult(
        start, start + len(value), len(value) >= 8 and not value.isalpha()
    )


def prefixed_key(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse an access key: a known prefix at a word boundary, then 16 or more characters, not all lowercase letters."""
    if text[at - 1 : at].isalnum():
        return None
    body = text[after : _scan_forward(text, after, _DOMAIN_LABEL_CHARS)]
    return ParseResult(
        at,
        after + len(body),
        len(body) >= 16 and not (body.isalpha() and body.islower()),
    )


def _scan_backward(text: str, at: int, allowed: frozenset[str], floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _scan_forward(text: str, at: int, allowed: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _parse_dotted_parts(
    text: str, at: int, allowed: frozenset[str], limit: int | None = None
) -> list[str]:
    parts = []
    while len(parts) != limit and (end := _scan_forward(text, at, allowed)) > at:
        parts.append(text[at:end])
        if not text.startswith(".", end):
            break
        at = end + 1
    return parts


def _find_grouped_end(text: str, at: int, allowed: frozenset[str]) -> int:
    """Return the end offset of groups of `allowed` characters separated by single spaces or hyphens."""
    end = _scan_forward(text, at, allowed)
    while text.startswith((" ", "-"), end) and text[end + 1 : end + 2] in allowed:
        end = _scan_forward(text, end + 1, allowed)
    return end


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in DIGITS]


def _passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(card_digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


def _is_iban(candidate: str) -> bool:
    code = candidate.replace(" ", "").replace("-", "")
    as_number = int(
        "".join(str(int(character, 36)) for character in code[4:] + code[:4])
    )
    return (
        15 <= len(code) <= 34
        and code[:2].isalpha()
        and code[2:4].isdigit()
        and as_number % 97 == 1
    )
