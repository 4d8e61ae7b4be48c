"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, URL schemes, digits and keywords. Parsers run
only at those anchors, scanning left and right for the boundaries and validating the match. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.llm import pii_parsers as parsers
from policyloom.llm.words import text_slices

PII_TYPES = (
    "email",
    "ip",
    "card",
    "phone",
    "spelled_email",
    "url",
    "account",
    "secret",
)

# Each entry is (PII type, parser, lowercase anchors).
PARSERS = (
    ("email", parsers.email, ["@"]),
    ("ip", parsers.ip_address, parsers.DIGITS),
    ("card", parsers.card, parsers.DIGITS),
    ("phone", parsers.phone, ["+"]),
    ("spelled_email", parsers.email, ["[at]", "(at)", " [at] ", " (at) "]),
    ("url", parsers.web_address, ["://"]),
    (
        "account",
        parsers.account,
        [
            "account",
            "account no",
            "account number",
            "acct",
            "iban",
            "routing number",
            "ssn",
        ],
    ),
    (
        "secret",
        parsers.assigned_secret,
        ["access_key", "api_key", "apikey", "passwd", "password", "secret", "token"],
    ),
    ("secret", parsers.prefixed_key, ["akia", "ghp_", "sk_live_", "xoxb-"]),
)

Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_personal_data(documents: DataFrame, *, redact: bool = False) -> DataFrame:
    """Return the PII `spans` of each (doc_id, text) row as (kind, start, end), in code points and end-exclusive.

    Spans are sorted by start, then in `PII_TYPES` order. Each parser's matches are leftmost and non-overlapping, and
    parts of a match that fails validation are not retried. Spans from different parsers may overlap. With `redact`,
    the `redacted` column holds the text with each run of overlapping spans replaced by its first type, e.g. <EMAIL>.

    Null and empty texts have no spans and are left unchanged. Rows are processed independently, so null and
    duplicate ids pass through. Empty input returns no rows, and other columns are ignored.
    """
    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_scan, redact=redact), schema + ", redacted string" * redact
    )


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and its parsers' indices in `PARSERS`."""
    parsers_by_anchor = defaultdict(list)
    for index, (_, _, anchors) in enumerate(PARSERS):
        for anchor in anchors:
            parsers_by_anchor[anchor].append(index)
    automaton = ahocorasick.Automaton()
    for anchor, parser_indices in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton


def find_spans(
    text: str, lowercase_text: str, automaton: ahocorasick.Automaton
) -> list[Span]:
    """Return the PII spans in `text`. `lowercase_text` must be the same text with A-Z lowercased."""
    spans, last_match_ends = set(), [0] * len(PARSERS)
    for last_pos, (length, parser_indices) in automaton.iter(lowercase_text):
        start = last_pos + 1 - length
        for index in parser_indices:
            pii_type, parse, _ = PARSERS[index]
            if start >= last_match_ends[index] and (
                result := parse(text, start, last_pos + 1, last_match_ends[index])
            ):
                last_match_ends[index] = result.end
                if result.is_valid:
                    spans.add((pii_type, result.start, result.end))
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2]))


def _scan(batches: Iterator[pa.RecordBatch], redact: bool) -> Iterator[pa.RecordBatch]:
    automaton = build_anchor_automaton()
    for batch in text_slices(batches):
        texts, lowercase_texts = (
            batch["text"].to_pylist(),
            pc.ascii_lower(batch["text"]).to_pylist(),
        )
        spans = [
            find_spans(text, lower, automaton) if text else []
            for text, lower in zip(texts, lowercase_texts)
        ]
        columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
        if redact:
            columns["redacted"] = pa.array(
                map(_redact_spans, texts, spans), pa.string()
            )
        yield pa.record_batch(columns)


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for pii_type, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{pii_type.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
