"""Detect personal data (PII) in text and replace it with a placeholder for its kind.

A regular expression finds candidate spans, a checksum or range check validates them, and context words raise or lower
their score. Ambiguous patterns, such as dates, have a low base score and are reported only with supporting context.
Every search runs in time linear in the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from featureloom.llm import checksums
from featureloom.llm.texts import drop_null_doc_ids, select_ids_and_texts, map_texts

DEFAULT_MIN_SCORE = 0.5
CHARS_BEFORE, CHARS_AFTER = 48, 24
CONTEXT_WEIGHT = 0.35
# English, German, French and Spanish context words that suggest a number is not PII.
NON_PII_WORDS = (
    "version build release isbn sku serial order invoice tracking dummy "
    "bestellung rechnung seriennummer commande facture versión pedido factura"
)
_PHONE_WORDS = (
    "phone tel call mobile cell fax telefon handy téléphone tél portable teléfono móvil"
)
_MAIL_WORDS = "mail email mailto contact kontakt courriel correo contacto"
_CARD_WORDS = "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
_HOST_WORDS = "ip address host client login adresse dirección"

_WORD = regex.compile(r"\p{L}+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,score:double>>"


class Span(NamedTuple):
    """A PII match with code point offsets (end exclusive) and a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """Detector for one kind of PII. `pattern` must be compatible with RE2, which is used to prefilter the texts.

    `score` is the base score of a match validated by `confirms`, and `hints` lists the context words that boost it.
    If the pattern starts with a repeated character class, set `run` to that class so that a failed match is not
    retried from every character in the run. With `shortens`, an invalid match is retried without its last word.

    `backs_up` makes this a fallback for an earlier kind, catching values rejected because of adjacent digits, such as
    a card number followed by its expiry date. A fallback tries every offset, so its pattern must have bounded length.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    hints: str
    run: str | None = None
    shortens: bool = False
    backs_up: str | None = None

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that pass validation."""
        guard = rf"(?:\G|(?<!{self.run}))" if self.run else ""
        end = 0
        for match in regex.finditer(
            guard + self.pattern, text, regex.ASCII, overlapped=bool(self.backs_up)
        ):
            value = match[0] if match.start() >= end else ""
            while value and not self.confirms(value):
                value = value.rpartition(" ")[0] if self.shortens else ""
            if value:
                start = match.start()
                end = match.start() + len(value)
                yield Span(
                    self.kind,
                    start,
                    end,
                    self._score_among(_context_words(text, start, end)),
                )

    def _score_among(self, words: set[str]) -> float:
        evidence = words.isdisjoint(NON_PII_WORDS.split()) - words.isdisjoint(
            self.hints.split()
        )
        return round(min(max(self.score + CONTEXT_WEIGHT * evidence, 0.0), 1.0), 6)


RECOGNISERS = (
    Recogniser(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.9,
        _MAIL_WORDS,
        run="[A-Za-z0-9._%+-]",
    ),
    Recogniser(
        "ip", r"[0-9]+(?:\.[0-9]+){3}", checksums.is_ipv4, 0.6, _HOST_WORDS, run="[0-9]"
    ),
    Recogniser(
        "card", r"[0-9](?:[ -]?[0-9]){12,}", checksums.is_card_number, 0.7, _CARD_WORDS
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        checksums.is_phone_number,
        0.7,
        _PHONE_WORDS,
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        checksums.is_iban,
        0.9,
        "iban account bank transfer konto überweisung compte virement cuenta transferencia",
        shortens=True,
    ),
    Recogniser(
        "us_ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        checksums.is_us_ssn,
        0.5,
        "ssn social security taxpayer",
    ),
    Recogniser(
        "fr_nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        checksums.is_french_nir,
        0.6,
        "nir insee sécurité sociale vitale",
    ),
    Recogniser(
        "es_dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        checksums.is_spanish_dni,
        0.6,
        "dni nif identidad documento",
    ),
    Recogniser(
        "ipv6",
        r"\b[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
        checksums.is_ipv6,
        0.6,
        _HOST_WORDS,
    ),
    Recogniser(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}\b|\b0[1-9](?:[ ./-]?[0-9]){7,11}\b",
        checksums.is_phone_number,
        0.3,
        _PHONE_WORDS,
    ),
    Recogniser(
        "birth_date",
        r"\b(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2})\b",
        bool,
        0.2,
        "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
    ),
    Recogniser(
        "spelled_email",
        r"[A-Za-z0-9._%+-]+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]+(?:(?:\.| ?[(\[](?:dot|DOT)[)\]] ?)[A-Za-z0-9-]+)+",
        bool,
        0.8,
        _MAIL_WORDS,
        run="[A-Za-z0-9._%+-]",
    ),
    Recogniser(
        "card_in_digits",
        # Issuer prefixes and digit groupings of the major card networks.
        r"\b(?:(?:4[0-9]|5[1-5]|2[2-7]|35|6[025])[0-9]{2}(?:[ -]?[0-9]{4}){3}"
        r"|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})\b",
        checksums.is_card_number,
        0.5,
        _CARD_WORDS,
        backs_up="card",
    ),
    Recogniser(
        "phone_in_digits",
        r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}\b",
        checksums.is_phone_number,
        0.3,
        _PHONE_WORDS,
        backs_up="phone",
    ),
)


def find_personal_data(
    documents: DataFrame,
    min_score: float = DEFAULT_MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Return `doc_id, spans` for each row, including duplicates.

    `spans` is an array of `kind, start, end, score` without the matched values, sorted by position in `recognisers`
    and then by start. Spans of different kinds may overlap or tie. Texts are never truncated, and null or empty texts
    have no spans. Rows with a null `doc_id` are dropped, other columns are ignored, and empty input gives empty output.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            detect_spans(texts, min_score, recognisers), pa.list_(_SPAN_TYPE)
        )

    return select_ids_and_texts(documents).select(
        "doc_id", map_texts(detect_batch, _SPANS_SCHEMA).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame,
    min_score: float = DEFAULT_MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as `<EMAIL>`.

    Overlapping spans are merged into one placeholder named after the earliest span, or the longest on a tie. Rows
    with a null `doc_id` are dropped. Other columns, null texts and texts without PII are unchanged.
    """
    redacted = map_texts(
        partial(_redact_texts, min_score=min_score, recognisers=recognisers), "string"
    )
    return drop_null_doc_ids(documents).withColumn("text", coalesce(redacted, "text"))


def detect_spans(
    texts: pa.Array, min_score: float, recognisers: Sequence[Recogniser] = RECOGNISERS
) -> list[list[Span]]:
    """Return the spans scoring at least `min_score` for each text."""
    results = [[] for _ in range(len(texts))]
    for recogniser in recognisers:
        for idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, recogniser.pattern)
        ).to_pylist():
            matched_starts = {
                span.start for span in results[idx] if span.kind == recogniser.backs_up
            }
            candidates = recogniser.spans(texts[idx].as_py())
            results[idx] += (
                span
                for span in candidates
                if span.score >= min_score and span.start not in matched_starts
            )
    return results


def _context_words(text: str, start: int, end: int) -> set[str]:
    """Return the lowercased words in a span's context window, excluding any that cross the window boundary."""
    window_start = start - CHARS_BEFORE
    window_end = end + CHARS_AFTER
    words = (
        *_WORD.finditer(text, max(window_start - 1, 0), start),
        *_WORD.finditer(text, end, window_end + 1),
    )
    return {
        word[0].lower()
        for word in words
        if window_start <= word.start() and word.end() <= window_end
    }


def _redact_texts(
    texts: pa.Array, min_score: float, recognisers: Sequence[Recogniser]
) -> pa.Array:
    """Return the redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""

    def redact(text: str, spans: list[Span]) -> str:
        parts, position = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= position:
                parts += [text[position : span.start], f"<{span.kind.upper()}>"]
            position = max(position, span.end)
        return "".join([*parts, text[position:]])

    texts_with_spans = zip(
        texts, detect_spans(texts, min_score, recognisers), strict=True
    )
    return pa.array(
        [
            redact(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ],
        pa.string(),
    )
