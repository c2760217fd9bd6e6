"""Detect and mask PII in text using regex patterns, validators and context-based scoring."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, when
from pyspark.sql.pandas.types import from_arrow_type

from cartlake.llm.runtime import prepare_workers, sanitize_text

CONTEXT_CHARS = 48
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
# Words that suggest a false positive, such as a non-PII identifier or a placeholder value.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order sample serial sku version".split()
)
WORD_PATTERN = re.compile(r"[^\W\d_]+")
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A PII match over the code point range [`start`, `end`), with a confidence score."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    `clue` is an RE2 prefilter that must match every text containing a match; other texts are
    skipped. `opening_run` is the repeated character class at the start of `pattern`, if any.
    Matches accepted by `validator` get the base `score`, boosted if a `context` word is nearby.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    context: str
    validator: Callable[[str], bool] = bool
    opening_run: str | None = None

    def spans(self, text: str) -> Iterator[Span]:
        """Yield valid leftmost, non-overlapping matches. Rejected matches are not rescanned."""
        for match in self._matches(text):
            if self.validator(match[0]):
                yield Span(self.kind, *match.span(), self._score(text, *match.span()))

    def _matches(self, text: str) -> Iterator[re.Match]:
        # Avoid retrying inside a run that already failed to match, which would take quadratic time.
        lookbehind = f"(?<!{self.opening_run})" if self.opening_run else ""
        regex = re.compile(self.pattern)
        guarded_regex = re.compile(lookbehind + self.pattern)
        position = 0
        while match := regex.match(text, position) or guarded_regex.search(
            text, position
        ):
            yield match
            position = match.end()

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(WORD_PATTERN.findall(context_text.lower()))
        bonus = POSITIVE_CONTEXT_BONUS * (not words.isdisjoint(self.context.split()))
        penalty = NEGATIVE_CONTEXT_PENALTY * (
            not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        )
        return round(min(self.score + bonus - penalty, 1.0), 2)


def _extract_digits(candidate: str) -> str:
    return re.sub("[^0-9]+", "", candidate)


def is_card_number(candidate: str) -> bool:
    """Check that the candidate has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(candidate)
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_iban(candidate: str) -> bool:
    """Check that the candidate passes the ISO 13616 mod-97 checksum."""
    compact = candidate.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv4(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        return not ipaddress.IPv6Address(candidate).is_reserved
    except ValueError:
        return False


def _is_phone_number(candidate: str) -> bool:
    return 10 <= len(_extract_digits(candidate)) <= 15


def _is_social_security_number(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
PHONE_CONTEXT_WORDS = "call fax mobile phone tel telefon teléfono telephone téléphone"
IP_CONTEXT_WORDS = "address client host ip ipv server"

# The first five kinds meet the default threshold in any context; the last two need a context boost.
RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        opening_run="[A-Za-z0-9._%+-]",
        clue="@",
        score=0.8,
        context="contact correo courriel email mail write",
    ),
    Recogniser(
        kind="ip",
        pattern=r"[0-9]++(?:\.[0-9]++){3}",
        opening_run="[0-9]",
        clue=r"\.[0-9]+\.[0-9]+\.[0-9]",
        score=0.7,
        context=IP_CONTEXT_WORDS,
        validator=_is_ipv4,
    ),
    Recogniser(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        clue=r"[0-9](?:[ -]?[0-9]){13}",
        score=0.75,
        context="amex card carte credit debit karte mastercard tarjeta visa",
        validator=is_card_number,
    ),
    Recogniser(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        score=0.7,
        context=PHONE_CONTEXT_WORDS,
        validator=_is_phone_number,
    ),
    Recogniser(
        kind="iban",
        pattern=rf"\b(?:{IBAN_PATTERN})\b",
        clue=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        score=0.8,
        context="account bank compte cuenta iban konto transfer",
        validator=is_iban,
    ),
    Recogniser(
        kind="ipv6",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        clue=r":[0-9A-Fa-f]{0,4}:",
        score=0.55,
        context=IP_CONTEXT_WORDS,
        validator=_is_ipv6,
    ),
    Recogniser(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue=r"-[0-9]{2}-[0-9]{4}",
        score=0.35,
        context="security social ssn taxpayer",
        validator=_is_social_security_number,
    ),
    Recogniser(
        kind="national_phone",
        pattern=r"(?<![\w+])(?<![0-9][ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
        clue=r"[0-9]{3}[ .-][0-9]{4}",
        score=0.3,
        context=PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Return each row's `doc_id` and `spans` (kind, start, end, score) scoring `min_score` or more.

    Spans are sorted by start offset, then by recogniser order. Spans of different kinds may
    overlap. Runtime is linear in text length. Null and empty texts have no spans. Rows are scanned
    independently, so null and duplicate ids pass through. Empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_search(texts, min_score, recognisers), SPANS_TYPE)

    return docs.select("doc_id", detect_spans_udf(sanitize_text()).alias("spans"))


def mask_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Replace each span `detect_pii` finds in `text` with a tag, keeping all rows and columns.

    The tag is the PII kind, e.g. `<EMAIL>`. Overlapping spans are merged and tagged with the first
    span's kind. Null and empty texts are unchanged. Empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("string")
    def mask_text_udf(texts: pa.Array) -> pa.Array:
        spans_by_row = _search(texts, min_score, recognisers)
        return pa.array(map(_mask_spans, texts.to_pylist(), spans_by_row), pa.string())

    return docs.withColumn(
        "text", when(isnotnull("text"), mask_text_udf(sanitize_text()))
    )


def _search(
    texts: pa.Array, min_score: float, recognisers: Sequence[Recogniser]
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recogniser in recognisers:
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, recogniser.clue)
        )
        for row_idx in candidate_indices.to_pylist():
            candidate_spans = recogniser.spans(texts[row_idx].as_py())
            spans_by_row[row_idx] += (
                span for span in candidate_spans if span.score >= min_score
            )
    return [
        sorted(row_spans, key=lambda span: span.start) for row_spans in spans_by_row
    ]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += text[last_end : span.start], f"<{span.kind.upper()}>"
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]
