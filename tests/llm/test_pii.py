"""Tests for PII detection and masking against reference regexes. All PII here is synthetic."""

import random
import re
from hashlib import sha256

from cartlake.llm import queries
from cartlake.llm.pii import detect_pii, mask_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    write_corpus,
)
from tests.support import records, to_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(char) for char in matched_text if char.isdigit()]
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def detect_pii_spans(spark, texts: list[str], **kwargs) -> list[list[tuple]]:
    docs = documents(spark, enumerate(texts))
    rows = records(detect_pii(docs, **kwargs).sort("doc_id"))
    return [
        [
            (span["kind"], text[span["start"] : span["end"]], span["score"])
            for span in row["spans"]
        ]
        for text, row in zip(texts, rows)
    ]


def test_personal_data_query_matches_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "😀",
        "0",
        "25",
        "256",
        "1.2.3",
    ]
    fragments += ["4111 1111 1111 1111", "555 0100 123", "٣", " order "]
    fuzzed_texts = ["".join(rng.choices(fragments, k=12)) for _ in range(3000)]
    texts = [*EDGE_CASE_TEXTS, *load_sample_texts(), *fuzzed_texts]
    for doc_id, *counts, digest, reported_spans in to_sorted_tuples(
        queries.personal_data(spark, write_corpus(tmp_path, texts))
    ):
        spans = [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, texts[doc_id] or "")
            if is_valid_match(kind, match[0])
        ]
        entries = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(reported_spans.split(","))


def test_validates_checksums_and_formats(spark):
    card = "4111-1111-1111-1111"
    iban = "GB82 WEST 1234 5698 7654 32"
    texts = [card, card[:-1] + "2", f"{iban} NOW", iban.replace("82", "83")]
    texts += ["2001:db8::1", "1200:30:15"]
    assert detect_pii_spans(spark, texts) == [
        [("card", card, 0.75)],
        [],
        [("iban", iban, 0.8)],
        [],
        [("ipv6", "2001:db8::1", 0.55)],
        [],
    ]


def test_context_words_adjust_score(spark):
    texts = [
        "SSN: 123-45-6789",
        "part 123-45-6789",
        f"SSN {'. ' * 40} 123-45-6789",
        "(202) 555-0143 is my phone",
        "server 10.0.0.1",
        "version 10.0.0.1",
    ]
    assert detect_pii_spans(spark, texts) == [
        [("ssn", "123-45-6789", 0.7)],
        [],
        [],
        [("national_phone", "(202) 555-0143", 0.65)],
        [("ip", "10.0.0.1", 1.0)],
        [("ip", "10.0.0.1", 0.5)],
    ]
    assert detect_pii_spans(spark, texts[-1:], min_score=0.6) == [[]]


def test_scans_pathological_inputs_to_the_end_in_linear_time(spark):
    prefixes = ["a" * 500_000, "1" * 500_000, "0" * 9000 + "9999.1.1.1", "1 " * 200_000]
    prefixes.append(prose(0, 90_000))
    for spans in detect_pii_spans(
        spark, [f"{prefix}, x@y.z 1.2.3.4" for prefix in prefixes]
    ):
        assert [text for _, text, _ in spans] == ["x@y.z", "1.2.3.4"]


def test_mask_pii_replaces_all_spans_and_preserves_other_text(spark):
    masked_by_input = {
        "😀 a@b.c, 4111 1111 1111 1111 or 1.2.3.256": "😀 <EMAIL>, <CARD> or 1.2.3.256",
        "root@10.0.0.1 too": "<EMAIL> too",
        "call +1 202 555 0143@x.y": "call <PHONE>",
    }
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (4, "a")]
    masked_df = mask_pii(
        documents(spark, [*unchanged_rows, *enumerate(masked_by_input, start=20)])
    )
    expected_df = documents(
        spark, [*unchanged_rows, *enumerate(masked_by_input.values(), start=20)]
    )
    assert to_sorted_tuples(masked_df) == to_sorted_tuples(expected_df)
    assert mask_pii(documents(spark, [])).isEmpty()


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    docs = documents(spark, [(None, None), (1, ""), (1, "")])
    assert to_sorted_tuples(detect_pii(docs)) == [(None, []), (1, []), (1, [])]
    assert detect_pii(documents(spark, [])).isEmpty()
