"""Tests for PII entity spans against reference regexes, and for disclosure against hand-computed values.

All names, addresses and numbers in this file are synthetic.
"""

import hashlib
import random
import re

from shelfload.llm import queries
from shelfload.llm.personal_data import (
    DisclosurePolicy,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column_by_id,
    make_documents,
    read_sample_texts,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_entities(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if PII_RULES[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **policy_kwargs):
    spans_by_id = collect_column_by_id(
        find_personal_data(
            make_documents(spark, texts), DisclosurePolicy(**policy_kwargs)
        ),
        "spans",
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans_by_id[n]]
        for n in range(len(texts))
    ]


def test_entities_match_reference_regexes(spark):
    rng = random.Random(3)
    fragments = [
        "a@b.cd",
        "10.0.255.1",
        "1.2.3.256",
        "0000000000001.2.3.4",
        "4111 1111 1111 1111",
        "4111111111111112",
    ]
    fragments += [
        "+1 (555) 010-9999",
        "+49.30.123.45.678",
        *"@.-+_ ()7x",
        "🙂",
        "é",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(1, 12))) for _ in range(1500)),
    ]
    actual = [
        [span for span in spans if span[0] in PII_RULES]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [find_reference_entities(text) for text in texts]


def test_redacts_adjacent_numeric_entities(spark):
    texts = [
        "+1 (555) 010-9999 4111111111111111 10.0.0.17",
        "years 1990 1991 1992 1993 1994 or 4111111111111112 12345",
    ]
    assert collect_column_by_id(
        redact_personal_data(make_documents(spark, texts)), "text"
    ) == {0: "[PHONE] [CARD] [IP]", 1: texts[1]}


def test_redaction_handles_long_runs_and_many_entities(spark):
    texts = [
        "x" * 300_000 + " a@b.c",
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    redacted = collect_column_by_id(
        redact_personal_data(make_documents(spark, texts)), "text"
    )
    assert redacted == {
        0: "x" * 300_000 + " [EMAIL]",
        1: texts[1],
        2: texts[2],
        3: "[EMAIL]",
        4: "é [EMAIL] " * 20_000,
    }


def test_terms_are_removed_generalised_or_kept_by_disclosure_risk(spark):
    # An entity in 2 of 64 documents carries 5 bits of information. "Zorblat" only co-occurs with it, so discloses all 5.
    # "Quillby" also occurs in a third document, so discloses 5 - log2(3 / 2) bits, or 88%. "Write" occurs in all but one.
    # "Once" co-occurs with the entity in only one document, which is insufficient evidence.
    filler = " and so on" * 5
    texts = [
        f"Write Zorblat z@x.org Quillby{filler} zorblat",
        "Write Quillby once Z@X.org Zorblat",
        "Quillby is a town",
    ]
    texts += [f"Write{filler}"] * 61
    assert collect_spans(spark, texts)[:3] == [
        [
            ("revealing", 6, 13),
            ("email", 14, 21),
            ("suggestive", 22, 29),
            ("revealing", 80, 87),
        ],
        [("suggestive", 6, 13), ("email", 19, 26), ("revealing", 27, 34)],
        [],
    ]
    redacted = collect_column_by_id(
        redact_personal_data(make_documents(spark, texts)), "text"
    )
    assert redacted == {
        **dict(enumerate(texts)),
        0: f"Write  [EMAIL] [NAME]{filler} ",
        1: "Write [NAME] once [EMAIL] ",
    }


def test_entity_in_every_document_flags_no_related_terms(spark):
    assert collect_spans(spark, ["ask a@b.cd"] * 5) == [[("email", 4, 10)]] * 5


def test_overlapping_entities_are_fully_redacted(spark):
    redacted = collect_by_id(
        redact_personal_data(
            make_documents(
                spark,
                ["🙂 4111111111111111@pay.example!", "+10.20.30.40 5678 ok", None],
            )
        )
    )
    assert [(redacted[n]["text"], redacted[n]["n_chars"]) for n in range(3)] == [
        ("🙂 [EMAIL]!", 10),
        ("[PHONE] ok", 10),
        (None, None),
    ]


def test_report_matches_reference_on_sample_data(spark, data_root):
    report = collect_by_id(
        queries.personal_data_spans(spark, str(data_root / "sf0.01"))
    )
    for doc_id, text in read_sample_texts(data_root, "sf0.01").items():
        row, expected_spans = report[doc_id], [
            ":".join(map(str, span)) for span in find_reference_entities(text)
        ]
        assert [row[f"n_{kind}"] for kind in PII_RULES] == [
            sum(span.startswith(kind) for span in expected_spans) for kind in PII_RULES
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(tuple(PII_RULES))
        ] == expected_spans
        assert expected_spans or not row["spans"]
