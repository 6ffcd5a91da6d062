"""Test PII detection and pseudonymization. All names, numbers and secrets are synthetic."""

import re
from collections import Counter

import pytest

from ordermill.llm.personal_data import (
    FAMILY,
    FEMALE,
    GIVEN_NAMES,
    MALE,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from ordermill.llm.pseudonyms import pseudonymize
from ordermill.llm.surrogates import propose, format_surrogate
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

_KEY = b"made-up key"

_EXAMPLES = [
    ("write to <Jo.Doe+x@mail.example.org>.", "email", "Jo.Doe+x@mail.example.org"),
    ("пиши иван@почта.рф!", "email", "иван@почта.рф"),
    ("call +1 (052) 555-0134!!", "phone", "(052) 555-0134"),
    ("ruf +49 30 5550134 an", "phone", "30 5550134"),
    ("or 052.555.0134.", "phone", "052.555.0134"),
    ("from 203.0.113.7.", "ipv4", "203.0.113.7"),
    ("from [2001:db8::7]:80", "ipv6", "2001:db8::7"),
    ("pay 4111 1111 1111 1111,", "card", "4111 1111 1111 1111"),
    ("pay 0810992847249404$$$", "card", "0810992847249404"),
    ("pay 378282246310005", "card", "378282246310005"),
    ("to GB82 WEST 1234 5698 7654 32 now", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("number 078-05-1120", "national_id", "078-05-1120"),
    ('a\ntoken = "00112233445566778899aabb"\nb', "secret", "00112233445566778899aabb"),
    ("PASSWORD: Hunter2Hunter2", "secret", "Hunter2Hunter2"),
]


def _extract_mentions(text):
    return [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ]


def _pseudonymize_texts(spark, texts, key=_KEY):
    rows = pseudonymize(documents(spark, list(enumerate(texts))), key).collect()
    return sorted(rows, key=lambda row: row.document.doc_id)


@pytest.mark.parametrize(("text", "kind", "written"), _EXAMPLES)
def test_surrogate_is_detected_as_the_same_pii_type(text, kind, written):
    assert _extract_mentions(text) == [(kind, written)]
    (mention,) = find_mentions(text)
    surrogate = propose(_KEY, kind, mention.value, 0)
    formatted = format_surrogate(kind, surrogate, written)

    (surrogate_mention,) = find_mentions(text.replace(written, formatted))
    assert (surrogate_mention.kind, surrogate_mention.value) == (kind, surrogate)
    alternatives = [
        propose(b"other key", kind, mention.value, 0),
        propose(_KEY, kind, mention.value, 1),
    ]
    assert len({mention.value, surrogate, *alternatives}) == 4
    if not kind.startswith("ip"):
        assert re.sub(r"\w", "x", formatted) == re.sub(r"\w", "x", written)


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0. On 2024-01-05 at 12:30:45, 1,234,567.89",
        "version 1.2.3.4.5, 300.1.1.1, pi is 3.1415926535897932, the token: ordinary, std::vector",
        "Maria Maria Maria. Peter and Paul. Dr. who? a@b +1 2",
        prose(1),
    ],
)
def test_clean_text_has_no_mentions(text):
    assert _extract_mentions(text) == []


def test_surrogates_have_valid_check_digits():
    for attempt in range(12):
        assert luhn_remainder(propose(_KEY, "card", "4111111111111111", attempt)) == 0
        assert (
            iban_remainder(propose(_KEY, "iban", "GB82WEST12345698765432", attempt))
            == 1
        )


def test_detects_all_occurrences_of_name_parts():
    text = "Quill met Anna B. Quill and Mr. Yusuf O'Tool. Anna left with Frau Dr. Lenz-Roth."
    assert _extract_mentions(text) == [
        (FAMILY, "Quill"),
        (FEMALE, "Anna"),
        (FAMILY, "Quill"),
        (MALE, "Yusuf"),
        (FAMILY, "O'Tool"),
        (FEMALE, "Anna"),
        (FAMILY, "Lenz-Roth"),
    ]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Quill, John Quill",
        "Ms. Quill",
        "Ольга Белова, Иван Белов",
        "Νίκος Λάμπρος",
    ]
    latin, formal, cyrillic, greek = (
        re.findall(r"\w+", row.document.text.lower())
        for row in _pseudonymize_texts(spark, texts)
    )
    assert latin[0] in set(GIVEN_NAMES["LATIN", FEMALE]) - {"anna"}
    assert latin[2] in set(GIVEN_NAMES["LATIN", MALE]) - {"john"}
    assert latin[1] == latin[3] == formal[1] != "quill"
    assert cyrillic[0] in GIVEN_NAMES["CYRILLIC", FEMALE]
    assert re.fullmatch("[а-я]+ова [а-я]+ов", " ".join(cyrillic[1::2]))
    assert greek[0] in GIVEN_NAMES["GREEK", MALE] and re.fullmatch("[α-ω]+ος", greek[1])


def test_surrogates_do_not_collide_when_value_space_is_exhausted(spark, as_if_large):
    # This format allows only 100 addresses, and all of them appear in the input.
    addresses = [f"{n:02}@x.org" for n in range(100)]
    first_candidate = propose(_KEY, "ipv4", "203.0.113.7", 0)
    texts = [f"{address} wrote to {addresses[0].upper()}" for address in addresses]
    *email_rows, ip_row = _pseudonymize_texts(
        spark, [*texts, *texts, f"203.0.113.7 {first_candidate}"]
    )

    senders, receivers = zip(
        *(row.document.text.split(" wrote to ") for row in email_rows), strict=True
    )
    assert senders[:100] == senders[100:] and len(set(senders) - set(addresses)) == 100
    assert set(receivers) == {senders[0].upper()}
    assert len({*ip_row.document.text.split(), "203.0.113.7", first_candidate}) == 4


def test_phone_number_formats_share_a_surrogate_across_a_long_text(spark):
    filler = prose(2, 50_000)
    (row,) = _pseudonymize_texts(spark, [f"😀 +1 (052) 555-0134 {filler} 052-555-0134"])
    first, last = (row.document.text[span.start : span.end] for span in row.spans)
    assert row.document.text == f"😀 +1 {first} {filler} {last}"
    assert re.sub(r"\D", "", first) == last.replace("-", "") != "0525550134"


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_rows_without_pii_are_unchanged(spark, rows):
    rows = with_clashing_columns(documents(spark, rows))
    result = pseudonymize(rows, _KEY).collect()
    assert Counter(tuple(row.document) for row in result) == row_multiset(rows)
    assert not any(row.spans for row in result)
    with pytest.raises(ValueError, match="key"):
        pseudonymize(rows, b"")
