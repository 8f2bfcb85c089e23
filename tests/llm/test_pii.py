"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

from relist.llm.pii import detect_pii
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_texts,
    create_documents_df,
)

TEXT_FRAGMENTS = [
    *"a_.@@+-( )\n012é😀",
    *(
        "x@y.org",
        "10.0.0.255",
        ".256",
        "0000000000007.",
        "4111111111111111",
        "4111 1111-1111 1111",
    ),
    *("+1 (202) 555-0143", "378282246310005", " and "),
]


def test_base_spans_match_reference_regexes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *random_texts(0, 3000, TEXT_FRAGMENTS, 12),
    ]
    for row in (
        detect_pii(create_documents_df(spark, texts)).select("text", "spans").collect()
    ):
        assert [
            span[:3] for span in row.spans if span.base
        ] == brute_force.find_base_pii_spans(row.text)


def test_non_base_spans_are_validated_by_checksum_and_context(spark):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 now": "pay <IBAN> now",
        "😀 GB82WEST12345698765432.": "😀 <IBAN>.",
        "Routing: 011000015": "Routing: <ROUTING>",
        "Card 4111 1111 1111 1111 12 30": "Card <CARD> 12 30",
        "Call (202) 555-0143": "Call <PHONE>",
        "call +1 (202) 555-0143 or a@b.org": "call <PHONE> or <EMAIL>",
        "is 219-09-9999": "is <SSN>",
        "at 2001:db8:0:0:0:0:2:1": "at <IP>",
    }
    non_pii_texts = [
        "pay DE89 3704 0044 0532 0130 01 now",
        "Routing: 011000016",
        "about 011000015 apples",
        "Card 4111 1111 1111 1112 12 30",
        "about 202 555-0143",
        "is 666-09-9999",
        "serial 219-09-9999",
        "",
        None,
    ]
    expected |= {text: text for text in non_pii_texts}
    rows = detect_pii(create_documents_df(spark, list(expected))).collect()
    assert {row.text: row.redacted for row in rows} == expected
    assert all(len(row.spans) == (row.redacted or "").count("<") for row in rows)


def test_context_adjusts_score_without_dropping_base_spans(spark):
    texts = [
        "Server 10.1.2.3",
        "10.1.2.3",
        "version 10.1.2.3",
        "server" + " " * 50 + "10.1.2.3",
    ]
    rows = collect_sorted(detect_pii(create_documents_df(spark, texts)))
    assert [row.spans[0].score for row in rows] == [0.95, 0.6, 0.3, 0.6]


def test_scales_to_long_repetitive_texts_and_many_spans(spark):
    texts = ["1" * 300_000, "a" * 300_000 + "@", "a@" + "b." * 100_000, "1 " * 200_000]
    rows = collect_sorted(
        detect_pii(create_documents_df(spark, [*texts, "é a@b.c" * 20_000]))
    )
    assert [len(row.spans) for row in rows] == [0, 0, 1, 0, 20_000]
    assert (rows[-1].spans[-1].end, rows[-1].redacted) == (
        140_000,
        "é <EMAIL>" * 20_000,
    )
