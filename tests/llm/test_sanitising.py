"""Test PII sanitisation against a Python regex implementation. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

from hearthline.llm import queries
from hearthline.llm.identifiers import Identifier
from hearthline.llm.sanitising import DisclosurePolicy, find_revealing_terms, sanitise
from hearthline.sources.tables import read_table
from tests.builders import index_by_key
from tests.llm.corpora import documents, generate_text


def digits(value):
    return list(map(int, re.findall("[0-9]", value)))


def is_card(value):
    luhn_checksum = sum(
        sum(divmod(digit << index % 2, 10))
        for index, digit in enumerate(reversed(digits(value)))
    )
    return 12 <= len(digits(value)) <= 19 and luhn_checksum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_pii_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if PII_RULES[kind][1](match[0])
        ),
        key=lambda s: s[1],
    )


def test_personal_data_query_matches_python_reference(spark, data_dir):
    actual = index_by_key(
        queries.personal_data(spark, data_dir),
        "doc_id",
        *(f"n_{kind}" for kind in PII_RULES),
        "base_sha256",
    )

    for doc_id, text in (
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        spans = find_pii_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        assert actual.pop(doc_id) == (
            *(sum(span[0] == kind for span in spans) for kind in PII_RULES),
            digest,
        )
    assert not actual


def test_adjacent_and_overlapping_identifiers_match_python_reference(spark):
    rng = random.Random(2)
    fragments = ["a@b.c", "_", "@", ".", "-", " ", "+", "0", "1.2.3.4", "256", "😀"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-99"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(1500)]

    result = sanitise(
        documents(spark, enumerate(texts)), DisclosurePolicy(least_evidence=9999)
    ).collect()

    assert all(
        [span[:3] for span in row.spans] == find_pii_spans(row.text) for row in result
    )


def test_handles_edge_case_rows(spark):
    long_texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "1." * 100_000,
        "é a@b.co " * 20_000,
    ]
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "x 1.2.3.4@b.co y"),
            (2, ""),
            *enumerate(long_texts, 10),
        ],
    )

    result_df = sanitise(docs_df.withColumnRenamed("rank", "spans"))

    actual = index_by_key(result_df, "doc_id", "sanitised", "row")
    assert result_df.count() == 8 and result_df.columns[-2:] == ["spans", "sanitised"]
    assert (actual[1], actual[2], actual[None]) == (
        (None, "row"),
        ("", "row"),
        ("x [EMAIL] y", "row"),
    )
    assert [actual[doc_id][0] for doc_id in range(10, 14)] == [
        *long_texts[:2],
        "[IP]." * 25_000,
        "é [EMAIL] " * 20_000,
    ]


def test_revealing_terms_are_generalised_or_redacted_in_all_documents(
    spark, as_if_huge
):
    sensitive_texts = [
        f"{generate_text(4, n)} the Marlowick Zyxtrand ada@example.invalid {generate_text(4, -n)}"
        for n in range(1, 13)
    ]
    duplicate_texts = ["Only Quillfeather knows bo@example.invalid"] * 30
    clean_texts = [f"the market {generate_text(10, n)}" for n in range(100, 300)]
    docs_df = documents(
        spark,
        enumerate(
            [
                "MARLOWICK met Zyxtrand at the market",
                *sensitive_texts,
                *duplicate_texts,
                *clean_texts,
            ]
        ),
    )

    sanitised = index_by_key(sanitise(docs_df), "doc_id", "sanitised")

    assert sanitised[0] == "mar* met [REMOVED] at the market"
    assert (
        sanitised[1]
        == f"{generate_text(4, 1)} the mar* [REMOVED] [EMAIL] {generate_text(4, -1)}"
    )
    assert sanitised[13] == "Only Quillfeather knows [EMAIL]"
    assert [sanitised[doc_id] for doc_id in range(43, 243)] == clean_texts


def test_disclosure_ratio_is_mutual_information_over_information_content(spark):
    texts = (
        [f"{generate_text(2, n)} Grey Fever needs tonic" for n in range(4)]
        + ["tonic"] * 4
        + ["it needs rest"] * 56
    )
    policy = DisclosurePolicy(
        (Identifier.of_names("diagnosis", ["grey fever"]),), alpha=1.5
    )

    disclosure_ratios = index_by_key(
        find_revealing_terms(documents(spark, enumerate(texts)), policy),
        "term",
        "share",
    )

    assert disclosure_ratios == {"grey": 1, "fever": 1, "tonic": 3 / 4}


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
