"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pytest

from salesloom.llm import personal_data, queries
from salesloom.llm.personal_data import RedactionPolicy
from tests.llm.brute_force import assert_same_rows, format_spans, sha256
from tests.llm.made_up import edge_case_documents, generate_text

EDGE_CASE_PII_TEXTS = [
    "🙂 a.b@x.example.org_c@y.example.org a@b @c.d ü@é.fr",
    "1.2.3.4.5 256.1.1.1.1 0000000001.2.3.4 9.1.2 10.0.0.255",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 1 4111111111111111",
    "+1 (555) 010-0100. +1 555 01 +123456789012345 +1234567890123456 +4111111111119",
    "1" * 60_000 + ".1.1.1 " + "a" * 60_000 + " @",
]


def passes_luhn(digits):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def reference_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, _: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 13 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def cooccurrence_corpus():
    """Build a corpus in which one email address always co-occurs with `keeper` and `zyxwv`.

    The background documents contain `keels` so that the generalised term `kee*` is common.
    """
    background = [f"the keels and {generate_text(seed, 30)}" for seed in range(300)]
    disclosing = [f"the Keeper {seed} kim@example.org and zyxwv" for seed in range(12)]
    duplicates = ["copied words by lee@example.org"] * 5
    return list(
        enumerate(
            ["🙂 ask the keeper, or ZYXWV.", *disclosing, *duplicates, *background]
        )
    )


def test_base_spans_match_regex_reference(
    spark, documents, folder_with, sample_documents
):
    rows = [
        *sample_documents,
        *edge_case_documents(),
        *enumerate(EDGE_CASE_PII_TEXTS),
        *[(None, EDGE_CASE_PII_TEXTS[0])] * 2,
    ]

    def expected_row(doc_id, text):
        spans = reference_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        return (
            doc_id,
            *(counts[k] for k in ("email", "ip", "card", "phone")),
            sha256(format_spans(spans)),
        )

    report = queries.personal_data_report(spark, folder_with(documents(rows)))
    assert_same_rows(report.drop("spans"), [expected_row(*row) for row in rows])
    report_rows = report.collect()
    for row in report_rows:
        assert (
            sha256(re.split(",?(?:generalised|removed)", row.spans)[0])
            == row.base_sha256
        )
    clean_rows = [row for row in report_rows if row.base_sha256 == sha256("")]
    assert sum(row.spans != "" for row in clean_rows) <= 0.01 * len(clean_rows)


def test_disclosure_is_pmi_normalised_by_entity_information_content(documents):
    texts = [
        f"{generate_text(n, 6)} user{n % 7 // 2}@example.org {generate_text(n % 5, 6)}"
        for n in range(60)
    ]
    texts += [*texts[:5], *(generate_text(n, 12) for n in range(100, 200))]
    term_counts = Counter()
    entity_counts = Counter()
    cooccurrences = defaultdict(list)
    for text in texts:
        words = text.split()
        term_counts.update(set(words))
        if "@" in text:
            entity_counts[words[6]] += 1
            for term in {*words[4:6], *words[7:9]}:
                cooccurrences[words[6], term].append(text)
    expected = {}
    for (entity, term), pair_texts in cooccurrences.items():
        pmi = math.log(
            len(pair_texts) * len(texts) / entity_counts[entity] / term_counts[term]
        )
        disclosure = pmi / math.log(len(texts) / entity_counts[entity])
        if len(set(pair_texts)) >= 3 and disclosure >= 0.2:
            expected[term] = max(disclosure, expected.get(term, 0))

    policy = RedactionPolicy(
        max_disclosure=0.2, context_words=2, broader=lambda term: None
    )
    result = personal_data.find_disclosing_terms(documents(enumerate(texts)), policy)
    assert expected and dict(result.collect()) == pytest.approx(expected)


def test_disclosing_terms_are_generalised_or_removed_even_without_entity(documents):
    rows = [*cooccurrence_corpus(), (None, None)]
    docs = documents(rows)
    sanitised = personal_data.sanitise(docs)
    assert sanitised.dtypes == docs.dtypes
    redacted_texts = {
        0: "🙂 ask the kee*, or [REMOVED].",
        **{1 + seed: f"the kee* {seed} [EMAIL] and [REMOVED]" for seed in range(12)},
        **dict.fromkeys(range(13, 18), "copied words by [EMAIL]"),
    }
    assert_same_rows(
        sanitised.select("doc_id", "text"), (dict(rows) | redacted_texts).items()
    )


def test_protected_terms_are_redacted_like_identifiers(documents):
    texts = [f"{n} takes zorbex for Blue Fever" for n in range(9)] + ["takes for"] * 90
    docs = documents(enumerate(["just zorbex", *texts]))
    sanitised = personal_data.sanitise(docs, RedactionPolicy(protected=("blue fever",)))
    assert_same_rows(
        sanitised.filter("doc_id < 2").select("text"),
        [("just [REMOVED]",), ("0 takes [REMOVED] for [PROTECTED]",)],
    )
