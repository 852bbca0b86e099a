import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm import queries, repeats
from salesloom.llm.anchors import iter_segments
from salesloom.llm.suffix_buckets import build_bucket_pointers
from tests.llm.brute_force import (
    assert_same_rows,
    repeated_byte_masks,
    repeated_passages,
    sha256,
)
from tests.llm.made_up import edge_case_documents, generate_text, generate_short_words


def expected_rows(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(rows, texts, repeated_byte_masks(texts, window)):
        n_spans = int((np.diff(mask.astype(int), prepend=0) == 1).sum())
        retained_bytes = np.frombuffer(text, np.uint8)[~mask].tobytes()
        yield doc_id, len(text), int(mask.sum()), n_spans, retained_bytes


@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 12))
@settings(deadline=None)
def test_bucket_pointer_equals_count_of_smaller_suffixes(ngrams, depth):
    pointers, tied = build_bucket_pointers(np.array(ngrams, np.uint64), depth)
    prefixes = [ngrams[start : start + depth] for start in range(len(ngrams))]
    assert pointers.tolist() == [
        sum(other < prefix for other in prefixes) for prefix in prefixes
    ]
    assert sorted(tied) == [
        i for i, prefix in enumerate(prefixes) if prefixes.count(prefix) > 1
    ]


@given(st.text("ab", min_size=24, max_size=120), st.integers(8, 24))
@settings(deadline=None)
def test_segments_cover_each_window_once_with_content_defined_anchors(
    text, anchor_length
):
    data, seen, starts = text.encode() * 2, {}, []
    for anchor, segment_start, segment_end, anchor_offset in iter_segments(
        data, 24, anchor_length
    ):
        for start in range(segment_start, segment_end - 23):
            starts.append(start)
            window_anchor = anchor, segment_start + anchor_offset - start
            assert (
                seen.setdefault(data[start : start + 24], window_anchor)
                == window_anchor
            )
    assert starts == list(range(len(data) - 23))


def test_report_matches_brute_force(spark, documents, folder_with, sample_documents):
    passage = "".join(random.Random(0).choices("abcdefgh", k=1300))
    repeat_cases = [
        *(f"{delimiter}{passage[:399]}{delimiter}" for delimiter in "XY"),
        *(f"{delimiter}{passage[400:800]}{delimiter}" for delimiter in "éè"),
        *(passage[800:1050], passage[1050:], passage[800:]),
        generate_text(11, 100) + "|" + generate_text(11, 100),
        *("z" * 400, "y" * 401, "abc" * 500),
    ]
    rows = [
        *sample_documents[:300],
        *edge_case_documents(),
        *enumerate(repeat_cases, start=2000),
    ]
    report = queries.repeated_bytes_report(spark, folder_with(documents(rows)))
    passage_masks = repeated_passages([(text or "").encode() for _, text in rows], 50)
    expected = zip(expected_rows(rows, 400), passage_masks)
    assert_same_rows(
        report, [(*row[:4], sha256(row[4]), mask.sum()) for row, mask in expected]
    )


def test_report_includes_repeated_passage_under_400_bytes(
    spark, documents, folder_with
):
    passage = generate_short_words(1, 51)
    rows = [
        (1, f"one {passage} end"),
        (2, f"two {passage}"),
        (3, generate_short_words(2, 51)),
    ]
    report = queries.repeated_bytes_report(spark, folder_with(documents(rows)))
    actual = report.select("doc_id", "n_removed", "n_passage_bytes")
    assert_same_rows(actual, [(1, 0, 203), (2, 0, 203), (3, 0, 0)])


@pytest.mark.parametrize("window", [30, 100])
def test_result_is_exact_when_skewed_anchor_groups_are_split(documents, window):
    rng = random.Random(window)
    shared = [
        generate_text(1, 40),
        generate_text(2, 14),
        "-" * 150,
        "ab" * 90,
        "xyz." * 9,
    ]

    def generate_mixed_text():
        noise = ("".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(4))
        return "".join(part + rng.choice(shared)[rng.randint(0, 9) :] for part in noise)

    rows = [(doc_id, generate_mixed_text()) for doc_id in range(150)]
    rows += [(doc_id, rows[0][1]) for doc_id in range(200, 260)]
    result = repeats.find_repeats(documents(rows), window, group_size=3)
    actual = result.selectExpr("doc_id", "size(spans)", "kept")
    assert_same_rows(
        actual, [(row[0], *row[3:]) for row in expected_rows(rows, window)]
    )


def test_group_size_is_bounded_when_all_documents_share_a_passage(
    documents, group_sizes
):
    sizes = group_sizes(repeats)
    passage = generate_text(0, 90)
    rows = [
        (doc_id, generate_text(doc_id, 30) + passage + generate_text(-doc_id, 9))
        for doc_id in range(1, 400)
    ]
    actual = repeats.find_repeats(documents(rows), group_size=20).select(
        "doc_id", "kept"
    )
    assert_same_rows(actual, [(row[0], row[4]) for row in expected_rows(rows, 400)])
    assert len(sizes) > 1 and max(sizes) <= 20


def test_combined_byte_and_passage_removal_matches_brute_force(documents, group_sizes):
    sizes = group_sizes(repeats)
    rng = random.Random(0)
    shared = [
        generate_short_words(1, 30),
        generate_short_words(2, 13),
        "a " * 30,
        "a\tb c " * 9,
        "-" * 110,
    ]

    def generate_mixed_text():
        noise = ("".join(rng.choices("ab \n", k=rng.randint(1, 30))) for _ in range(3))
        return "".join(part + rng.choice(shared)[rng.randint(0, 9) :] for part in noise)

    texts = [f"{generate_mixed_text()} {i}." for i in range(120)]
    texts += [f"{generate_short_words(3, 65_530)} {shared[0]} end", "x" * 99]
    data = [text.encode() for text in texts]
    masks = map(
        np.logical_or, repeated_byte_masks(data, 100), repeated_passages(data, 12)
    )
    expected = [
        np.frombuffer(text, np.uint8)[~mask].tobytes()
        for text, mask in zip(data, masks)
    ]
    cleaned = repeats.remove_repeats(
        documents(enumerate(texts)), 100, 20, passage_words=12
    )
    assert_same_rows(
        cleaned.select("doc_id", "text"), enumerate(map(bytes.decode, expected))
    )
    assert len(sizes) > 2 and max(sizes) <= 20


def test_removal_preserves_valid_utf8_and_drops_emptied_rows(documents):
    shared = generate_text(1, 100)
    rows = [
        (1, f"one é{shared}é end"),
        (2, f"two ©{shared}è fin"),
        (3, shared),
        (4, ""),
        (5, None),
    ]
    docs = documents(rows)
    cleaned = repeats.remove_repeats(docs)
    assert cleaned.dtypes == docs.dtypes
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_chars"),
        [(1, "one  end", 8), (2, "two  fin", 8), (4, "", 0), (5, None, None)],
    )
