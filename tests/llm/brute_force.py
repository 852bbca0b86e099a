"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual_counts = Counter(map(tuple, df.collect()))
    expected_counts = Counter(map(tuple, expected))
    assert (
        actual_counts == expected_counts
    ), f"{list(actual_counts - expected_counts)[:3]} instead of {list(expected_counts - actual_counts)[:3]}"


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def format_spans(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def repeated_byte_masks(texts: Sequence[bytes], window: int) -> list[np.ndarray]:
    """Return a mask per text marking bytes covered by a window that occurs more than once."""

    def get_byte_ngrams(text: bytes) -> list[bytes]:
        return [text[start : start + window] for start in range(len(text) - window + 1)]

    counts = Counter(ngram for text in texts for ngram in get_byte_ngrams(text))
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for start, ngram in enumerate(get_byte_ngrams(text)):
            if counts[ngram] > 1:
                mask[start : start + window] = True
    return masks


def repeated_passages(texts: Sequence[bytes], n_words: int) -> list[np.ndarray]:
    """Return a mask per text marking bytes covered by a word n-gram that occurs more than once."""

    def get_word_ngrams(text: bytes) -> list[tuple[bytes, int, int]]:
        words = list(re.finditer(WORD.pattern.encode(), text))
        ngrams = (words[i : i + n_words] for i in range(len(words) - n_words + 1))
        return [
            (b" ".join(w[0] for w in ngram), ngram[0].start(), ngram[-1].end())
            for ngram in ngrams
        ]

    counts = Counter(ngram for text in texts for ngram, _, _ in get_word_ngrams(text))
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for ngram, start, end in get_word_ngrams(text):
            if counts[ngram] > 1:
                mask[start:end] = True
    return masks


def simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def groups_within(fingerprints: Iterable[int], radius: int) -> list[set[int]]:
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbours
            component += neighbours
        components.append(set(component))
    return components


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
