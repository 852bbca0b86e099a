"""Detect credentials and distinguish live keys from copied examples, using only built-in functions.

Regex patterns find candidates. Each candidate value is hashed, and the distinct repositories and
owners per hash are counted across the corpus. A value with many owners is treated as an example
copied from documentation, while a value with a single owner is probably a live key. The extracted
values are never stored.

Offsets are in code points. Null and empty texts have no findings, and rows with the same id and
text get the same findings. All null owners count as one owner, and an owner's null repositories
count as one repository.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from salesloom.llm.corpus import bind, doc_id, row_key, text_or_empty
from salesloom.llm.spans import replace_spans
from salesloom.llm.tasks import store
from salesloom.operators.joins import lookup
from salesloom.runtime.scratch import temporary_tables

LIVE = "live"
SHARED = "shared"
PLACEHOLDER = "placeholder"
EXAMPLE = "example"


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one kind of secret.

    A match of `pattern` is a candidate if its `value_group` has at least `least_length` characters.
    The span covers the full match. Examples and placeholders are excluded unless `always` is set.
    `clues` is an optional substring prefilter: every match must contain one of the substrings, so
    texts with none of them can skip the regex search.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = ()
    value_group: int = 0
    least_length: int = 1
    always: bool = False

    def occurs_in(self, text: Column) -> Column:
        passes_prefilter = reduce(
            or_, map(text.contains, self.clues), lit(not self.clues)
        )
        return passes_prefilter & text.rlike(self.pattern)


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Documented prefixes of widely used API tokens.
_VENDOR_TOKEN = r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]++-----"
)

BASE_DETECTORS = (
    Detector(
        "assign", _ASSIGNMENT, (":", "="), value_group=2, least_length=6, always=True
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", ("AKIA",), always=True),
    Detector("hex", r"[0-9a-f]{24,}", always=True),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector("vendor", _VENDOR_TOKEN, ("_", "-", "AIza")),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", ("eyJ",)),
    Detector(
        "bearer", r"Bearer\x20([A-Za-z0-9._~+/=-]{20,})", ("Bearer",), value_group=1
    ),
    Detector(
        "url", r"://[^\s:/@]++:([^\s/@]++)@", ("://",), value_group=1, least_length=6
    ),
    Detector(
        "private_key", _PRIVATE_KEY, ("PRIVATE KEY",), value_group=1, least_length=40
    ),
)

_PLACEHOLDER_WORDS = (
    r"(?i)example|sample|dummy|change_?me|your[_-]|placeholder|passw|x{4}|123456"
)
_MIN_DISTINCT_CHARACTERS = 5


@dataclass(frozen=True)
class OwnershipConfig:
    """The owner and repository column names, and the owner count at which a value is an example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3


def find_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return one row per finding: its span, `secret_hash`, `n_repositories`, `n_owners`, `verdict`.

    The verdict is the first that applies: `example` if the value has many owners, `placeholder` if
    it does not look like a real key, `live` if it has a single owner, and `shared` otherwise.
    """
    with temporary_tables() as keep:
        candidates = store(
            _find_candidates(docs.filter(_any_match(detectors)), ownership, detectors)
        )
        # Each level is partially aggregated before its shuffle, so frequent values cause no skew.
        locations = candidates.select("secret_hash", "owner", "repository").distinct()
        repos_per_owner = locations.groupBy("secret_hash", "owner").count()
        ownership_counts = repos_per_owner.groupBy("secret_hash").agg(
            F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
        )
        verdict = (
            when(col("n_owners") >= ownership.example_owners, EXAMPLE)
            .when(~col("looks_live"), PLACEHOLDER)
            .when(col("n_owners") == 1, LIVE)
            .otherwise(SHARED)
        )
        spans = candidates.drop("owner", "repository").distinct()
        classified = lookup(spans, ownership_counts, ["secret_hash"]).withColumn(
            "verdict", verdict
        )
        always_report = col("kind").isin(
            [detector.kind for detector in detectors if detector.always]
        )
        findings = classified.filter(always_report | col("verdict").isin(LIVE, SHARED))
        return keep(store(findings.drop("looks_live")))


def find_secrets_by_document(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return `doc_id` and `spans` for each row, with spans sorted by start, then detector order."""
    detector_position = array_position(
        lit([detector.kind for detector in detectors]), col("kind")
    )
    span = struct(
        "start", detector_position.alias("detector"), "kind", "end", "verdict"
    )
    findings = find_secrets(docs, ownership, detectors)
    spans_by_row = findings.groupBy("row_key").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    docs_with_spans = lookup(
        docs.select(doc_id(), row_key()), spans_by_row, ["row_key"]
    )
    return docs_with_spans.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace each finding in `docs` with `[EXAMPLE_KEY]` for examples and `[SECRET]` otherwise.

    Only documents that match a pattern are shuffled; the rest pass through unchanged.
    """
    replacement = when(col("verdict") == EXAMPLE, "[EXAMPLE_KEY]").otherwise("[SECRET]")
    matched_docs = store(docs.filter(_any_match(detectors)))
    findings = find_secrets(matched_docs, ownership, detectors).withColumn(
        "replacement", replacement
    )
    return docs.filter(~_any_match(detectors)).union(
        replace_spans(matched_docs, findings)
    )


def _any_match(detectors: Sequence[Detector]) -> Column:
    def matches_any_detector(text: Column) -> Column:
        return reduce(or_, (detector.occurs_in(text) for detector in detectors))

    return bind(text_or_empty(), matches_any_detector)


def _find_candidates(
    docs: DataFrame, ownership: OwnershipConfig, detectors: Sequence[Detector]
) -> DataFrame:
    texts = docs.select(
        row_key(),
        doc_id(),
        col(ownership.owner).cast("string").alias("owner"),
        col(ownership.repository).cast("string").alias("repository"),
        text_or_empty().alias("text"),
    )
    key_columns = ["row_key", "doc_id", "owner", "repository"]
    match_array = concat(
        *(_extract_matches(col("text"), detector) for detector in detectors)
    )
    matches = texts.select(*key_columns, inline(match_array)).distinct()

    # No built-in function returns the offsets of all matches, so compute them as a running sum of
    # the lengths of the matches and the gaps before them.
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy(*key_columns, "kind").orderBy("number")
    )
    candidates = matches.withColumn("end", end.cast("int")).filter("long_enough")
    start = (col("end") - col("length")).alias("start")
    return candidates.select(
        *key_columns, "kind", start, "end", "secret_hash", "looks_live"
    )


def _extract_matches(text: Column, detector: Detector) -> Column:
    def build_match_struct(match: Column, index: Column, gaps: Column) -> Column:
        value = regexp_extract(match, detector.pattern, detector.value_group)
        has_enough_distinct_chars = (
            size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return struct(
            lit(detector.kind).alias("kind"),
            index.alias("number"),
            length(gaps[index]).alias("gap"),
            length(match).alias("length"),
            (length(value) >= detector.least_length).alias("long_enough"),
            sha2(value, 256).alias("secret_hash"),
            (has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_WORDS)).alias(
                "looks_live"
            ),
        )

    def build_match_array(matches: Column) -> Column:
        return bind(
            when(size(matches) > 0, split(text, detector.pattern)),
            lambda gaps: transform(
                matches, lambda match, index: build_match_struct(match, index, gaps)
            ),
        )

    return bind(regexp_extract_all(text, lit(detector.pattern), 0), build_match_array)
