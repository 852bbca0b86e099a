"""Redact personal data and the terms that could disclose it.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). The protected entities are the identifiers found in the corpus, plus any terms the caller
specifies. An entity `c` has information content `IC(c) = -log p(c)`, of which a term `t` discloses
`PMI(c; t) = log p(c, t) / (p(c) p(t))` bits. Probabilities are relative document frequencies, and
`t` co-occurs with `c` if it falls within the context window around it.

A term that discloses too much about any entity is redacted everywhere, even in documents without
the entity. It is replaced by its generalisation if that is safe, and removed otherwise.

Terms are lowercased runs of letters and digits. Offsets are in code points. Duplicate rows each
count towards the probabilities, but count as a single text towards `least_texts`.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from salesloom.llm.corpus import doc_id, row_key, text_or_empty
from salesloom.llm.identifiers import Mention, find_identifiers
from salesloom.llm.spans import replace_spans
from salesloom.llm.tasks import (
    Batches,
    Columns,
    MemoCache,
    as_columns,
    map_batches,
    map_partitions,
    store,
)
from salesloom.operators.joins import lookup
from salesloom.runtime.scratch import temporary_tables

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"

_WORD = re.compile(r"\w+")
_FILTER_BITS = 1 << 26
_SPARK_HASH_SEED = 42


def leading_letters(term: str) -> str | None:
    """Generalise a term to its first three characters (no taxonomy needed), or None if too short."""
    return f"{term[:3]}*" if len(term) > 4 else None


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected terms and thresholds for redaction.

    A term is redacted if it discloses at least `max_disclosure` of an entity's information content
    and occurs within `context_words` of it in at least `least_texts` distinct texts (the minimum
    support). `broader` returns a term's generalisation, if any. `protected` lists additional terms
    to treat as entities.
    """

    max_disclosure: float = 0.9
    least_texts: int = 3
    context_words: int = 10
    broader: Callable[[str], str | None] = leading_letters
    protected: tuple[str, ...] = ()

    def mentions(self, text: str) -> list[Mention]:
        mentions = list(find_identifiers(text))
        if self.protected:
            matches = self._protected_pattern.finditer(text)
            mentions += [
                Mention(PROTECTED, *match.span(), match[0].lower()) for match in matches
            ]
        return mentions

    def forms(self, word: str) -> tuple[str, ...]:
        """Return the lowercased word and its generalisation, if any."""
        term = word.lower()
        return (term, broader) if (broader := self.broader(term)) else (term,)

    @cached_property
    def _protected_pattern(self) -> re.Pattern[str]:
        terms = "|".join(map(re.escape, sorted(self.protected, key=len, reverse=True)))
        return re.compile(rf"(?<!\w)(?:{terms})(?!\w)", re.IGNORECASE)


def find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each `term` to redact and its `disclosure`, the maximum PMI / IC over all entities."""
    texts = docs.select(text_or_empty().alias("text"))
    with temporary_tables() as keep:
        schema = "text_hash binary, entity binary, terms array<string>"
        contexts = store(
            map_batches(texts, partial(_extract_contexts, policy=policy), schema)
        )
        pair_counts = (
            contexts.select("text_hash", "entity", explode("terms").alias("term"))
            .groupBy("entity", "term")
            .agg(
                count("*").alias("n_both"), count_distinct("text_hash").alias("n_texts")
            )
        )
        frequent_pairs = store(pair_counts.filter(col("n_texts") >= policy.least_texts))

        count_terms = partial(
            _count_terms, policy=policy, wanted=_build_term_filter(frequent_pairs)
        )
        partial_counts = map_partitions(texts, count_terms, "term string, n long")
        term_counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n_term"))
        entity_counts = contexts.groupBy("entity").agg(count("*").alias("n_entity"))
        counts = lookup(
            lookup(frequent_pairs, term_counts, ["term"]), entity_counts, ["entity"]
        )

        information_content = log2(docs.count() / col("n_entity"))
        pmi = information_content + log2(col("n_both") / col("n_term"))
        disclosure = F.max(try_divide(pmi, information_content)).alias("disclosure")
        terms = counts.groupBy("term").agg(disclosure)
        return keep(store(terms.filter(col("disclosure") >= policy.max_disclosure)))


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return `doc_id`, `row_key` and the `spans` to redact for each row.

    Each span has `kind`, `start`, `end` and `replacement`. Spans are ordered by kind (identifiers,
    protected terms, generalised words, removed words), then by start offset.
    """
    with temporary_tables() as keep:
        terms = find_disclosing_terms(docs, policy).select("term")
        texts = docs.select(doc_id(), row_key(), text_or_empty().alias("text"))
        schema = (
            "doc_id long, row_key binary, mentions array<struct<kind string, start int, end int>>, "
            "suspects array<struct<start int, end int, term string, broader string>>"
        )
        locate = partial(
            _locate_mentions_and_terms, policy=policy, wanted=_build_term_filter(terms)
        )
        scanned = store(map_partitions(texts, locate, schema))

        matches = scanned.select("row_key", inline("suspects")).join(terms, "term")
        # A term with no generalisation has itself as `broader`, so it matches here and is removed.
        unsafe_terms = terms.select(
            col("term").alias("broader"), lit(True).alias("telling")
        )
        removed = _span(lit(REMOVED), col("start"), col("end"))
        generalised = _span(lit(GENERALISED), col("start"), col("end"), col("broader"))
        redaction = when(col("telling"), removed).otherwise(generalised)
        matches_by_row = lookup(matches, unsafe_terms, ["broader"]).groupBy("row_key")
        term_spans = matches_by_row.agg(
            sort_array(collect_set(redaction)).alias("added")
        )

        mention_spans = transform("mentions", lambda m: _span(m.kind, m.start, m.end))
        spans = concat(mention_spans, coalesce("added", array())).alias("spans")
        return keep(
            lookup(scanned, term_spans, ["row_key"]).select("doc_id", "row_key", spans)
        )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Replace entities with placeholders such as `[EMAIL]` and redact disclosing terms."""
    findings = find_personal_data(docs, policy)
    return replace_spans(docs, findings.select("row_key", inline("spans")).distinct())


def _span(
    kind: Column, start: Column, end: Column, replacement: Column | None = None
) -> Column:
    placeholder = concat(lit("["), upper(kind), lit("]"))
    return struct(
        kind.alias("kind"),
        start.alias("start"),
        end.alias("end"),
        (placeholder if replacement is None else replacement).alias("replacement"),
    )


def _build_term_filter(terms: DataFrame) -> Broadcast[bytes]:
    """Build and broadcast a single-hash Bloom filter over `term`, with a fixed size of 8 MB.

    The filter avoids shuffling irrelevant words. Exact joins follow, so false positives only
    affect performance.
    """
    slots = terms.selectExpr(f"pmod(xxhash64(term), {_FILTER_BITS}) AS slot")
    bits = expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    bitmasks = slots.groupBy(expr("slot DIV 64").alias("word")).agg(bits).toArrow()
    bitset = np.zeros(_FILTER_BITS // 64, "<i8")
    bitset[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(bitset.tobytes())


def _might_contain(bits: bytes, term: str) -> bool:
    slot = xxhash.xxh64_intdigest(term.encode(), _SPARK_HASH_SEED) % _FILTER_BITS
    return bool(bits[slot >> 3] >> (slot & 7) & 1)


def _mask_mentions(text: str, mentions: Sequence[Mention]) -> str:
    """Overwrite mentions with spaces, since the words inside them are redacted anyway."""
    if not mentions:
        return text
    characters = list(text)
    for mention in mentions:
        characters[mention.start : mention.end] = " " * (mention.end - mention.start)
    return "".join(characters)


def _extract_contexts(batch: pa.RecordBatch, policy: RedactionPolicy) -> Columns:
    """Return one row per document and entity, with the terms around the entity's mentions."""
    rows, radius = [], policy.context_words
    for text in batch["text"].to_pylist():
        mentions = policy.mentions(text)
        if not mentions:
            continue
        words = list(_WORD.finditer(_mask_mentions(text, mentions)))
        terms_by_entity = defaultdict(set)
        for mention in mentions:
            index = bisect_left(words, mention.start, key=re.Match.start)
            context = words[max(index - radius, 0) : index + radius]
            entity = xxhash.xxh128_digest(f"{mention.kind}:{mention.value}".encode())
            terms_by_entity[entity].update(*(policy.forms(word[0]) for word in context))
        text_hash = xxhash.xxh64_digest(text.encode())
        rows += [
            (text_hash, entity, list(terms))
            for entity, terms in terms_by_entity.items()
        ]
    return as_columns(("text_hash", "entity", "terms"), rows)


def _count_terms(
    batches: Batches, policy: RedactionPolicy, wanted: Broadcast[bytes]
) -> Iterator[Columns]:
    """Yield per-batch document frequencies for the terms that pass the `wanted` Bloom filter."""
    is_candidate = partial(_might_contain, wanted.value)
    candidate_forms = MemoCache(
        lambda word: tuple(filter(is_candidate, policy.forms(word)))
    )
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch["text"].to_pylist():
            words = _WORD.findall(_mask_mentions(text, policy.mentions(text)))
            counts.update(
                set().union(*filter(None, map(candidate_forms.__getitem__, words)))
            )
        yield {"term": list(counts), "n": list(counts.values())}


def _locate_mentions_and_terms(
    batches: Batches, policy: RedactionPolicy, wanted: Broadcast[bytes]
) -> Iterator[Columns]:
    """Locate each document's mentions and the words that pass the `wanted` Bloom filter."""
    is_candidate = MemoCache(lambda word: _might_contain(wanted.value, word.lower()))

    def find_candidates(text: str) -> Iterator[tuple[int, int, str, str]]:
        if any(map(is_candidate.__getitem__, _WORD.findall(text))):
            for word in _WORD.finditer(text):
                if is_candidate[word[0]]:
                    forms = policy.forms(word[0])
                    yield *word.span(), forms[0], forms[-1]

    for batch in batches:
        texts = batch["text"].to_pylist()
        mentions = [policy.mentions(text) for text in texts]
        yield {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "mentions": [
                [mention[:3] for mention in doc_mentions] for doc_mentions in mentions
            ],
            "suspects": [
                list(find_candidates(_mask_mentions(*pair)))
                for pair in zip(texts, mentions)
            ],
        }
