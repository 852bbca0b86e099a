"""Reject junk documents by a short-circuit cascade of rules, with built-in functions only.

Each rule's cost and the documents it rejects are measured on a sample. The rules then run in one
CASE expression, best rejection per cost first, so a rejected document pays for no later rule. The
order changes the time taken, never which documents are kept.

A word is a run of anything but ASCII white space. Null and empty texts have none and are rejected
as too short. Each row is judged on its own, so repeated rows get the same verdict.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from salesloom.llm.corpus import bind, doc_id, text_or_empty
from salesloom.llm.tasks import store
from salesloom.runtime.scratch import temporary_tables

log = logging.getLogger(__name__)

SAMPLE_SIZE = 1000

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 8
_MIN_SECONDS = 1e-3


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))


def _count_duplicates(items: Column) -> Column:
    return bind(items, lambda items: size(items) - size(array_distinct(items)))


def _sliding_windows(
    words: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """One value per run of eight words: pairs of words, pairs of those, and pairs again."""

    def doubled(runs: Column, width: int) -> Column:
        count = size(runs) - width
        return zip_with(
            F.slice(runs, 1, count), F.slice(runs, width + 1, count), combine
        )

    quads = bind(doubled(words, 1), lambda pairs: doubled(pairs, 2))
    return bind(quads, lambda quads: doubled(quads, 4))


def _count_repeated_words(words: Column) -> Column:
    def repeated_starts(ranked: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            return entry.run.isin(get(ranked, rank - 1).run, get(ranked, rank + 1).run)

        return sort_array(F.filter(ranked, has_twin).start)

    def n_covered(starts: Column) -> Column:
        def up_to_next(start: Column, place: Column) -> Column:
            return least(get(starts, place + 1) - start, lit(_WINDOW_WORDS))

        return _total(transform(starts, up_to_next))

    runs = _sliding_windows(words, lambda a, b: concat_ws(" ", a, b))
    entries = transform(
        runs, lambda run, start: struct(run.alias("run"), start.alias("start"))
    )
    exact = bind(bind(sort_array(entries), repeated_starts), n_covered)
    # Equal windows have equal hashes, so most texts are cleared without building or sorting any.
    all_differ = (
        _count_duplicates(_sliding_windows(words, lambda a, b: xxhash64(a, b))) == 0
    )
    return when(size(words) <= _WINDOW_WORDS, 0).when(all_differ, 0).otherwise(exact)


def _count_consecutive_duplicates(words: Column) -> Column:
    return size(F.filter(words, lambda word, place: word == get(words, place - 1)))


# What a rule may ask about a document, as functions of its text and its words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: regexp_count(text, lit(_SYMBOL)),
    "n_digits": lambda text, words: regexp_count(text, lit("[0-9]")),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_stutters": lambda text, words: _count_consecutive_duplicates(words),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}


@dataclass(frozen=True)
class Rule:
    """`rejects` gets the named `MEASURES` of a document and is true if the document must go."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 20),
    Rule(
        "repeated_passages",
        ("n_repeat_words", "n_words"),
        lambda n, words: 100 * n > 30 * words,
    ),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", ("n_symbols", "n_words"), lambda n, words: 4 * n > words),
    Rule("stutter", ("n_stutters", "n_words"), lambda n, words: 3 * n > words),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), lambda n, lines: 2 * n > lines),
    Rule("mostly_digits", ("n_digits", "word_chars"), lambda n, chars: 2 * n > chars),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: ~try_divide(chars, words).between(2, 25),
    ),
)


def keep_good(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """The rows of `docs` that no rule rejects, unchanged."""
    cascade = plan_cascade(docs, rules, (), sample_size)
    return docs.filter(
        _first_failed_rule(
            cascade, text_or_empty(), _words(text_or_empty()), ()
        ).isNull()
    )


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Per row: `doc_id`, the measures named in `report`, `kept` and `rejected_by`.

    `rejected_by` is the rule at which the cascade stopped. For a document that breaks several, it
    may differ between runs.
    """
    cascade = plan_cascade(docs, rules, report, sample_size)
    rejection = _first_failed_rule(cascade, col("text"), col("words"), report)
    judged = _with_metrics(docs, report).select(
        "doc_id", *report, rejection.alias("rejected_by")
    )
    return judged.select(
        "doc_id", *report, isnull("rejected_by").alias("kept"), "rejected_by"
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    known: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[Rule]:
    """The rules in the order to run them, judged on at most `sample_size` documents.

    The measures in `known` are computed for every document anyway, so they cost a rule nothing.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    with temporary_tables():
        share = sample_size / max(docs.count(), sample_size)
        sample = store(
            _with_metrics(texts.sample(share, seed=0).limit(sample_size), known)
        )

        def rejects(*cascade: Rule) -> Column:
            return _first_failed_rule(
                cascade, col("text"), col("words"), known
            ).isNotNull()

        # This pass also warms the JVM up for the timings.
        verdicts = array_compact(
            array(*(when(rejects(rule), rule.name) for rule in rules))
        )
        outcomes = {
            frozenset(names): n
            for names, n in sample.groupBy(verdicts).count().collect()
        }
        overhead = _time_condition(sample, rejects())
        costs = {
            rule.name: max(
                _time_condition(sample, rejects(rule)) - overhead, _MIN_SECONDS
            )
            for rule in rules
        }
    order = order_by_rejection_per_cost(costs, outcomes)
    log.info(
        "Quality cascade: %s",
        ", ".join(f"{name} ({costs[name]:.3f} s)" for name in order),
    )
    return sorted(rules, key=lambda rule: order.index(rule.name))


def order_by_rejection_per_cost(
    costs: Mapping[str, float], outcomes: Mapping[frozenset[str], int]
) -> list[str]:
    """Take again and again the rule that rejects most of the remaining documents per cost.

    `outcomes` counts the documents by the set of rules that reject them. Ties go to the cheaper.
    """
    order: list[str] = []

    def merit(name: str) -> tuple[float, float]:
        rejected = sum(
            n for by, n in outcomes.items() if name in by and by.isdisjoint(order)
        )
        return rejected / costs[name], -costs[name]

    while len(order) < len(costs):
        order.append(max((name for name in costs if name not in order), key=merit))
    return order


def _time_condition(sample: DataFrame, condition: Column) -> float:
    query = sample.select(condition.alias("rejected"))
    started = time.perf_counter()
    query.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - started


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _with_metrics(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    text, words = col("text"), col("words")
    split = docs.select(doc_id(), text_or_empty().alias("text")).withColumn(
        "words", _words(text)
    )
    return split.withColumns(
        {name: METRICS[name](text, words).cast("long") for name in names}
    )


def _first_failed_rule(
    cascade: Sequence[Rule], text: Column, words: Column, known: Sequence[str]
) -> Column:
    def run(words: Column) -> Column:
        def measure(name: str) -> Column:
            return (
                col(name) if name in known else METRICS[name](text, words).cast("long")
            )

        rejection = when(lit(False), "")
        for rule in cascade:
            rejection = rejection.when(
                rule.rejects(*map(measure, rule.measures)), rule.name
            )
        return rejection

    return bind(words, run)
