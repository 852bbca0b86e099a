import re
from collections import Counter

from pyspark.sql.functions import avg, col, raise_error, when

from salesloom.llm import quality, queries
from salesloom.llm.quality import Rule
from tests.llm.brute_force import WORD, assert_same_rows
from tests.llm.made_up import edge_case_documents, generate_text
from tests.sessions import executed_plan

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": generate_text(2, 30) * 2,
    "symbols": generate_text(3, 50).replace(" ", "## "),
    "stutter": " ".join(f"{word} {word}" for word in generate_text(4, 40).split()),
    "repeated_lines": "\nhome\n".join(generate_text(5, 30).split())
    + "\nhome\nhome\nhome",
    "mostly_digits": " ".join(str(7919 * i) for i in range(40)),
    "word_length": " ".join(word * 12 for word in generate_text(6, 40).split()),
}


def measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    dup_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(dup_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(dup_positions),
        failed,
    )


def test_quality_metrics_match_reference(
    spark, documents, folder_with, sample_documents
):
    edge_cases = [
        "a " * 8,
        "a " * 9,
        "a b " * 20_000,
        "x\n\n \n \nx\nx\r\n",
        *LOW_QUALITY_TEXTS.values(),
    ]
    rows = [*sample_documents, *edge_case_documents(), *enumerate(edge_cases)]
    report = queries.quality_report(spark, folder_with(documents(rows)))
    assert_same_rows(
        report.drop("kept"), [(doc_id, *measures(text)) for doc_id, text in rows]
    )
    assert report.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rules_reject_low_quality_text_and_accept_prose(documents):
    result = quality.evaluate_rules(
        documents(
            enumerate(
                [
                    *LOW_QUALITY_TEXTS.values(),
                    generate_text(9, 20),
                    generate_text(8, 900),
                ]
            )
        )
    )
    assert_same_rows(
        result.select("doc_id", "rejected_by"),
        enumerate([*LOW_QUALITY_TEXTS, None, None]),
    )


def test_additional_rules_agree_with_labels(spark, sample_folder):
    labels = queries.read_table(spark, sample_folder, "labels")
    report = queries.quality_report(spark, sample_folder).where("NOT base_failed")
    matches_label = (col("kept") == (col("quality") == 1)).cast("int")
    assert report.join(labels, "doc_id").agg(avg(matches_label)).first()[0] >= 0.99


def test_filter_preserves_valid_rows_without_python_udfs(documents):
    docs = documents(edge_case_documents())
    filtered = quality.keep_good(docs)
    assert filtered.schema == docs.schema
    assert_same_rows(
        filtered.select("doc_id"), [(None,), (2**62,), (2**62,), (-7,), (-7,), (1100,)]
    )
    assert not re.search("Python|Arrow|Pandas", executed_plan(filtered))


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"slow": 50.0, "twin": 1.1, "first": 1.0, "rare": 2.0, "idle": 0.1}
    outcome_counts = {
        frozenset({"first", "twin", "slow"}): 60,
        frozenset({"rare"}): 4,
        frozenset({"slow"}): 30,
        frozenset(): 500,
    }
    order = quality.order_by_rejection_per_cost(costs, outcome_counts)
    assert order == ["first", "rare", "slow", "idle", "twin"]


def test_rule_evaluation_short_circuits_on_rejection(documents):
    docs = documents(
        [(doc_id, generate_text(doc_id, 5 if doc_id else 3)) for doc_id in range(200)]
    )
    raising_rule = Rule(
        "trap", ("n_words",), lambda n: when(n == 3, raise_error("reached")) > 0
    )
    result = quality.evaluate_rules(
        docs, [raising_rule, quality.BASE_RULES[0]], sample_size=5
    )
    assert_same_rows(result.select("rejected_by").distinct(), [("too_short",)])
