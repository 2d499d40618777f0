"""Tests for text metrics against a Python reference, rule ordering and short-circuiting. All texts are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql.functions import raise_error, when

from shelfline.llm import quality
from shelfline.llm.jobs import quality_verdicts
from shelfline.llm.quality import (
    RULES,
    RuleOutcome,
    drop_rejected,
    first_failed_rule,
    evaluate_rules,
    order_rules,
    profile_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
    table_rows,
    words,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_measures(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = Random(1)
    tokens = ["a ", "a ", "a ", "b\n", "a\n", "#\t", "\r\n", " \n"]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(tokens, k=n))) for n in range(120)),
    ]
    result = (
        evaluate_rules(documents(spark, rows), report=MEASURES)
        .drop("rejected_by")
        .collect()
    )
    assert Counter(map(tuple, result)) == Counter(
        (doc_id, *reference_measures(text)) for doc_id, text in rows
    )


def test_verdicts_agree_with_quality_labels_on_extract(spark, extract):
    result = {row.doc_id: row for row in quality_verdicts(spark, extract).collect()}
    for doc_id, text in table_rows(extract, "documents", "doc_id", "text"):
        n_words, *_, n_repeat_words = metrics = reference_measures(text)
        assert result[doc_id][1:7] == (
            *metrics,
            n_words < 20 or 100 * n_repeat_words > 30 * n_words,
        )
    assert not any(row.kept and row.base_failed for row in result.values())
    labelled = [
        (result[doc_id], is_good)
        for doc_id, is_good in table_rows(extract, "labels", "doc_id", "quality")
    ]
    assert all(row.kept or row.base_failed for row, is_good in labelled if is_good)
    low_quality_kept = [row.kept for row, is_good in labelled if not is_good]
    assert sum(low_quality_kept) < 0.05 * len(low_quality_kept)


def test_each_rule_rejects_violating_text(spark):
    clean_text = generate_text(1, 100)
    text_by_rule = {
        None: clean_text,
        "too_short": generate_text(1, 19),
        "repeated_passages": clean_text + " " + generate_text(1, 20),
        "odd_word_length": " ".join(word * 5 for word in clean_text.split()),
        "symbols": clean_text.replace(" ", "# "),
        "shouting": clean_text.upper(),
        "few_real_words": clean_text + " " + " ".join(map(str, range(100))),
        "repeated_lines": " ".join(clean_text.split()) + "\nmenu" * 3 + "\nhome" * 3,
    }
    result = (
        documents(spark, enumerate(text_by_rule.values()))
        .select("doc_id", first_failed_rule(RULES))
        .collect()
    )
    assert [rule for _, rule in sorted(result)] == list(text_by_rule)


def test_drop_rejected_preserves_schema_and_duplicate_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_docs = drop_rejected(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in filtered_docs.collect()) == {
        9_009: 1,
        9_100: 4,
        None: 2,
    }
    assert (
        drop_rejected(documents(spark, [])).count()
        == evaluate_rules(documents(spark, [])).count()
        == 0
    )


def test_evaluation_short_circuits_after_first_failed_rule(spark, monkeypatch):
    monkeypatch.setitem(
        quality.MEASURES,
        "trap",
        lambda text: when(text == "bad", raise_error("measured")),
    )
    rules = {"bad": lambda text: text == "bad", "later": lambda trap: trap.isNotNull()}
    result = (
        documents(spark, [(1, "bad"), (2, "good")])
        .select("doc_id", first_failed_rule(rules))
        .collect()
    )
    assert sorted(result) == [(1, "bad"), (2, None)]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = {
        name: RULES[name]
        for name in ("repeated_passages", "shouting", "symbols", "too_short")
    }
    costs = dict.fromkeys(quality.MEASURES, 1) | {
        "words": 10,
        "n_repeat_words": 500,
        "n_capitals": 20,
    }
    counts = [
        ((), 60),
        (("symbols", "shouting"), 15),
        (("repeated_passages",), 20),
        (("too_short",), 5),
    ]
    outcomes = [
        RuleOutcome(failed, n, {name: n * cost for name, cost in costs.items()})
        for failed, n in counts
    ]
    # The "shouting" rule is cheap and rejects many documents, but "symbols" already rejects all of them.
    assert list(order_rules(rules, outcomes)) == [
        "symbols",
        "too_short",
        "repeated_passages",
        "shouting",
    ]
    assert (
        next(iter(order_rules(rules, outcomes, measured=["n_repeat_words", "n_words"])))
        == "repeated_passages"
    )


def test_profile_counts_rejections_and_identifies_expensive_metric(spark):
    outcomes = profile_rules(
        documents(
            spark, [(n, generate_text(n, 2_000 if n % 4 else 5)) for n in range(80)]
        ),
        RULES,
    )
    assert {tuple(outcome.broken): outcome.documents for outcome in outcomes} == {
        (): 60,
        ("too_short",): 20,
    }
    (timings,) = (outcome.nanoseconds for outcome in outcomes if not outcome.broken)
    assert timings["n_repeat_words"] > timings["n_words"] > 0


def test_quality_plan_has_no_python_udfs_or_shuffles(spark, extract):
    plan = get_executed_plan(quality_verdicts(spark, extract))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
