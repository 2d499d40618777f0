"""Applies quality rules as a short-circuit cascade, using only built-in Spark functions and no shuffle of the texts.

Profiling a sample gives the cost of each measure and the documents each rule rejects. Rules are then ordered greedily
by rejections per unit cost among the documents that pass earlier rules (Babu et al., "Adaptive ordering of pipelined
stream filters", 2004). A measure is computed lazily, when the first rule needs it, and never for a document that is
already rejected. The order affects only the cost, and which rule is reported when several fail.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    inline,
    lit,
    reflect,
    size,
    struct,
    when,
)

from shelfline.llm.documents import let, text_or_empty
from shelfline.llm.text_measures import MEASURES

# A rule is a predicate that is true for rejected documents. Its parameters name the measures it reads, or ``text``.
Rules = Mapping[str, Callable[..., Column]]
ComputedMeasures = dict[str, Column]

BASE_RULES: Rules = {
    "too_short": lambda n_words: n_words < 20,
    "repeated_passages": lambda n_repeat_words, n_words: 100 * n_repeat_words
    > 30 * n_words,
}
RULES: Rules = {
    **BASE_RULES,
    "odd_word_length": lambda word_chars, n_words: ~word_chars.between(
        2 * n_words, 15 * n_words
    ),
    "symbols": lambda n_symbols, n_words: 4 * n_symbols > n_words,
    "shouting": lambda n_capitals, word_chars: 2 * n_capitals > word_chars,
    "few_real_words": lambda n_letterless_words, n_words: 100 * n_letterless_words
    > 40 * n_words,
    "repeated_lines": lambda n_dup_lines, lines: 2 * n_dup_lines > size(lines),
}
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class RuleOutcome:
    """The number of sampled documents that fail exactly the rules in ``broken``, and each measure's time on them."""

    broken: Collection[str]
    documents: int
    nanoseconds: Mapping[str, int]


def evaluate_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the measures in ``report``, and ``rejected_by`` (null if all rules pass) for each row.

    A null text is treated as empty, and is therefore too short. A rule that evaluates to null does not reject. Rows
    are evaluated independently, including duplicate rows and ids. Empty input produces empty output.
    """
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_rows), report)

    def build_result(computed: ComputedMeasures) -> Column:
        measures = [computed[name].alias(name) for name in report]
        return array(
            struct(
                *measures,
                _build_rule_cascade(ordered_rules, computed).alias("rejected_by"),
            )
        )

    return docs.select(
        "doc_id",
        inline(_with_measures(report, {"text": text_or_empty()}, build_result)),
    )


def drop_rejected(
    docs: DataFrame, rules: Rules = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that ``evaluate_rules`` does not reject, with all their columns."""
    return docs.filter(
        first_failed_rule(
            order_rules(rules, profile_rules(docs, rules, sample_rows))
        ).isNull()
    )


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that fails in the given order, or null if all pass.

    Use this to apply the result of ``order_rules`` to more data or to a stream.
    """
    return _build_rule_cascade(rules, {"text": text_or_empty()})


def profile_rules(
    docs: DataFrame, rules: Rules, sample_rows: int = SAMPLE_ROWS
) -> list[RuleOutcome]:
    """Apply all rules to about ``sample_rows`` random documents, timing each measure on the executors."""
    sample = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    measure_names = _in_dependency_order(
        [name for rule in rules.values() for name in _input_names(rule)]
    )
    computed = {"text": col("text")} | {
        name: col(name)["value"] for name in measure_names
    }
    for name in measure_names:
        value = _apply(MEASURES[name], computed).alias("value")
        sample = sample.withColumn(
            name,
            struct(_nano_time().alias("began"), value, _nano_time().alias("ended")),
        )
    failed_rules = array_compact(
        array(*(when(_apply(rule, computed), name) for name, rule in rules.items()))
    )
    durations = [
        F.sum(col(name)["ended"] - col(name)["began"]) for name in measure_names
    ]
    groups = (
        sample.groupBy(failed_rules.alias("broken"))
        .agg(count("*"), *durations)
        .collect()
    )
    return [
        RuleOutcome(failed_rules, doc_count, dict(zip(measure_names, durations)))
        for failed_rules, doc_count, *durations in groups
    ]


def order_rules(
    rules: Rules, outcomes: Sequence[RuleOutcome], measured: Sequence[str] = ()
) -> Rules:
    """Order rules by rejections per unit cost. Measures in ``measured`` or used by an earlier rule add no cost."""
    dependencies = {
        name: set(_in_dependency_order(_input_names(rule)))
        for name, rule in rules.items()
    }
    computed, ordered_rules = set(_in_dependency_order(measured)), {}

    def score_rule(name: str) -> tuple[float, int]:
        cost = sum(
            outcome.nanoseconds[measure]
            for outcome in outcomes
            for measure in dependencies[name] - computed
        )
        return (
            sum(outcome.documents for outcome in outcomes if name in outcome.broken)
            / (cost + 1),
            -cost,
        )

    while len(ordered_rules) < len(rules):
        best = max(
            (name for name in rules if name not in ordered_rules), key=score_rule
        )
        ordered_rules[best] = rules[best]
        computed |= dependencies[best]
        outcomes = [outcome for outcome in outcomes if best not in outcome.broken]
    return ordered_rules


def any_rule_failed(rules: Rules) -> Column:
    """Return whether a row fails any rule. The rules' measures must already exist as columns."""
    return array_contains(
        array(*(rule(*map(col, _input_names(rule))) for rule in rules.values())), True
    )


def _build_rule_cascade(rules: Rules, computed: ComputedMeasures) -> Column:
    if not rules:
        return lit(None).cast("string")
    (name, rule), *remaining = rules.items()
    return _with_measures(
        _input_names(rule),
        computed,
        lambda measures: when(_apply(rule, measures), name).otherwise(
            _build_rule_cascade(dict(remaining), measures)
        ),
    )


def _with_measures(
    names: Sequence[str],
    computed: ComputedMeasures,
    body: Callable[[ComputedMeasures], Column],
) -> Column:
    missing = next(
        (name for name in _in_dependency_order(names) if name not in computed), None
    )
    if not missing:
        return body(computed)
    return let(
        _apply(MEASURES[missing], computed),
        lambda value: _with_measures(names, computed | {missing: value}, body),
    )


def _in_dependency_order(names: Sequence[str]) -> list[str]:
    """Return the given measures and their dependencies in topological order."""
    chains = [
        [*_in_dependency_order(_input_names(MEASURES[name])), name]
        for name in names
        if name != "text"
    ]
    return list(dict.fromkeys(name for chain in chains for name in chain))


def _input_names(func: Callable[..., Column]) -> list[str]:
    return list(inspect.signature(func).parameters)


def _apply(func: Callable[..., Column], computed: ComputedMeasures) -> Column:
    return func(*(computed[name] for name in _input_names(func)))


def _nano_time() -> Column:
    return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
