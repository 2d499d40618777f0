"""Per-document text measures using built-in Spark functions. A measure's parameter names declare its dependencies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfline.llm.documents import WORD_PATTERN, let, words_of

REPEAT_WINDOW_WORDS = 8


def n_repeat_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. The sort is skipped for texts with no repeats."""
    last_words = F.slice(words, REPEAT_WINDOW_WORDS, size(words))
    ngrams = transform(
        last_words,
        lambda _, i: array_join(F.slice(words, i + 1, REPEAT_WINDOW_WORDS), " "),
    )

    def count_repeated_words(ngrams: Column) -> Column:
        ordered = sort_array(
            transform(
                ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
            )
        )
        return when(_n_repeats(ngrams) == 0, 0).otherwise(
            let(let(ordered, _repeat_start_positions), _n_covered_words)
        )

    return let(ngrams, count_repeated_words)


def _n_repeats(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _repeat_start_positions(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (ngram["words"] == get(ordered, i - 1)["words"]) | (
            ngram["words"] == get(ordered, i + 1)["words"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _n_covered_words(starts: Column) -> Column:
    lengths = transform(
        starts,
        lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW_WORDS)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)


MEASURES: dict[str, Callable[..., Column]] = {
    "words": words_of,
    # Keep only lines that contain at least one word.
    "lines": lambda text: F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    ),
    "n_words": lambda words: size(words).cast("long"),
    "word_chars": lambda words: F.length(array_join(words, "")).cast("long"),
    "n_symbols": lambda text: regexp_count(text, lit("[#*$%&|<>]")).cast("long"),
    "n_capitals": lambda text: regexp_count(text, lit(r"\p{Lu}")).cast("long"),
    "n_letterless_words": lambda words: size(
        F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
    ).cast("long"),
    "n_dup_lines": lambda lines: _n_repeats(lines).cast("long"),
    "n_repeat_words": lambda words: n_repeat_words(words).cast("long"),
}
