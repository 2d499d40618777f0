"""Filter pages by URL. Site rules take precedence, and other URLs are scored against a weighted blocklist vocabulary.

A single Aho-Corasick pass finds all terms in a URL, regardless of vocabulary size. No shuffle is needed.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase terms that block a URL: one ``strict`` match, or multiple ``soft`` ones that reach the weight limit."""

    strict: Collection[str]
    soft: Mapping[str, float]
    soft_limit: float = 2.0


# Terms that indicate adult, gambling, piracy, pill, spam and ad sites. A soft term has weight 1.5 if it usually
# indicates such a site, 1 if it has common benign uses, and 0.5 if it only tends to co-occur with the other terms.
BLOCKLIST_VOCABULARY = UrlVocabulary(
    strict="camgirls hentai keygen linkfarm onlinecasino porn porno sexcam warez xxx".split(),
    soft={
        **dict.fromkeys(
            "ads adserver bets casino casinos cialis erotic escort escorts gambling".split(),
            1.5,
        ),
        **dict.fromkeys(
            "nsfw nude nudes pills popunder roulette spam sportsbook viagra".split(),
            1.5,
        ),
        **dict.fromkeys(
            "adult backlinks bet betting blackjack crack cracked fetish jackpot lottery".split(),
            1.0,
        ),
        **dict.fromkeys(
            "payday pharmacy poker replica sex sexy slots torrent torrents tracker".split(),
            1.0,
        ),
        **dict.fromkeys(
            "bonus buy cash cheap click dating farm free hot prize track webcam win".split(),
            0.5,
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlVocabulary = BLOCKLIST_VOCABULARY,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, strict_hits, soft_hits, soft_weight) for each row of ``pages``.

    The longest matching rule sets the verdict, with ties broken by list order. If none matches, the vocabulary is
    used. Terms are matched against the whole URL after percent-decoding and lowercasing. Each term counts once, and
    only when not adjacent to a letter, so ``essex`` has no matches. A URL that is null or lacks ``://`` has an empty
    host and path; a null or empty URL is allowed. Rows are classified independently, regardless of id. Empty input
    gives empty output.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        count_terms(url, vocabulary).alias("hits"),
    )
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    reaches_soft_limit = (col("hits.soft_hits") > 1) & (
        col("hits.soft_weight") >= vocabulary.soft_limit
    )
    matches_blocklist = (col("hits.strict_hits") > 0) | reaches_soft_limit
    verdict = coalesce(
        rule["verdict"], when(matches_blocklist, "block").otherwise("allow")
    )
    return parsed.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "hits.*",
    )


def count_terms(url: Column, vocabulary: UrlVocabulary) -> Column:
    """Return a struct with the distinct strict and soft term counts and the total soft weight for a non-null URL."""
    strict = frozenset(vocabulary.strict)
    soft = dict(vocabulary.soft)
    result_type = pa.struct(
        {
            "strict_hits": pa.int32(),
            "soft_hits": pa.int32(),
            "soft_weight": pa.float64(),
        }
    )

    def score_terms(terms: set[str]) -> tuple[int, int, float]:
        weights = [soft[term] for term in sorted(terms) if term in soft]
        return len(terms & strict), len(weights), sum(weights)

    @arrow_udf("strict_hits int, soft_hits int, soft_weight double")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*strict, *soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [score_terms(_find_terms(url, automaton)) for url in urls.to_pylist()],
                result_type,
            )

    return count(url)


def _find_terms(url: str, automaton: ahocorasick.Automaton) -> set[str]:
    padded = f" {unquote(url).lower()} "
    matches = automaton.iter(padded) if len(automaton) else ()
    return {
        term
        for end, term in matches
        if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
    }


def _longest_matching_rule(
    rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    matches = [
        when(
            rule.fits(host, path),
            struct(lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
