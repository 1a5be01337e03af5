"""URL filtering by host and path rules, falling back to a weighted vocabulary when no rule matches."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbstone.functions.sql import literal
from kerbstone.llm.batches import batch_function

# Terms that are sufficient on their own to flag an adult, gambling, drug or piracy site.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are harmless on their own, weighted by how strongly they indicate such a site or spam.
SOFT_TERMS = {
    "adult": 0.7,
    "bet": 0.7,
    "betting": 0.7,
    "bonus": 0.4,
    "cheap": 0.4,
    "crack": 0.6,
    "dating": 0.5,
    "escort": 0.7,
    "free": 0.3,
    "gambling": 0.7,
    "jackpot": 0.7,
    "loan": 0.4,
    "nude": 0.7,
    "payday": 0.6,
    "pharmacy": 0.6,
    "pill": 0.7,
    "poker": 0.7,
    "replica": 0.6,
    "sex": 0.7,
    "slot": 0.6,
    "torrent": 0.7,
    "webcam": 0.4,
    "win": 0.3,
}


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host followed by the path prefix."""
        return self.host + self.path

    def fits(self) -> str:
        """Return a SQL predicate that matches this rule against the ``host`` and ``path`` columns."""
        return f"endswith('.' || host, {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


@dataclass(frozen=True)
class UrlVocabulary:
    """A keyword-based URL filter.

    A URL is rejected if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a
    total weight of at least ``min_weight``.

    Terms consist of lower-case letters. A term matches only as a whole word, its plural, or part of a compound
    made up entirely of terms: ``freebets`` has two matches, while ``alphabet`` and ``essex`` have none.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_weight: float = 1.0

    def assess(self, urls: pa.Array) -> list[dict]:
        """Return each URL's sorted strict and soft terms, its total soft weight, and whether it is rejected."""
        automaton = ahocorasick.Automaton()
        for suffix in ("s", ""):
            for term in (*self.strict, *self.soft):
                automaton.add_word(term + suffix, (term, len(term + suffix)))
        automaton.make_automaton()

        results = []
        for url in urls.to_pylist():
            terms = (
                _find_whole_word_terms(automaton, unquote(url).lower())
                if url and len(automaton)
                else set()
            )
            strict, soft = sorted(terms.intersection(self.strict)), sorted(
                terms.difference(self.strict)
            )
            weight = round(sum((self.soft[term] for term in soft), 0.0), 9)
            rejected = bool(strict) or (
                len(soft) >= self.min_soft_terms and weight >= self.min_weight
            )
            results.append(
                {
                    "strict_terms": strict,
                    "soft_terms": soft,
                    "soft_weight": weight,
                    "rejected": rejected,
                }
            )
        return results


def _find_whole_word_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    """Return the terms in any contiguous sequence of matches that spans a whole word."""
    matches = [
        (last + 1 - length, last + 1, term)
        for last, (term, length) in automaton.iter(url)
    ]
    if not matches:
        return set()
    word_spans = [word.span() for word in re.finditer(r"[^\W\d_]+", url)]
    reachable_from_start = {start for start, _ in word_spans}
    reachable_from_end = {end for _, end in word_spans}
    for start, end, _ in matches:
        if start in reachable_from_start:
            reachable_from_start.add(end)
    for start, end, _ in reversed(matches):
        if end in reachable_from_end:
            reachable_from_end.add(start)
    return {
        term
        for start, end, term in matches
        if start in reachable_from_start and end in reachable_from_end
    }


def url_host(url: str) -> str:
    """Return SQL that extracts the ASCII-lower-cased host, or an empty string if there is none.

    The host is everything from the first ``://`` up to the path, query or fragment.
    """
    return f"translate(coalesce(regexp_extract({url}, '://([^/?#]*)'), ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def url_path(url: str) -> str:
    """Return SQL that extracts the path without the query or fragment, or an empty string if there is none."""
    return f"coalesce(regexp_extract({url}, '://[^/?#]*([^?#]*)'), '')"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the terms matched in each row's ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, ``rule`` is
    null and the verdict comes from applying the vocabulary to the full percent-decoded URL. A null URL is treated
    as empty, and a URL without ``://`` has an empty host and path. Null and duplicate ids are passed through,
    other columns are ignored, and empty input gives an empty result. No shuffle is required.
    """
    term_fields = (
        "strict_terms: array<string>, soft_terms: array<string>, soft_weight: double"
    )
    assess_udf = batch_function(
        vocabulary.assess, f"struct<{term_fields}, rejected: boolean>"
    )
    parsed = pages.selectExpr(
        "page_id", "url", f"{url_host('url')} AS host", f"{url_path('url')} AS path"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def first_match_sql(attribute: str, default: str) -> str:
        branches = [
            f"IF({rule.fits()}, {literal(getattr(rule, attribute))}, NULL)"
            for rule in sorted_rules
        ]
        return f"coalesce({', '.join([*branches, default])})"

    return parsed.withColumn("found", assess_udf("url")).selectExpr(
        "page_id",
        "host",
        "path",
        first_match_sql("name", "string(NULL)") + " AS rule",
        first_match_sql("verdict", "IF(found.rejected, 'block', 'allow')")
        + " AS verdict",
        "found.strict_terms",
        "found.soft_terms",
        "found.soft_weight",
    )
