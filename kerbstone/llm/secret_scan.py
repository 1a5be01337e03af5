"""Detect credentials in text using known regex patterns and statistical randomness tests.

Every long token other than a plain word is a candidate and is tested for randomness under its encoding. The same
tests run on a few decoys of equal length, taken from the surrounding ordinary text. The decoy pass rate estimates
how many candidates pass by chance. Across the corpus, each stratum (encoding and length bucket) gets the most
permissive threshold whose estimated false discovery rate (FDR) stays within the limit. Short tokens provide less
evidence, so they face stricter thresholds than long ones.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbstone.functions.sql import literals
from kerbstone.llm.batches import text_function
from kerbstone.llm.randomness import (
    run_randomness_tests,
    combine_p_values,
    infer_encoding,
)
from kerbstone.operators.reshape import aggregate
from kerbstone.sources.parquet import materialise


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. The secret is the last capture group, or the whole match if there is none.

    ``min_length`` applies to the secret only, even when ``whole_match`` extends the span to the entire match.
    The pattern must not use lookarounds or backreferences.
    """

    kind: str
    pattern: str
    min_length: int = 1
    whole_match: bool = False


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"

# Minimum candidate length in characters, and minimum capacity in bits under its encoding.
MIN_LENGTH = 16
MIN_BITS = 80

# A grade is -4 * log10(combined p-value), rounded down. Strings at or above this grade (p <= 0.0001) are not random.
FAILING_RANDOMNESS_GRADE = 16

# Maximum decoys per candidate, and the number of characters on each side that they are taken from.
DECOYS = 8
DECOY_RANGE = 1_000

_TOKEN = f"[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}={{0,2}}"
_SCAN_SCHEMA = (
    "struct<matches: array<struct<start: int, rank: int, end: int>>, "
    "candidates: array<struct<start: int, end: int, stratum: string, grade: int, decoy_grades: array<int>>>>"
)


def find_secrets(
    docs: DataFrame,
    patterns: tuple[SecretPattern, ...] = PATTERNS,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: the ``kind``, ``start`` and ``end`` of every detected secret.

    Offsets are in code points with an exclusive end. Spans are sorted by start, then by pattern order. Each
    pattern's matches are leftmost and non-overlapping; the randomness tests add spans of kind ``random``. Texts
    are never truncated, and null text is treated as empty. Null and duplicate ids are preserved, other columns
    are ignored, and empty input produces an empty result.
    """
    scan_udf = text_function(lambda texts: _scan(texts, patterns), _SCAN_SCHEMA)
    scanned = materialise(
        docs.select("doc_id", scan_udf("text").alias("scan")).select("doc_id", "scan.*")
    )
    thresholds = {"": -1} | _compute_fdr_thresholds(scanned, false_discovery_rate)
    threshold_map = f"map_from_arrays(array({literals(thresholds)}), array({literals(thresholds.values())}))"
    random_spans = (
        f"transform(filter(candidates, token -> token.grade <= {threshold_map}[token.stratum]), "
        f"token -> struct(token.start AS start, {len(patterns)} AS rank, token.end AS end))"
    )
    kind_expr = f"array({literals([*(pattern.kind for pattern in patterns), RANDOM_KIND])})[span.rank]"
    label_span = (
        f"span -> struct({kind_expr} AS kind, span.start AS start, span.end AS end)"
    )
    return scanned.selectExpr(
        "doc_id",
        f"transform(sort_array(concat(matches, {random_spans})), {label_span}) AS spans",
    )


def _compute_fdr_thresholds(scanned: DataFrame, max_fdr: float) -> dict[str, int]:
    """Return the highest grade within the FDR limit for each stratum. At most a few hundred strata are collected."""
    grades = scanned.selectExpr("inline(candidates)").selectExpr(
        "stratum", "posexplode(concat(array(grade), decoy_grades)) AS (place, grade)"
    )
    counts = aggregate(
        grades,
        ["stratum", "grade"],
        tokens="count_if(place = 0)",
        decoys="count_if(place > 0)",
    )
    stratum_window = "OVER (PARTITION BY stratum)"
    cumulative_window = "OVER (PARTITION BY stratum ORDER BY grade)"
    pass_rates = counts.selectExpr(
        "stratum",
        "grade",
        f"sum(tokens) {cumulative_window} / sum(tokens) {stratum_window} AS passing",
        f"sum(decoys) {cumulative_window} / greatest(sum(decoys) {stratum_window}, 1) AS lucky",
    )
    within_fdr = pass_rates.filter(
        f"grade < {FAILING_RANDOMNESS_GRADE} AND lucky <= {max_fdr} * passing"
    )
    return dict(aggregate(within_fdr, ["stratum"], grade="max(grade)").collect())


def _scan(texts: pa.Array, patterns: tuple[SecretPattern, ...]) -> list[dict]:
    results = [{"matches": [], "candidates": []} for _ in range(len(texts))]
    for pattern_idx, pattern in enumerate(patterns):
        for row_idx, match in _find_matches(texts, pattern.pattern):
            start, end = match.span(match.re.groups)
            if end - start >= pattern.min_length:
                start, end = match.span() if pattern.whole_match else (start, end)
                results[row_idx]["matches"].append(
                    {"start": start, "rank": pattern_idx, "end": end}
                )
    for row_idx, match in _find_matches(texts, _TOKEN):
        results[row_idx]["candidates"].extend(
            _score_candidates(match.string, *match.span())
        )
    return results


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs. Arrow's regex engine prefilters the texts so Python scans only matching ones."""
    regex = re.compile(pattern, re.ASCII)
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in regex.finditer(texts[row_idx].as_py()):
            yield row_idx, match


def _score_candidates(text: str, start: int, end: int) -> Iterator[dict]:
    """Score a token and its decoys. If the whole token fails (e.g. a path or prefixed key), also score its parts."""
    token = text[start:end].rstrip("=").encode()
    if token.isalpha() and (token[1:].islower() or token.isupper()):
        return
    encoding = infer_encoding(token)
    grade = FAILING_RANDOMNESS_GRADE
    if encoding and len(token) * math.log2(len(encoding.alphabet)) >= MIN_BITS:
        context = (
            text[max(start - DECOY_RANGE, 0) : start]
            + " "
            + text[end : end + DECOY_RANGE]
        )
        context_symbols = encoding.symbols(re.sub(_TOKEN, "", context).encode())
        decoys = context_symbols[
            : min(len(context_symbols) // len(token), DECOYS) * len(token)
        ]
        sequences = np.concatenate([encoding.symbols(token), decoys]).reshape(
            -1, len(token)
        )
        p_values = np.maximum(
            combine_p_values(run_randomness_tests(sequences, encoding)), 1e-300
        )
        grade, *decoy_grades = (
            np.minimum(-4 * np.log10(p_values), FAILING_RANDOMNESS_GRADE)
            .astype(int)
            .tolist()
        )
        stratum = f"{encoding.name}/{int(4 * math.log2(len(token)))}"
        yield {
            "start": start,
            "end": end,
            "stratum": stratum,
            "grade": grade,
            "decoy_grades": decoy_grades,
        }
    if grade == FAILING_RANDOMNESS_GRADE and not token.isalnum():
        for part in re.compile(f"[A-Za-z0-9]{{{MIN_LENGTH},}}").finditer(
            text, start, end
        ):
            yield from _score_candidates(text, *part.span())
