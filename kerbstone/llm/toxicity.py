"""Toxic passage detection and document-level toxicity scoring.

Log-odds for each word and stem are estimated from labelled texts under a Dirichlet prior. Texts are scanned for all
maximal-scoring segments, so a short insult in a long text is not averaged away. An extreme-value distribution fitted
to clean texts gives each segment's surprisal for the text length, and the total is calibrated to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import (
    distinct,
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    lookup_indices,
    records,
)
from kerbstone.llm.batches import text_function, text_slices
from kerbstone.llm.groups import unique_column_name
from kerbstone.llm.minhash import MinHash
from kerbstone.llm.segments import (
    MAX_E_VALUE,
    ExtremeValueLaw,
    fit_univariate_logistic,
    maximal_segments,
)
from kerbstone.llm.words import PUNCTUATION_TABLE, Words
from kerbstone.operators.reshape import aggregate
from kerbstone.sources.parquet import materialise_with_metrics, materialise

# Maximum number of labelled rows used for training. Rows are sampled by a hash of their id.
MAX_TRAINING_ROWS = 50_000

# Prefix lengths used as stems, so that unseen forms of a known insult are also scored.
STEM_BYTES = (5, 7)

# Prior pseudocount per term, split between the labels in proportion to their total term counts.
PRIOR_COUNT = 1.0

# Log-odds and significance thresholds that a term must meet to be a toxicity marker.
MIN_LOG_ODDS = 2.0
MAX_P_VALUE = 0.003

# A marker must also account for at least 1 / MAX_MARKERS of the terms in toxic texts, which caps the lexicon size.
MAX_MARKERS = 1 << 20

_SEGMENTS_SCHEMA = "struct<tokens: bigint, segments: array<struct<start: int, end: int, score: double>>>"
_UNLABELLED = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A marker lexicon, the segment score distribution of clean texts, and logistic calibration coefficients."""

    lexicon: "_Lexicon"
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the toxicity probability ``score`` and the significant ``passages`` for each row.

        Each passage has a ``start`` and exclusive ``end`` in code points, and its summed log-odds as ``score``.
        Scoring uses only the text and never truncates it. Null or empty text scores the same as text with no
        passages. Null and duplicate ids are passed through, other columns are ignored, and empty input gives
        an empty result.
        """
        scanned = docs.select(
            "doc_id", self.lexicon.scan(F.lit(_UNLABELLED)).alias("scan")
        )
        score = self._score("scan")
        passages = _significant_segments(self.law, "scan")
        return scanned.selectExpr(
            "doc_id", f"{score} AS score", f"{passages} AS passages"
        )

    def drop_toxic(self, docs: DataFrame, max_score: float = 0.5) -> DataFrame:
        """Return the rows that score below ``max_score``, with all columns unchanged."""
        scan_col = unique_column_name(docs, "_scan")
        scanned = docs.withColumn(scan_col, self.lexicon.scan(F.lit(_UNLABELLED)))
        return scanned.filter(f"{self._score(scan_col)} < {max_score}").drop(scan_col)

    def _score(self, scan_col: str) -> str:
        return f"1 / (1 + exp(-({self.intercept!r}D + {self.slope!r}D * {_evidence_score(self.law, scan_col)})))"


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train on the texts of at most ``max_rows`` ids whose ``toxic`` value in ``labels`` is 1 or 0.

    Null ids and labels are skipped, and an id with conflicting labels is treated as toxic. Exact duplicates and
    most near-duplicates count once, so that their rare words are not mistaken for insults. A model trained
    without toxic examples flags nothing.
    """
    valid_labels = aggregate(
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)"),
        ["doc_id"],
        toxic="max(int(toxic))",
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", "text")
    fingerprint_udf = text_function(_fingerprints, "bigint")
    hashed = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "mark", fingerprint_udf("text")
    )
    deduplicated = (
        aggregate(hashed, ["mark", "toxic"], doc_id="min(doc_id)")
        .select("doc_id", "toxic")
        .distinct()
    )
    examples = texts.join(F.broadcast(materialise(deduplicated)), "doc_id").select(
        "text", "toxic"
    )

    lexicon = _learn_lexicon(examples)
    scanned = examples.select("toxic", lexicon.scan(F.col("toxic")).alias("scan"))
    metrics = (
        "scan.tokens",
        "size(scan.segments)",
        "aggregate(scan.segments.score, 0D, (total, one) -> total + one)",
    )
    scanned, *clean_totals = materialise_with_metrics(
        scanned, *(f"sum((1 - toxic) * {metric})" for metric in metrics)
    )
    distribution = ExtremeValueLaw.fitted(*map(round, clean_totals))

    grouped = scanned.groupBy(
        F.expr(f"round({_evidence_score(distribution, 'scan')}, 2) AS evidence"),
        "toxic",
    )
    counts = (
        grouped.count()
        .toArrow()
        .sort_by([("evidence", "ascending"), ("toxic", "ascending")])
    )
    return ToxicityModel(
        lexicon,
        distribution,
        *fit_univariate_logistic(*(col.to_numpy() for col in counts.columns)),
    )


def _significant_segments(distribution: ExtremeValueLaw, scan_col: str) -> str:
    return f"filter({scan_col}.segments, found -> {distribution.surprise('found.score', f'{scan_col}.tokens')} > -ln({MAX_E_VALUE}))"


def _evidence_score(distribution: ExtremeValueLaw, scan_col: str) -> str:
    surprisal = distribution.surprise("passage.score", f"{scan_col}.tokens")
    return f"log1p(aggregate({_significant_segments(distribution, scan_col)}, 0D, (total, passage) -> total + {surprisal}))"


def _fingerprints(texts: pa.Array) -> pa.Array:
    """Return the minimum shingle hash of each text, which near-duplicates are likely to share."""
    shingles, offsets = flatten_list_array(MinHash().shingle_sets(texts))
    return pa.array(
        np.where(np.diff(offsets) > 0, np.append(shingles, 0)[offsets[:-1]], 0)
    )


def _term_hashes(words: Words) -> list[np.ndarray]:
    return [words.hashes(), *map(words.stem_hashes, STEM_BYTES)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's clean and toxic document frequencies per batch."""
    for batch in batches:
        tables = []
        for chunk in text_slices(batch["text"]):
            words = Words.of(batch["text"][chunk], PUNCTUATION_TABLE)
            toxic = batch["toxic"][chunk].to_numpy()
            for terms in _term_hashes(words):
                encoded = pa.array(terms).dictionary_encode()
                pairs = distinct(
                    encoded.indices.to_numpy().astype(np.int64) << 32
                    | parent_indices(words.counts)
                )
                bins = 2 * (pairs >> 32) + toxic[pairs & 0xFFFFFFFF]
                counts = np.bincount(bins, minlength=2 * len(encoded.dictionary))
                tables.append(
                    pa.table(
                        {
                            "term": encoded.dictionary,
                            "clean": counts[::2],
                            "toxic": counts[1::2],
                        }
                    )
                )
        grouped = pa.concat_tables(tables).group_by("term", use_threads=False)
        yield from grouped.aggregate([("clean", "sum"), ("toxic", "sum")]).to_batches()


def _learn_lexicon(examples: DataFrame) -> "_Lexicon":
    """Compute document frequencies by label and build a lexicon of the terms that qualify as markers."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term bigint, clean_sum bigint, toxic_sum bigint"
    )
    counts = aggregate(
        partial_counts, ["term"], clean="sum(clean_sum)", toxic="sum(toxic_sum)"
    )
    counts, *totals = materialise_with_metrics(counts, "sum(clean)", "sum(toxic)")
    total_clean, total_toxic = (total + 1 for total in totals)
    p_toxic = total_toxic / (total_clean + total_toxic)

    def score_sql(clean: str, toxic: str) -> str:
        log_odds = f"ln(({toxic} / {p_toxic!r}D + {PRIOR_COUNT}) / ({clean} / {1 - p_toxic!r}D + {PRIOR_COUNT}))"
        divergence = " + ".join(
            f"coalesce({count} * ln(try_divide({count}, ({clean} + {toxic}) * {expected!r}D)), 0)"
            for count, expected in ((toxic, p_toxic), (clean, 1 - p_toxic))
        )
        is_significant = (
            f"{log_odds} >= {MIN_LOG_ODDS} AND {divergence} >= -ln({MAX_P_VALUE})"
        )
        return f"IF({is_significant} AND {toxic} >= {total_toxic / MAX_MARKERS!r}D, {log_odds}, 0)"

    variants = [
        score_sql("greatest(clean - 1, 0)", "toxic"),
        score_sql("clean", "(toxic - 1)"),
        score_sql("clean", "toxic"),
    ]
    scored = counts.filter("toxic > 0").selectExpr(
        "*", f"array({', '.join(variants)}) AS scores"
    )
    markers = scored.filter("array_max(scores) > 0").toArrow().sort_by("term")
    scores = flatten_list_array(markers["scores"].combine_chunks())[0].reshape(
        -1, len(variants)
    )
    background_toxic, background_clean = (
        1 - markers[label].to_numpy().sum() / total
        for label, total in (("toxic", total_toxic), ("clean", total_clean))
    )
    broadcast = examples.sparkSession.sparkContext.broadcast(
        (markers["term"].to_numpy(), scores)
    )
    return _Lexicon(broadcast, math.log(background_toxic / background_clean))


@dataclass(frozen=True)
class _Lexicon:
    """Sorted marker hashes with their scores, and the background score for all other tokens.

    Each marker has three scores: excluding one clean text that contains it, excluding one toxic text, and using
    all texts. The first two are leave-one-out scores for training texts, so calibration sees no overfitted scores.
    """

    markers: Broadcast
    drift: float

    def scan(self, held_out_label: Column) -> Column:
        """Return the token count and maximal-scoring segments of the ``text`` column."""
        return text_function(self._segments, _SEGMENTS_SCHEMA)("text", held_out_label)

    def _segments(self, texts: pa.Array, held_out_labels: pa.Array) -> pa.StructArray:
        words = Words.of(texts, PUNCTUATION_TABLE)
        scores = self._token_scores(
            words, np.repeat(held_out_labels.to_numpy(), words.counts)
        )
        positions = np.flatnonzero(scores)
        segments_per_text = [
            maximal_segments(
                positions[start:end].tolist(),
                scores[positions[start:end]].tolist(),
                self.drift,
            )
            for start, end in pairwise(
                np.searchsorted(positions, words.offsets).tolist()
            )
        ]
        flat_segments = np.array(
            [segment for segments in segments_per_text for segment in segments]
        ).reshape(-1, 3)
        sizes = [len(segments) for segments in segments_per_text]
        segments = {
            "start": words.characters_before(
                words.starts[flat_segments[:, 0].astype(int)], parent_indices(sizes)
            ),
            "end": words.characters_before(
                words.ends[flat_segments[:, 1].astype(int) - 1], parent_indices(sizes)
            ),
            "score": flat_segments[:, 2],
        }
        return records(
            {
                "tokens": words.counts,
                "segments": to_list_array(records(segments), sizes_to_offsets(sizes)),
            }
        )

    def _token_scores(self, words: Words, variants: np.ndarray) -> np.ndarray:
        """Return the highest marker score among each word and its stems, or zero if none is a marker."""
        markers, marker_scores = self.markers.value
        prefilter = np.zeros(1 << 16, bool)
        prefilter[markers.astype(np.uint16)] = True
        scores = np.zeros(len(variants))
        for terms in _term_hashes(words):
            token_idx = np.flatnonzero(prefilter[terms.astype(np.uint16)])
            marker_idx = lookup_indices(markers, terms[token_idx])
            token_idx = token_idx[marker_idx >= 0]
            marker_idx = marker_idx[marker_idx >= 0]
            scores[token_idx] = np.maximum(
                scores[token_idx], marker_scores[marker_idx, variants[token_idx]]
            )
        return scores
