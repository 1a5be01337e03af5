"""Detect and remove evaluation benchmark passages in training data.

Each task splits its documents into shards, builds a word-level FM-index per shard and queries it for every
benchmark window (word n-gram). The corpus is never shuffled, so frequent passages cannot cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import (
    dictionary_encode,
    distinct,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    lookup_indices,
    ranges,
    records,
    run_offsets,
)
from kerbstone.llm.batches import text_function
from kerbstone.llm.fm_index import FMIndex
from kerbstone.llm.groups import unique_column_name
from kerbstone.llm.words import PUNCTUATION_TABLE, Words
from kerbstone.sources.parquet import materialise

# Bytes of text per FM-index. Building the index takes about 20x this much memory.
SHARD_BYTES = 2 << 20

# Bytes of benchmark text per broadcast. Larger benchmarks are processed in multiple passes.
BLOCK_BYTES = 8 << 20

_SPANS = "array<struct<first_word: bigint, end_word: bigint, start: int, end: int>>"
_FINDINGS_SCHEMA = (
    f"struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: {_SPANS}>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    A document is contaminated if it has a match and matches cover at least ``min_percent`` of its words.
    """

    window_words: int = 13
    min_percent: int = 5

    def applies_to(self, findings_col: str) -> str:
        """Return a SQL predicate that is true if the ``findings_col`` struct indicates contamination."""
        return f"{findings_col}.n_hit > 0 AND 100 * {findings_col}.n_hit >= {self.min_percent} * {findings_col}.n_words"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find benchmark matches in each document.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``spans``, ``contaminated`` and ``clean_text`` per row.

    ``benchmark`` must have ``item_id`` and ``text``. Text is tokenised on non-alphanumeric ASCII characters,
    with A to Z lower-cased. ``items`` holds the distinct ids of the matched items as sorted strings; an item
    with a null id still matches but is not listed. ``spans`` are the merged ranges of matched words, as word and
    code point offsets with exclusive ends, and ``clean_text`` is the text with those spans removed.

    Texts are never truncated, and a null text has no words. Null and duplicate ids are preserved and other
    columns are ignored. An empty benchmark matches nothing, and empty input returns an empty DataFrame.
    """
    findings_df = _with_findings(
        docs.select("doc_id", "text"), "found", benchmark, rule, block_bytes
    )
    starts = "concat(array(0), found.spans.end)"
    ends = "concat(found.spans.start, array(length(text)))"
    clean_sql = f"array_join(zip_with({starts}, {ends}, (start, end) -> substring(text, start + 1, end - start)), '')"
    return findings_df.selectExpr(
        "doc_id",
        "found.*",
        f"{rule.applies_to('found')} AS contaminated",
        f"IF(found.n_hit = 0, text, {clean_sql}) AS clean_text",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Filter out the rows that ``find_contamination`` flags. Other rows are returned unchanged, with all columns."""
    findings_col = unique_column_name(docs, "_found")
    findings_df = _with_findings(docs, findings_col, benchmark, rule, BLOCK_BYTES)
    return findings_df.filter(f"NOT ({rule.applies_to(findings_col)})").drop(
        findings_col
    )


def _with_findings(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    rule: ContaminationRule,
    block_bytes: int,
) -> DataFrame:
    """Match one benchmark block at a time, accumulating the findings in ``output_col``."""
    docs = docs.withColumn(
        output_col, F.expr("struct(0, 0, array(), array())").cast(_FINDINGS_SCHEMA)
    )
    for i, block in enumerate(_blocks(benchmark, block_bytes)):
        windows = docs.sparkSession.sparkContext.broadcast(
            tuple(_Windows.of(block, rule.window_words))
        )
        docs = (materialise(docs) if i else docs).withColumn(
            output_col, _search_block(windows, F.col(output_col))
        )
    return docs


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    (total_bytes,) = items.selectExpr(
        "coalesce(sum(octet_length(concat_ws(' ', item_id, text))), 1)"
    ).first()
    num_blocks = math.ceil(total_bytes / block_bytes)
    return (
        items.filter(f"pmod(xxhash64(item_id, text), {num_blocks}) = {i}").toArrow()
        for i in range(num_blocks)
    )


class _Windows(NamedTuple):
    """Deduplicated benchmark windows, stored as ranges of dictionary-encoded words, and the items containing each."""

    vocabulary: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    holder_offsets: np.ndarray
    holders: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Windows":
        """Build the distinct sliding windows over the items' texts."""
        words = Words.of(items["text"].combine_chunks(), PUNCTUATION_TABLE)
        vocabulary, codes = dictionary_encode(words.hashes())
        window_counts = np.maximum(
            words.counts - window_words + 1, np.minimum(words.counts, 1)
        )
        starts = ranges(words.offsets[:-1], window_counts)
        item_idx = parent_indices(window_counts)
        lengths = np.minimum(words.counts, window_words)[item_idx]
        sort_keys = [
            np.where(step < lengths, codes.take(starts + step, mode="clip"), -1).astype(
                np.int32
            )
            for step in range(window_words)
        ]
        order = np.lexsort(sort_keys)
        runs = run_offsets(*(column[order] for column in sort_keys))
        unique_idx = order[runs[:-1]]
        item_ids = items["item_id"].to_pylist()
        return cls(
            vocabulary,
            codes,
            starts[unique_idx],
            lengths[unique_idx],
            runs,
            item_idx[order],
            item_ids,
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, document index and word offset in the document of every match in a shard."""
        vocabulary, codes = dictionary_encode(words.hashes())
        # End each document with a unique separator so that matches and suffix ties cannot cross document boundaries.
        num_docs = len(words.counts)
        index = FMIndex(
            np.insert(codes + num_docs, words.offsets[1:], np.arange(num_docs))
        )
        remap = lookup_indices(vocabulary, self.vocabulary)
        rows, counts = index.search(
            np.where(remap < 0, -1, remap + num_docs)[self.codes],
            self.starts,
            self.lengths,
        )
        positions = index.locate(ranges(rows, counts))
        doc_offsets = sizes_to_offsets(words.counts + 1)
        doc_idx = np.searchsorted(doc_offsets, positions, side="right") - 1
        return parent_indices(counts), doc_idx, positions - doc_offsets[doc_idx]

    def items_by_text(
        self, window_idx: np.ndarray, doc_idx: np.ndarray, prev_items: pa.ListArray
    ) -> pa.ListArray:
        """Merge the ids of the items containing the matched windows into each document's existing list."""
        window_idx, doc_idx = np.divmod(
            distinct(window_idx * len(prev_items) + doc_idx), len(prev_items)
        )
        item_counts = (
            self.holder_offsets[window_idx + 1] - self.holder_offsets[window_idx]
        )
        item_idx = self.holders[ranges(self.holder_offsets[window_idx], item_counts)]
        ids_by_doc = [set(ids) for ids in prev_items.to_pylist()]
        for pair in distinct(
            item_idx * len(prev_items) + np.repeat(doc_idx, item_counts)
        ).tolist():
            ids_by_doc[pair % len(prev_items)].add(
                self.item_ids[pair // len(prev_items)]
            )
        return pa.array(
            [sorted(ids - {None}) for ids in ids_by_doc], pa.list_(pa.string())
        )


def _search_block(block: Broadcast, prev_findings: Column) -> Column:
    def search(
        texts: pa.Array, items: pa.ListArray, spans: pa.ListArray
    ) -> pa.StructArray:
        windows = _Windows(*block.value)
        words = Words.of(texts, PUNCTUATION_TABLE)
        match_windows, match_docs, starts = windows.occurrences(words)
        prev_spans = spans.flatten()
        span_docs, starts, ends = _merged(
            words,
            np.concatenate(
                [match_docs, parent_indices(spans.value_lengths().to_numpy())]
            ),
            np.concatenate([starts, prev_spans.field("first_word").to_numpy()]),
            np.concatenate(
                [
                    starts + windows.lengths[match_windows],
                    prev_spans.field("end_word").to_numpy(),
                ]
            ),
        )
        merged_spans = {
            "first_word": starts,
            "end_word": ends,
            "start": words.characters_before(
                words.starts[words.offsets[span_docs] + starts], span_docs
            ),
            "end": words.characters_before(
                words.ends[words.offsets[span_docs] + ends - 1], span_docs
            ),
        }
        return records(
            {
                "n_words": words.counts,
                "n_hit": np.bincount(span_docs, ends - starts, len(texts)).astype(
                    np.int64
                ),
                "items": windows.items_by_text(match_windows, match_docs, items),
                "spans": to_list_array(
                    records(merged_spans),
                    np.searchsorted(span_docs, np.arange(len(texts) + 1)),
                ),
            }
        )

    return text_function(search, _FINDINGS_SCHEMA, SHARD_BYTES)(
        "text", prev_findings["items"], prev_findings["spans"]
    )


def _merged(
    words: Words, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each document."""
    doc_offsets = sizes_to_offsets(words.counts + 1)
    opened, closed = (
        np.bincount(doc_offsets[doc_idx] + bound, minlength=doc_offsets[-1])
        for bound in (starts, ends)
    )
    bounds = np.flatnonzero(np.diff(np.cumsum(opened - closed) > 0, prepend=False))
    span_docs = np.searchsorted(doc_offsets, bounds[::2], side="right") - 1
    return (
        span_docs,
        bounds[::2] - doc_offsets[span_docs],
        bounds[1::2] - doc_offsets[span_docs],
    )
