"""Topic modelling of officers' notes. Each note is a mixture of topics, fitted by expectation maximisation (EM).

Every pass uses the full corpus, without sampling. Words are hashed into a fixed number of buckets, so model size is
independent of vocabulary size. Topics are labelled after training using counts of the original words.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.dates import parse_date
from kerbstone.functions.sql import literal, literals
from kerbstone.operators.dedupe import top_n_per_key
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.sources.parquet import materialise
from kerbstone.sources.workspace import create_small_df

NUM_TOPICS = 8
TERMS_PER_TOPIC = 8
WORD_BUCKETS = 1 << 14

# Number of EM passes over the corpus, and of topic mixture updates per note within each pass.
TRAINING_PASSES = 12
TOPIC_MIXTURE_ITERATIONS = 10

_WORD = literal(r"\p{L}{3,}")
_WORD_BUCKET_EXPR = f"int(pmod(xxhash64(word), {WORD_BUCKETS}))"
_NOTES_PER_BATCH = 500

# Maps a batch of hashed notes to (topic mixture per note, bucket of each distinct note-bucket pair,
# expected word count per topic and pair).
TopicInferenceFn = Callable[[pa.ListArray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def compute_topic_trends(
    collisions: DataFrame, topics: int = NUM_TOPICS, seed: int = 0
) -> DataFrame:
    """Return each topic's top terms, count of notes where it is dominant, and share of notes, by month.

    Notes that are empty after stop word removal get a null topic, so ``notes`` sums to the monthly note count and
    the shares sum to one. Notes without a valid date are grouped under a null month.
    """
    stop_words = literals(StopWordsRemover.loadDefaultStopWords("english"))
    notes = collisions.filter("narrative IS NOT NULL").selectExpr(
        f"string(trunc({parse_date('collision_date')}, 'month')) AS month",
        f"filter(regexp_extract_all(lower(narrative), {_WORD}, 0), word -> word NOT IN ({stop_words})) AS words",
    )
    notes = materialise(
        derive_columns(notes, buckets=f"transform(words, word -> {_WORD_BUCKET_EXPR})")
    )
    weights = np.random.default_rng(seed).exponential(size=(topics, WORD_BUCKETS))
    for _ in range(TRAINING_PASSES):
        weights = _count_words_per_topic(notes, _make_inference_fn(weights), topics)

    note_topics = _infer_topic_mixtures(notes, _make_inference_fn(weights)).selectExpr(
        "month",
        "array_position(mix, array_max(mix)) - 1 AS main",
        "posexplode_outer(mix) AS (topic, part)",
    )
    totals = aggregate(
        note_topics,
        ["month", "topic"],
        notes="count_if(topic <=> main)",
        part="sum(coalesce(part, 1))",
    )
    return totals.join(_get_top_terms(notes, weights), "topic", "left").selectExpr(
        "date(month) AS month_start",
        "topic + 1L AS topic_id",
        "top_terms",
        "notes",
        "part / sum(notes) OVER (PARTITION BY month) AS topic_share",
    )


def _make_inference_fn(weights: np.ndarray) -> TopicInferenceFn:
    """Build the E-step function that executors run to assign words to topics, given topic-by-bucket weights."""
    bucket_probs = (weights + 0.01) / (weights + 0.01).sum(axis=1, keepdims=True)

    def infer_topics(notes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        note_indices = np.repeat(
            np.arange(len(notes)), notes.value_lengths().to_numpy()
        )
        pairs, counts = np.unique(
            note_indices * WORD_BUCKETS + notes.flatten().to_numpy(), return_counts=True
        )
        note_indices, buckets = np.divmod(pairs, WORD_BUCKETS)
        mixtures = np.ones((len(bucket_probs), len(notes)))
        likelihoods = bucket_probs[:, buckets]
        for _ in range(TOPIC_MIXTURE_ITERATIONS):
            expected_counts = mixtures[:, note_indices] * likelihoods
            expected_counts *= counts / expected_counts.sum(axis=0)
            mixtures = (
                np.stack(
                    [
                        np.bincount(note_indices, topic_counts, len(notes))
                        for topic_counts in expected_counts
                    ]
                )
                + 1e-6
            )
        return (mixtures / mixtures.sum(axis=0)).T, buckets, expected_counts

    return infer_topics


def _count_words_per_topic(
    notes: DataFrame, infer_topics: TopicInferenceFn, topics: int
) -> np.ndarray:
    """Run one EM pass and return expected word counts by topic and bucket. Each task emits one bounded-size batch."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((topics, WORD_BUCKETS))
        for batch in batches:
            for offset in range(0, len(batch), _NOTES_PER_BATCH):
                _, buckets, expected_counts = infer_topics(
                    batch["buckets"].slice(offset, _NOTES_PER_BATCH)
                )
                totals += [
                    np.bincount(buckets, topic_counts, WORD_BUCKETS)
                    for topic_counts in expected_counts
                ]
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "words": totals[totals != 0]}
        )

    partial_counts = notes.select("buckets").mapInArrow(
        count_partition, "cell bigint, words double"
    )
    flat_indices, word_counts = (
        column.to_numpy()
        for column in aggregate(partial_counts, ["cell"], words="sum(words)")
        .toArrow()
        .columns
    )
    return np.bincount(flat_indices, word_counts, topics * WORD_BUCKETS).reshape(
        topics, -1
    )


def _infer_topic_mixtures(
    notes: DataFrame, infer_topics: TopicInferenceFn
) -> DataFrame:
    """Return each note's ``month`` and topic mixture (``mix``). The mixture is null for notes with no words."""

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_NOTES_PER_BATCH):
                is_empty = chunk["buckets"].value_lengths().to_numpy() == 0
                mixtures = pa.array(
                    infer_topics(chunk["buckets"])[0].tolist(),
                    pa.list_(pa.float64()),
                    is_empty,
                )
                yield pa.record_batch({"month": chunk["month"], "mix": mixtures})

    return notes.select("month", "buckets").mapInArrow(
        infer_partition, "month string, mix array<double>"
    )


def _get_top_terms(notes: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the ``top_terms`` for each ``topic``, ranked by frequency within and exclusivity to the topic."""
    used_buckets = np.flatnonzero(weights.sum(axis=0))
    shares = zip(
        used_buckets.tolist(),
        (weights[:, used_buckets] / weights[:, used_buckets].sum(axis=0)).T.tolist(),
        strict=True,
    )
    bucket_shares = create_small_df(
        notes.sparkSession, shares, "bucket int, shares array<double>"
    )
    word_counts = derive_columns(
        aggregate(
            notes.selectExpr("explode(words) AS word"), ["word"], uses="count(*)"
        ),
        bucket=_WORD_BUCKET_EXPR,
    )
    word_shares = word_counts.join(F.broadcast(bucket_shares), "bucket")
    word_topics = word_shares.selectExpr(
        "word", "uses", "posexplode(shares) AS (topic, share)"
    )
    ranked_terms = top_n_per_key(
        word_topics,
        ["topic"],
        "uses * share * share DESC, word",
        TERMS_PER_TOPIC,
        "place",
    )
    return aggregate(
        ranked_terms,
        ["topic"],
        top_terms="array_join(sort_array(collect_list((place, word))).word, ', ')",
    )


def narrative_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring topics in the officers' notes and track their share over time."""
    return compute_topic_trends(read_clean_collisions(spark, data_dir))
