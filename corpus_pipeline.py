"""Build a filtered, deduplicated, decontaminated, mixed and sharded training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.llm.decontamination import drop_contaminated
from kerbstone.llm.near_duplicates import drop_near_duplicates
from kerbstone.llm.queries import (
    cyclic_mixture,
    read_corpus_table,
    train_corpus_toxicity_model,
)
from kerbstone.llm.sharding import assign_shards
from kerbstone.operators.reshape import derive_columns
from kerbstone.sources.parquet import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Classification uses only the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return train_corpus_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts with at least 80% five-word shingle similarity, keeping the smallest id per group.

    Rows with the same id and text are reduced to one. Texts that are null or have no words never count as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark.

    All other rows pass through unchanged, including duplicates and null or empty texts.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target word count.

    A document appears once per epoch with its original id. If only some of its blocks are sampled, each contiguous
    span becomes a row and ``n_chars`` is recomputed. Texts that are null or have no words are never sampled.
    """
    mixed = cyclic_mixture(docs).passages(docs)
    return (
        derive_columns(mixed, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else mixed
    )


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``size``, one of eight balanced shards and a ``slot`` within that shard.

    Existing columns with the same names are overwritten. Identical texts and duplicate rows go to the same shard.
    Null text is treated as empty.
    """
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
