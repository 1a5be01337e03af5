"""Predefined jobs over a directory containing the documents, labels, benchmark, pages and embeddings tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbstone.llm.decontamination import find_contamination
from kerbstone.llm.extraction import extract_main_text
from kerbstone.llm.language_model import train_language_model
from kerbstone.llm.minhash import MinHash
from kerbstone.llm.mixing import (
    Mixture,
    with_capped_targets,
    compute_document_sizes,
    source_sizes,
)
from kerbstone.llm.near_duplicates import find_near_duplicates
from kerbstone.llm.neighbours import nearest_neighbours
from kerbstone.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from kerbstone.llm.sharding import assign_shards
from kerbstone.llm.toxicity import ToxicityModel, train_toxicity
from kerbstone.llm.urls import UrlRule, classify_urls
from kerbstone.operators.reshape import derive_columns
from kerbstone.sources.files import escape_glob
from kerbstone.sources.parquet import table_path

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Predicates selecting the documents that each model holds out from training for evaluation.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
LANGUAGE_MODEL_HELD_OUT = "crc32(string(doc_id)) % 7 <=> 2"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(escape_glob(table_path(data_dir, table_name)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts per kind and a hash of the regex spans.

    Regex spans cover the whole match, so the span of an assignment starts at the keyword.
    """
    patterns = tuple(replace(pattern, whole_match=True) for pattern in PATTERNS)
    secrets = find_secrets(read_corpus_table(spark, data_dir, "documents"), patterns)

    def count_spans_expr(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    def format_spans_expr(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_spans = f"filter(spans, span -> span.kind != '{RANDOM_KIND}')"
    return secrets.selectExpr(
        "doc_id",
        *(count_spans_expr(pattern.kind) for pattern in PATTERNS),
        f"sha2({format_spans_expr(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
        count_spans_expr(RANDOM_KIND),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = assign_shards(
        docs.selectExpr("doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return derive_columns(
        classified,
        strict_terms="array_join(strict_terms, ',')",
        soft_terms="array_join(soft_terms, ',')",
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus labels, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({TOXICITY_HELD_OUT})"
    )
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages as ``start:end``."""
    scored = train_corpus_toxicity_model(spark, data_dir).assess(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "array_join(transform(passages, passage -> concat_ws(':', passage.start, passage.end)), ',') AS passages",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles, and flag the one to keep in each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=4)).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(f"NOT ({LANGUAGE_MODEL_HELD_OUT})"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{LANGUAGE_MODEL_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.vocabulary.unigrams.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_subtrees"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which benchmark items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "array_join(transform(spans, span -> concat_ws(':', span.start, span.end)), ',') AS removal_spans",
    )


def cyclic_mixture(docs: DataFrame) -> Mixture:
    """Build a corpus-sized mixture with source weights 1, 2, 3, 1, ... in name order, capped at three epochs each."""
    doc_sizes = compute_document_sizes(docs)
    weighted = derive_columns(
        source_sizes(doc_sizes),
        weight="(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1",
    )
    return Mixture.drawn(doc_sizes, with_capped_targets(weighted))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``cyclic_mixture`` samples from each document."""
    return cyclic_mixture(read_corpus_table(spark, data_dir, "documents")).usage()


JOBS = (
    main_texts,
    url_verdicts,
    secret_spans,
    toxicity_scores,
    language_model_scores,
    near_duplicate_groups,
    benchmark_overlap,
    nearest_embeddings,
    source_mix,
    balanced_shards,
)
