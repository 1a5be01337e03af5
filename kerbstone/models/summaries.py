"""Extractive summarisation of officers' notes using greedy weighted word coverage."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql import literal
from kerbstone.operators.joins import find_hot_keys, lookup_join
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.plans.processed import read_clean_collisions
from kerbstone.session import run_concurrently
from kerbstone.sources.parquet import materialise

SENTENCES_PER_SUMMARY = 3

_WORD = literal(r"\p{L}+")
_SENTENCE_END = literal("(?<=[.!?]) ")


def _distinct_words(text_expr: str) -> str:
    return f"array_distinct(transform(array_distinct(regexp_extract_all({text_expr}, {_WORD}, 0)), word -> lower(word)))"


def summarise_notes(
    collisions: DataFrame, max_sentences: int = SENTENCES_PER_SUMMARY
) -> DataFrame:
    """Greedily select up to ``max_sentences`` sentences per police force and year to maximise word coverage.

    Words are weighted by document frequency within the group. Each iteration selects the sentence with the highest
    total weight of uncovered words, breaking ties lexicographically. Sentences with no gain are never selected.
    ``coverage`` is the cumulative fraction of the group's word weight covered. Each iteration is one pass over the
    distinct sentences, with map-side aggregation keeping only the best candidate per task and group.
    """
    notes = derive_columns(
        collisions.filter("narrative IS NOT NULL"),
        scope="struct(police_force, collision_year)",
    )
    # Append a null token to every note so that its document frequency gives the note count.
    note_words = notes.selectExpr(
        "scope", f"explode(array_append({_distinct_words('narrative')}, NULL)) AS word"
    )
    sentences = notes.selectExpr(
        "scope", f"explode(split(narrative, {_SENTENCE_END})) AS sentence"
    )
    trimmed_sentences = derive_columns(sentences, sentence="trim(sentence)")
    word_weights, candidates = run_concurrently(
        collisions.sparkSession,
        lambda: materialise(
            aggregate(note_words, ["scope", "word"], weight="count(*)")
        ),
        lambda: materialise(
            derive_columns(
                trimmed_sentences.distinct(), id="monotonically_increasing_id()"
            )
        ),
    )
    sentence_words = candidates.selectExpr(
        "id", "scope", f"explode({_distinct_words('sentence')}) AS word"
    )
    weighted_words = lookup_join(
        sentence_words, word_weights, ["scope", "word"], "inner", spread_by=["id"]
    )
    sentence_terms = aggregate(
        weighted_words, ["id"], terms="collect_list(struct(word, weight))"
    )
    candidates = materialise(candidates.join(sentence_terms, "id"))

    hot_keys = find_hot_keys(candidates, ["scope"])
    selections = []
    active_candidates = derive_columns(
        candidates, covered="cast(array() AS array<string>)", reached="0L"
    )
    for position in range(1, max_sentences + 1):
        selections.append(
            derive_columns(
                materialise(_select_next_sentences(active_candidates)),
                position=f"{position}L",
            )
        )
        coverage_df = selections[-1].select("scope", "covered", "reached")
        active_candidates = lookup_join(
            candidates, coverage_df, ["scope"], "inner", hot=hot_keys, spread_by=["id"]
        )

    totals = aggregate(
        word_weights,
        ["scope"],
        notes="max(weight)",
        all_weight="sum(weight) - max(weight)",
    )
    selected_df = union_all(selections).join(totals, "scope")
    return selected_df.selectExpr(
        "scope.*", "position", "sentence", "notes", "reached / all_weight AS coverage"
    )


def _select_next_sentences(candidates: DataFrame) -> DataFrame:
    """Select each group's highest-gain sentence and update its ``covered`` words and total weight (``reached``)."""
    gain_expr = "aggregate(terms, 0L, (total, term) -> total + IF(array_contains(covered, term.word), 0, term.weight))"
    scored_df = derive_columns(candidates, gain=gain_expr)
    best_expr = (
        "min(struct(-gain AS loss, sentence, terms.word AS words, covered, reached))"
    )
    best_df = aggregate(scored_df, ["scope"], best=best_expr)
    return best_df.filter("best.loss < 0").selectExpr(
        "scope",
        "best.sentence",
        "array_union(best.covered, best.words) AS covered",
        "best.reached - best.loss AS reached",
    )


def narrative_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each police force's notes per year in up to three non-redundant sentences."""
    return summarise_notes(read_clean_collisions(spark, data_dir))
