"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from kerbstone.llm.__main__ import main
from kerbstone.sources.parquet import table_path, materialise
from tests.llm.texts import generate_text, spaced_words, read_table_rows, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    # Inject synthetic documents: toxic text, a near-duplicate, a leaked benchmark item and edge cases.
    clean_text = generate_text(0, 300)
    injected_docs = {
        -1: "you stupid worthless idiot, you pathetic disgusting moron and loser",
        -3: clean_text,
        -2: clean_text + " again",
        -4: "See " + read_table_rows(medium_dir, "benchmark")[0]["text"],
        -5: None,
        -6: "",
        -7: generate_text(1, 20_000),
        None: "no id",
    }
    base_rows = [
        tuple(doc.values()) for doc in read_table_rows(medium_dir, "documents")
    ]
    docs_df = table(
        spark,
        [
            *base_rows,
            *(
                (doc_id, text, None, None, None)
                for doc_id, text in [*injected_docs.items()] * 2
            ),
        ],
        DOCUMENTS_SCHEMA,
    )
    columns, stage_outputs = docs_df.columns, {}
    for stage_name, stage in STAGES:
        assert docs_df.columns == columns
        docs_df = materialise(stage(spark, docs_df, medium_dir))
        stage_outputs[stage_name] = docs_df.collect()

    def count_injected_after(stage_name: str) -> Counter:
        return Counter(
            row.doc_id
            for row in stage_outputs[stage_name]
            if row.doc_id in injected_docs
        )

    def count_words_after(stage_name: str) -> int:
        return sum(len(spaced_words(row.text)) for row in stage_outputs[stage_name])

    assert count_injected_after("toxicity") == Counter(
        [-2, -3, -4, -5, -6, -7, None] * 2
    )
    assert count_injected_after("near_duplicates") == Counter(
        [-3, -4, -5, -6, -7, None]
    )
    assert count_injected_after("decontamination") == Counter([-3, -5, -6, -7, None])
    assert len(stage_outputs["decontamination"]) > 0.6 * len(base_rows)
    assert abs(count_words_after("mixing") - count_words_after("decontamination")) <= 11
    assert all(row.n_chars == len(row.text) for row in stage_outputs["mixing"])
    assert Counter(row[:5] for row in stage_outputs["sharding"]) == Counter(
        row[:5] for row in stage_outputs["mixing"]
    )
    assert {row.shard for row in stage_outputs["sharding"]} == set(range(8))


def test_empty_tables_pass_through_all_stages(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(table_path(small_dir, name))[:0],
            table_path(str(tmp_path), name),
        )
    result_df = run(spark, str(tmp_path))
    assert result_df.columns[-3:] == ["size", "shard", "slot"] and result_df.isEmpty()


def test_cli_runs_single_job(spark, small_dir, tmp_path):
    main(["main_texts", "--data", small_dir, "--out", str(tmp_path)], spark)
    assert len(read_table_rows(str(tmp_path), "main_texts")) == len(
        read_table_rows(small_dir, "pages")
    )
