"""Test the operators for arbitrarily large groups."""

from collections import Counter

from kerbstone.llm.groups import ROWS_PER_CHUNK, with_chunk_ids
from kerbstone.sources.workspace import create_small_df
from tests.llm.texts import table


def test_chunks_are_full_except_last_per_key(spark, either_join):
    counts = {1: 1, 2: ROWS_PER_CHUNK, 3: ROWS_PER_CHUNK + 1, 4: 1_001}
    df = table(
        spark,
        [(key,) for key, count in counts.items() for _ in range(count)],
        "offset bigint",
    )
    chunked = with_chunk_ids(
        df, "offset", create_small_df(spark, [(3,), (4,)], "crowded bigint"), "bundle"
    )
    assert chunked.columns == [*df.columns, "bundle"]
    expected = Counter(
        (key, i // ROWS_PER_CHUNK)
        for key, count in counts.items()
        for i in range(count)
    )
    assert Counter((row.offset, row.bundle) for row in chunked.collect()) == expected
