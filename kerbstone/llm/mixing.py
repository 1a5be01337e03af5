"""Mix sources to target weights using only DataFrame operations.

Each source's documents are concatenated in pseudorandom order and split into blocks with a fixed word count.
Output shard slots are allocated to sources by a multinomial draw. Each source's slots are then mapped through a
per-epoch pseudorandom permutation of its block indices and joined to the blocks. Only counts and indices are
shuffled until the passage text is requested.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.groups import (
    ROWS_PER_CHUNK,
    unique_column_name,
    with_chunk_ids,
    with_shuffled_offsets,
)
from kerbstone.operators.joins import lookup_with_known_count
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.sources.parquet import materialise_with_metrics, materialise

SWAP_ROUNDS = 32

_WHITESPACE = " \t\n\v\f\r"
_KEY = "struct(doc_id AS doc_id, xxhash64(source, text IS NULL, text) AS content, 0L AS bundle)"
_DRAWS_PER_ROW = 4_096


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: words per block, blocks per output shard and the sampling seed."""

    block_words: int = 1_024
    shard_blocks: int = 4_096
    seed: int = 0


def permute_index(index: str, count: str, key: str) -> str:
    """Build a SQL expression that maps ``index`` through a keyed permutation of 0 to ``count - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table or sort.
    """
    partner = f"pmod(shiftright(xxhash64(step, {key}), 1) - place, {count})"
    swap = f"xxhash64(greatest(place, {partner}), step, {key}) < 0"
    return f"aggregate(sequence(1, {SWAP_ROUNDS}), bigint({index}), (place, step) -> IF({swap}, {partner}, place))"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialise each document's ``key``, ``source``, ``size`` in words and number of ``copies``.

    Words are split on ASCII whitespace, and null text has size zero. Rows with the same id, source and text all
    count towards ``copies``. Hot keys are salted so that each covers at most ``ROWS_PER_CHUNK`` rows, which limits
    skew in later steps. Null ids and sources are treated as ordinary values.
    """
    size_expr = f"bigint(coalesce(regexp_count(text, '[^{_WHITESPACE}]+'), 0)) AS size"
    sized = docs.selectExpr(f"{_KEY} AS key", "source", size_expr)
    doc_sizes, max_copies = materialise_with_metrics(
        aggregate(sized, sized.columns, copies="count(*)"), "max(copies)"
    )
    if max_copies <= ROWS_PER_CHUNK:
        return doc_sizes
    salted = _salt_hot_keys(
        sized, "key", doc_sizes.filter(f"copies > {ROWS_PER_CHUNK}").select("key")
    )
    return materialise(aggregate(salted, sized.columns, copies="count(*)"))


def _salt_hot_keys(df: DataFrame, key_col: str, hot_keys: DataFrame) -> DataFrame:
    salt_col = unique_column_name(df, "_bundle")
    chunked = with_chunk_ids(df, key_col, hot_keys, salt_col)
    return chunked.withColumn(
        key_col, F.col(key_col).withField("bundle", F.col(salt_col))
    ).drop(salt_col)


def source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Return the total word count of each ``source`` as ``source_size``."""
    return aggregate(doc_sizes, ["source"], source_size="sum(size * copies)")


def with_capped_targets(
    sources: DataFrame, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add ``target``, each source's weighted share of ``budget`` times the total word count.

    Requires ``source_size`` and ``weight`` columns. Targets are capped at ``max_epochs`` times the source size,
    and the excess is redistributed by weight (water-filling). Sources reach their caps in order of size per unit
    weight, so running sums in that order give the final level without iterating. Sources without a positive weight
    get a zero target. The unpartitioned windows move one narrow row per source through a single task.
    """
    capped = derive_columns(
        sources,
        weight="greatest(double(weight), 0D)",
        cap=f"IF(weight > 0, {max_epochs} * source_size, 0)",
    )
    order_by = "ORDER BY try_divide(cap, weight) {0}, source {0}"
    allocated_words = (
        f"sum(cap) OVER ({order_by.format('ASC')} ROWS UNBOUNDED PRECEDING) - cap"
    )
    remaining_weight = (
        f"sum(weight) OVER ({order_by.format('DESC')} ROWS UNBOUNDED PRECEDING)"
    )
    word_budget = f"{float(budget)!r}D * sum(source_size) OVER ()"
    levels = derive_columns(
        capped,
        level=f"try_divide({word_budget} - ({allocated_words}), {remaining_weight})",
    )
    return derive_columns(
        levels, target="least(double(cap), weight * max(level) OVER ())"
    ).drop("cap", "level")


@dataclass(frozen=True)
class Mixture:
    """A sampled data mixture: document offsets within each source and the blocks assigned to output shards.

    Long documents can span multiple blocks. Only ``doc_id``, ``source`` and ``text`` affect sampling, and empty
    input produces an empty mixture.
    """

    documents: DataFrame
    slots: DataFrame
    packing: PackingConfig

    @classmethod
    def drawn(
        cls,
        doc_sizes: DataFrame,
        targets: DataFrame,
        packing: PackingConfig = PackingConfig(),
    ) -> "Mixture":
        """Sample a mixture from the outputs of ``compute_document_sizes`` and ``with_capped_targets``.

        Each source's last draw is truncated to meet its target to the nearest word. Sampling is without
        replacement within an epoch. All randomness comes from hashes of the data, so results are deterministic.
        """
        numbered = targets.selectExpr(
            "source",
            "source_size",
            "target",
            "row_number() OVER (ORDER BY source) AS source_no",
            "bigint(round(target)) AS words",
        )
        size = packing.block_words
        blocks = f"(source_size + {size - 1}) DIV {size}"
        draws = f"IF(words > 0, words DIV source_size * ({blocks}) + (words % source_size + {size - 1}) DIV {size}, 0)"
        with_counts = derive_columns(numbered, blocks=blocks, draws=draws)
        with_offsets = derive_columns(
            with_counts, first="sum(draws) OVER (ORDER BY source_no) - draws"
        )
        sources, source_count, total_draws = materialise_with_metrics(
            with_offsets, "count(*)", "sum(draws)"
        )

        copies = doc_sizes.selectExpr(
            "key", "source", "size", "explode(sequence(1, copies)) AS copy"
        )
        source_stats = sources.select("source", "source_no", "source_size", "target")
        enriched = lookup_with_known_count(
            copies, source_stats, source_count, ["source"], spread_by=["key", "copy"]
        )
        documents = materialise(
            with_shuffled_offsets(
                enriched, ["source_no"], "key, copy", "size", packing.seed
            )
        )
        slot_draws = _enumerate_draws(
            _allocate_shard_slots(sources, total_draws, packing)
        )
        source_stats = sources.select("source_no", "source_size", "words", "blocks")
        slot_draws = lookup_with_known_count(
            slot_draws, source_stats, source_count, ["source_no"], spread_by=["draw"]
        )
        return cls(documents, _blocks(slot_draws, packing), packing)

    def pieces(self) -> DataFrame:
        """Return the spans in each ``shard`` and ``slot``: words ``first_word`` to ``end_word`` of document ``key``."""
        block_size = self.packing.block_words
        block_expr = f"explode(sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})) AS block"
        packed = self.documents.filter("size > 0").selectExpr(
            "key", "copy", "source_no", "offset", "size", block_expr
        )
        spans = packed.join(self.slots, ["source_no", "block"]).selectExpr(
            "shard",
            "slot",
            f"greatest(offset - block * {block_size}, 0) AS place_in_block",
            "key",
            "copy",
            "epoch",
            f"greatest(block * {block_size} - offset, 0) AS first_word",
            f"least(block * {block_size} + length - offset, size) AS end_word",
            "size",
        )
        return spans.filter("first_word < end_word")

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        sampled_words = aggregate(
            self.pieces(), ["key", "copy"], taken="sum(end_word - first_word)"
        )
        return self.documents.join(sampled_words, ["key", "copy"], "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return one row for each contiguous span of words sampled from a document in an epoch.

        Fully sampled documents are returned unchanged, once per epoch. Otherwise ``text`` holds the span with its
        internal whitespace intact. All other columns are preserved. Documents with no words are never sampled.
        """
        key, spans, words, copy = (
            unique_column_name(docs, name)
            for name in ("_key", "_cuts", "_words", "_copy")
        )
        salted_docs = self.documents.filter("key.bundle = 1 AND copy = 1")
        hot_keys = salted_docs.select(F.col("key").withField("bundle", F.expr("0L")))
        keyed = _salt_hot_keys(docs.withColumn(key, F.expr(_KEY)), key, hot_keys)
        # Cast to the exact type of the materialised keys so the join and the window share one shuffle of the text.
        keyed = keyed.withColumn(
            key, F.col(key).cast(self.documents.schema["key"].dataType)
        )
        sampled = keyed.join(self._stretches().toDF(key, spans), key)
        numbered = sampled.selectExpr(
            "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {key}) AS {copy}"
        )

        split = f"regexp_extract_all(IF(array_min({spans}.whole), NULL, text), '[^{_WHITESPACE}]+[{_WHITESPACE}]*', 0)"
        span_text = f"trim(TRAILING '{_WHITESPACE}' FROM array_join(slice({words}, cut.first + 1, cut.words), ''))"
        copy_texts = f"transform(filter({spans}, cut -> cut.copy = {copy}), cut -> IF(cut.whole, text, {span_text}))"
        texts = derive_columns(
            numbered,
            text=f"flatten(transform(array({split}), {words} -> {copy_texts}))",
        ).drop(key, spans, copy)
        return derive_columns(texts, text="explode_outer(text)").filter(
            "text IS NOT NULL"
        )

    def _stretches(self) -> DataFrame:
        """Merge adjacent spans and collect them into a list for each sampled ``key``."""
        window = "OVER (PARTITION BY key ORDER BY copy, epoch, first_word)"
        is_contiguous = f"lag(array(copy, epoch, end_word)) {window} <=> array(copy, epoch, first_word)"
        flagged = derive_columns(self.pieces(), opens=f"NOT {is_contiguous}")
        merged_spans = aggregate(
            derive_columns(flagged, stretch=f"count_if(opens) {window}"),
            ["key", "copy", "stretch", "size"],
            first="int(min(first_word))",
            words="int(sum(end_word - first_word))",
        )
        return aggregate(
            merged_spans,
            ["key"],
            cuts="collect_list(struct(copy, first, words, words = size AS whole))",
        )


def _allocate_shard_slots(
    sources: DataFrame, total_draws: int, packing: PackingConfig
) -> DataFrame:
    """Allocate the ``slots`` of each ``shard`` to sources.

    Each draw gets a global index (``ticket``), and a permutation maps these indices to slots. Per-shard counts
    are therefore multinomial, conditioned on summing to each source's total.
    """
    draw_ranges = sources.filter("draws > 0").selectExpr(
        "source_no",
        "first + draws - 1 AS last",
        f"explode(sequence(first, first + draws - 1, {_DRAWS_PER_ROW})) AS start",
    )
    repartitioned = draw_ranges.repartition(
        int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "start"
    )
    draws = derive_columns(
        repartitioned,
        ticket=f"explode(sequence(start, least(start + {_DRAWS_PER_ROW - 1}, last)))",
    )
    permuted = derive_columns(
        draws,
        place=permute_index("ticket", f"{max(total_draws, 1)}L", str(packing.seed)),
    )
    slots = derive_columns(
        permuted,
        shard=f"place DIV {packing.shard_blocks}",
        slot=f"int(place % {packing.shard_blocks})",
    )
    allocations = aggregate(
        slots,
        ["shard", "source_no"],
        count="count(*)",
        slots="sort_array(collect_list(slot))",
    )
    return materialise(allocations)


def _enumerate_draws(allocations: DataFrame) -> DataFrame:
    """Number each source's slots in output order, using a two-level prefix sum over shard ranges."""
    with_ranges = derive_columns(allocations, range="shard DIV 1024")
    totals = aggregate(with_ranges, ["source_no", "range"], count="sum(count)")
    offsets = derive_columns(
        totals, start="sum(count) OVER (PARTITION BY source_no ORDER BY range) - count"
    ).drop("count")
    first_draw = (
        "start + sum(count) OVER (PARTITION BY source_no, range ORDER BY shard) - count"
    )
    numbered = derive_columns(
        with_ranges.join(offsets, ["source_no", "range"]), first=first_draw
    )
    slots = numbered.selectExpr(
        "shard", "source_no", "first", "posexplode(slots) AS (later, slot)"
    )
    return slots.selectExpr("shard", "slot", "source_no", "first + later AS draw")


def _blocks(draws: DataFrame, packing: PackingConfig) -> DataFrame:
    """Map each draw to a ``block`` and a ``length`` in words. A source's partial block comes last in every epoch."""
    block_size = packing.block_words
    indexed = derive_columns(
        draws,
        epoch="draw DIV blocks",
        index="draw % blocks",
        full=f"source_size DIV {block_size}",
    )
    return indexed.selectExpr(
        "shard",
        "slot",
        "source_no",
        "epoch",
        f"IF(index < full, {permute_index('index', 'full', f'{packing.seed}, source_no, epoch')}, index) AS block",
        f"least({block_size}, words - epoch * source_size - index * {block_size}) AS length",
    )
