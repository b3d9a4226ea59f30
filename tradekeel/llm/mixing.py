"""Mix sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. The output is a sequence of shards
with a fixed number of slots. Each shard's slot counts per source are a multinomial sample,
conditioned on every source meeting its quota across all shards, so word targets are met exactly.
A source's slots, in output order, are then mapped to a pseudorandom permutation of its blocks,
reshuffled every epoch, and blocks are joined to slots by index.

Only built-in expressions and seeded hashes are used, so reruns and task retries are deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradekeel.llm.corpus import (
    non_text_struct,
    deduplicate_by_key,
    row_key,
    store,
    unique_column_name,
    text_or_empty,
    with_text,
)
from tradekeel.llm.expressions import WORD_PATTERN, let, find_matches, total, words
from tradekeel.operators.ranking import with_running_totals
from tradekeel.operators.sizing import get_shuffle_partitions, repartition_small_input

# Assigns the repeating weights 1, 2, 3, 1, ... to sources sorted by name.
CYCLING_WEIGHTS = "source_rank % 3 + 1"

_SHUFFLE_ROUNDS = 64
# Rows are replicated in batches of this size to distribute large counts across tasks.
_RUN_LENGTH = 4096
_WORD_AND_SPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weight`` is a SQL expression over ``source``, ``source_size`` (in words) and ``source_rank``
    (zero-based, in code point order, nulls last). Sources without a positive weight are excluded.
    The mix contains ``share`` times the corpus word count. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed to the other sources by weight.
    """

    weight: str
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


def mix_report(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for each document.

    The metrics are word counts: the document size, the source size, the source's target in the mix,
    and the words sampled from the document, including repeats. Null text has zero words, and a null
    source is treated as a separate source. Duplicate rows and null ids are counted like any other
    row. Empty input produces empty output.
    """
    doc_sizes = _compute_document_sizes(documents)
    quotas = _allocate_source_quotas(doc_sizes, config)
    sampled_counts = (
        _map_documents_to_slots(doc_sizes, quotas, config)
        .groupBy("serial")
        .agg(F.sum("length").alias("taken"))
    )
    return (
        doc_sizes.join(quotas.drop("source"), "source_key")
        .join(sampled_counts, "serial", "left")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as documents, with one full row for each epoch that samples a document.

    Fully sampled documents keep their text. If a source's last epoch samples only some of a
    document's blocks, the text is trimmed to those blocks. Documents without words are dropped.
    """
    full_row_key = row_key(non_text_struct())
    doc_sizes = _compute_document_sizes(documents, full_row_key.alias("identity"))
    # Collapse identical rows with the same sampled spans into a single row with a count.
    samples = store(
        _map_documents_to_slots(
            doc_sizes, _allocate_source_quotas(doc_sizes, config), config
        )
        .groupBy("serial", "epoch")
        .agg(F.expr("sort_array(collect_list(struct(first, length))) AS parts"))
        .join(doc_sizes, "serial")
        .groupBy(F.col("identity").alias("row_key"), "size", "parts")
        .agg(F.count("*").alias("times"))
    )
    unique_rows = deduplicate_by_key(documents, full_row_key)
    fits_one_batch = F.col("times") <= _RUN_LENGTH
    single_batch_rows = unique_rows.join(
        samples.filter(fits_one_batch), "row_key"
    ).selectExpr("*", "explode(sequence(1, times))")
    multi_batch_rows = _replicate_rows(
        unique_rows.join(samples.filter(~fits_one_batch), "row_key"), "row_key", "times"
    )
    excerpt = let(
        find_matches(F.col("row.text"), _WORD_AND_SPACE_PATTERN),
        lambda all_words: F.array_join(
            F.flatten(F.transform("parts", lambda span: _slice_words(all_words, span))),
            "",
        ),
    )
    is_partial = total(F.col("parts.length")) < F.col("size")
    excerpt_col = unique_column_name(documents, "cut")
    sampled_docs = single_batch_rows.union(multi_batch_rows).select(
        "row.*", F.when(is_partial, excerpt).alias(excerpt_col)
    )
    return with_text(sampled_docs, F.coalesce(excerpt_col, "text")).drop(excerpt_col)


def mix_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as training blocks: ``shard``, ``slot``, ``source``, ``epoch`` and ``words``.

    Only the last block of a source's epoch may be shorter than ``block_words``.
    """
    doc_sizes = _compute_document_sizes(documents, F.col("text"))
    samples = (
        _map_documents_to_slots(
            doc_sizes, _allocate_source_quotas(doc_sizes, config), config
        )
        .groupBy("serial")
        .agg(
            F.expr(
                "collect_list(struct(shard, slot, epoch, offset, first, length)) AS parts"
            )
        )
    )
    spans_with_words = let(
        words(F.col("text")),
        lambda all_words: F.transform(
            "parts", lambda span: span.withField("words", _slice_words(all_words, span))
        ),
    )
    return (
        doc_sizes.join(samples, "serial")
        .select("source", F.inline(spans_with_words))
        .groupBy("shard", "slot", "source", "epoch")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(offset, words))).words) AS words"
            )
        )
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up all indices
    and uses a hash to decide which pairs swap, so it needs no lookup table and works for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _slice_words(all_words: Column, span: Column) -> Column:
    return F.slice(
        all_words, (span["first"] + 1).cast("int"), span["length"].cast("int")
    )


def _replicate_rows(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, indexed from 0 as ``copy``. Scales to large counts."""
    return (
        df.selectExpr(
            "*", f"explode(sequence(0, {count_col} - 1, {_RUN_LENGTH})) AS run"
        )
        .repartition(get_shuffle_partitions(df), key_col, "run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_RUN_LENGTH}, {count_col}) - 1)) AS copy",
        )
        .drop("run")
    )


def _compute_document_sizes(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Compute word counts, materialized so ``serial`` is a stable id even for duplicate rows."""
    return store(
        repartition_small_input(documents).select(
            "doc_id",
            "source",
            F.expr("coalesce(concat('=', source), '') AS source_key"),
            row_key(),
            F.monotonically_increasing_id().alias("serial"),
            F.size(words(text_or_empty())).cast("bigint").alias("size"),
            *extra_cols,
        )
    )


def _allocate_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's word ``target``, slot ``quota`` and starting offset ``first_ticket``.

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming a prefix of
    them is saturated gives a ``level`` of words per unit weight for the remaining sources, and the
    maximum over all prefixes is the correct level.
    """
    window_prefix = "ORDER BY try_divide(capacity, weight), source_rank ROWS BETWEEN"
    saturated_capacity = f"coalesce(sum(capacity) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    remaining_weight = (
        f"sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    block_size = config.block_words
    quota_expr = f"wanted DIV source_size * blocks + (wanted % source_size + {block_size - 1}) DIV {block_size}"
    # These unpartitioned windows only process one row per source.
    return store(
        doc_sizes.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"))
        .selectExpr(
            "*", "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_rank"
        )
        .selectExpr("*", f"greatest(double({config.weight}), 0) AS weight")
        .selectExpr(
            "*", f"if(weight > 0, {config.max_epochs} * source_size, 0) AS capacity"
        )
        .selectExpr(
            "*",
            f"try_divide({config.share}D * sum(source_size) OVER () - {saturated_capacity}, {remaining_weight}) AS level",
        )
        .selectExpr("*", "least(capacity, weight * max(level) OVER ()) AS target")
        .selectExpr(
            "*",
            "bigint(round(target)) AS wanted",
            f"(source_size + {block_size - 1}) DIV {block_size} AS blocks",
        )
        .selectExpr("*", f"if(wanted > 0, {quota_expr}, 0) AS quota")
        .selectExpr(
            "*",
            "sum(quota) OVER (ORDER BY source_rank) - quota AS first_ticket",
            "sum(quota) OVER () AS tickets",
        )
    )


def _count_shard_slots(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``slots`` assigned to each source in each shard.

    Each source owns a contiguous range of ``quota`` indices (tickets), one per slot. Permuting the
    indices pseudorandomly samples the counts for all shards in a single pass.
    """
    active_sources = quotas.filter("quota > 0").select(
        "source_key", "quota", "first_ticket", "tickets"
    )
    position = permute(
        F.expr("first_ticket + copy"), F.col("tickets"), F.lit(config.seed)
    )
    return (
        _replicate_rows(active_sources, "source_key", "quota")
        .select("source_key", position.alias("place"))
        .groupBy("source_key", F.expr(f"place DIV {config.shard_blocks} AS shard"))
        .agg(
            F.expr(
                f"sort_array(collect_list(int(place % {config.shard_blocks}))) AS slots"
            )
        )
    )


def _assign_slots(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each slot a source, ``epoch``, ``block`` and number of words to use from that block."""
    shard_slots = store(_count_shard_slots(quotas, config))
    block_size = config.block_words
    assignments = (
        with_running_totals(
            shard_slots, ["source_key"], ["shard"], {"drawn": "size(slots)"}
        )
        .join(quotas, "source_key")
        .selectExpr(
            "*", "drawn - size(slots) AS earlier", "posexplode(slots) AS (nth, slot)"
        )
        .selectExpr(
            "*",
            "(earlier + nth) DIV blocks AS epoch",
            "(earlier + nth) % blocks AS turn",
            f"source_size DIV {block_size} AS full_blocks",
        )
        .withColumn("key", F.xxhash64("source_key", "epoch", F.lit(config.seed)))
    )
    # A source's partial block stays last in every epoch, so all earlier positions get full blocks.
    shuffled_block = permute(F.col("turn"), F.col("full_blocks"), F.col("key"))
    return assignments.select(
        "source_key",
        "shard",
        "slot",
        "epoch",
        F.when(F.expr("turn < full_blocks"), shuffled_block)
        .otherwise(F.col("turn"))
        .alias("block"),
        F.expr(
            f"least({block_size}, least(source_size, wanted - epoch * source_size) - turn * {block_size})"
        ).alias("held"),
    )


def _map_documents_to_slots(
    doc_sizes: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Map document spans (``length`` words from index ``first``) to an ``offset`` within a slot."""
    block_size = config.block_words
    non_empty_docs = doc_sizes.filter("size > 0").select(
        "source_key", "row_key", "serial", "size"
    )
    packed_docs = with_running_totals(
        non_empty_docs, ["source_key"], ["row_key", "serial"], {"reach": "size"}
    )
    doc_blocks = packed_docs.selectExpr(
        "source_key",
        "serial",
        "size",
        "reach - size AS start",
        f"explode(sequence((reach - size) DIV {block_size}, (reach - 1) DIV {block_size})) AS block",
    ).selectExpr(
        "*",
        f"greatest(start - block * {block_size}, 0) AS offset",
        f"greatest(block * {block_size} - start, 0) AS first",
    )
    return (
        doc_blocks.join(store(_assign_slots(quotas, config)), ["source_key", "block"])
        .selectExpr("*", "least(size - first, held - offset) AS length")
        .filter("length > 0")
    )
