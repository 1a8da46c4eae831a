"""Mix possibly overlapping sources to match target weights.

Spark sums the tokens for each source combination (the ``pattern`` column), and a min-cost flow
allocates those tokens to sources. The documents of a combination are ordered by a seeded hash,
the order repeats every epoch, and each source is assigned a consecutive range of that sequence.
Only the documents at range boundaries need to be identified, so the text is never shuffled.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.flow import (
    SourceCombination,
    Source,
    compute_capped_targets,
    allocate_tokens,
)
from wattledger.llm.frames import (
    add_lookup_columns,
    add_exclusive_prefix_sum,
    create_broadcast_df,
)
from wattledger.session import checkpoint_to_shared_dir

Weights = Mapping[Source, float]

# The flow network has one node per source combination. Exceeding this suggests "source" is not a curated category.
MAX_SOURCE_COMBINATIONS = 500_000


@dataclass(frozen=True)
class MixResult:
    """Per-document copy counts and per-source token quotas for a mix.

    ``documents`` is the input plus ``copies`` and ``draws``, which breaks ``copies`` down by ``source``.
    ``quotas`` has each ``source``, its ``source_size``, its ``target`` and its allocated tokens
    (``routed``). An allocation falls short only when sources compete for the same documents.
    """

    documents: DataFrame
    quotas: DataFrame


def cycle_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
) -> MixResult:
    """Sample whole documents, each up to ``max_repeats`` times, targeting ``share`` of the total tokens.

    ``sources`` is an array of a document's source names; null is treated as a regular name.
    ``weights`` may be a function of the observed names, sorted by code point with null last.
    Each source's range ends with the document that best fits its remaining token budget. A null size
    counts as 0, and documents without a weighted source are not sampled. Rows with the same id,
    including null, are sampled together.
    """
    spark = docs.sparkSession
    pattern = F.to_json(
        F.array_sort(
            F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
        )
    )
    rank = F.xxhash64(F.lit(seed), id_column)
    grouped_docs = docs.groupBy(pattern.alias("pattern"), rank.alias("rank"))
    ranked_docs = checkpoint_to_shared_dir(
        grouped_docs.agg(F.sum(F.greatest(size.cast("long"), F.lit(0))).alias("size"))
    )

    totals = ranked_docs.groupBy("pattern").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    totals = sorted(totals.limit(MAX_SOURCE_COMBINATIONS + 1).collect())
    if len(totals) > MAX_SOURCE_COMBINATIONS:
        raise ValueError(
            f"the sources combine in more than {MAX_SOURCE_COMBINATIONS} ways; mix coarser ones"
        )
    pattern_keys = {tuple(json.loads(row.pattern)): row.pattern for row in totals}
    capacities = {
        combination: row.size for combination, row in zip(pattern_keys, totals)
    }

    source_sizes = _compute_source_sizes(capacities)
    caps = {source: max_repeats * tokens for source, tokens in source_sizes.items()}
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = compute_capped_targets(weights, caps, share * sum(capacities.values()))
    allocations = allocate_tokens(
        capacities,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    boundaries = [
        (pattern_keys[combination], *boundary)
        for combination, tokens in capacities.items()
        for boundary in _compute_source_boundaries(combination, tokens, allocations)
    ]
    boundaries = create_broadcast_df(
        spark,
        boundaries,
        "pattern string, turn int, source string, epochs int, offset long, room long",
    )
    ranked_docs = checkpoint_to_shared_dir(
        add_exclusive_prefix_sum(
            ranked_docs, "pattern", "rank", "size", sum(row.rows for row in totals)
        )
    )
    sampling_plan = checkpoint_to_shared_dir(
        _resolve_boundary_ranks(ranked_docs, boundaries)
    ).hint("broadcast")
    quotas = [
        (source, source_sizes[source], targets[source], allocations[source].total())
        for source in source_sizes
    ]
    return MixResult(
        add_lookup_columns(
            docs,
            pattern,
            sampling_plan,
            lambda matched: _build_copy_columns(matched["ends"], rank),
        ),
        create_broadcast_df(
            spark, quotas, "source string, source_size long, target double, routed long"
        ),
    )


def repeat_documents(mix: MixResult) -> DataFrame:
    """Return the mixed corpus, with each document repeated ``copies`` times."""
    repeated = mix.documents.drop("draws").withColumn(
        "copies", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return repeated.drop("copies")


def _compute_source_sizes(
    capacities: Mapping[SourceCombination, int],
) -> dict[Source, int]:
    sizes = Counter()
    for combination, tokens in capacities.items():
        sizes.update(dict.fromkeys(combination, tokens))
    return {
        source: sizes[source]
        for source in sorted(sizes, key=lambda source: (source is None, source))
    }


def _compute_source_boundaries(
    combination: SourceCombination,
    tokens: int,
    allocations: Mapping[Source, Counter[SourceCombination]],
) -> Iterator[tuple]:
    """Yield the end of each source's token range, as a number of full epochs and an offset into the next.

    The last field is the maximum offset a filler document can reach without overrunning the next range.
    """
    allocated_sources = [
        source for source in combination if allocations[source][combination]
    ]
    positions = accumulate(
        [*(allocations[source][combination] for source in allocated_sources), tokens]
    )
    for index, (source, (end, next_end)) in enumerate(
        zip(allocated_sources, pairwise(positions))
    ):
        epochs, offset = divmod(end, tokens)
        yield index, source, epochs, offset, offset + next_end - end


def _resolve_boundary_ranks(ranked_docs: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return one row per pattern, resolving each offset to the ranks of the last document that fits and a later filler."""
    ranked_docs = ranked_docs.withColumn("reach", F.col("before") + F.col("size"))
    cutoffs = (
        ranked_docs.join(boundaries, "pattern")
        .groupBy(boundaries.columns)
        .agg(
            F.expr("max(rank) filter (where reach <= offset) as last_rank"),
            F.expr("offset - max(if(reach <= offset, reach, 0)) as gap"),
        )
    )
    can_fill = "reach > offset and reach <= room and size < 2 * gap"
    filler_rank = F.expr(
        f"min_by(rank, struct(abs(size - gap), rank)) filter (where {can_fill}) as filler"
    )
    resolved = (
        ranked_docs.join(checkpoint_to_shared_dir(cutoffs).hint("broadcast"), "pattern")
        .groupBy(cutoffs.columns)
        .agg(filler_rank)
    )
    boundary = F.struct("turn", "source", "epochs", "last_rank", "filler")
    return resolved.groupBy("pattern").agg(
        F.sort_array(F.collect_list(boundary)).alias("ends")
    )


def _build_copy_columns(boundaries: Column, rank: Column) -> dict[str, Column]:
    def count_copies_up_to(boundary: Column) -> Column:
        """Return the document's cumulative copy count at ``boundary``, or 0 if the boundary is null."""
        in_partial_epoch = (rank <= boundary["last_rank"]) | (
            rank == boundary["filler"]
        )
        return F.coalesce(boundary["epochs"], F.lit(0)) + F.when(
            in_partial_epoch, 1
        ).otherwise(0)

    def build_draw(boundary: Column, index: Column) -> Column:
        return F.struct(
            boundary["source"].alias("source"),
            (
                count_copies_up_to(boundary)
                - count_copies_up_to(F.get(boundaries, index - 1))
            ).alias("copies"),
        )

    draws = F.filter(
        F.transform(boundaries, build_draw), lambda draw: draw["copies"] > 0
    )
    return {
        "copies": count_copies_up_to(F.try_element_at(boundaries, F.lit(-1))),
        "draws": F.coalesce(draws, F.array()),
    }
