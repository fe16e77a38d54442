"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are aggregated per source to derive each source's target size and sampling rate. Each
document is then emitted ``floor(rate)`` times, plus once more if its hash, scaled to [0, 1), is
below the fractional part of the rate. Documents are not shuffled as long as the source table is
small enough to broadcast, and that table stays in Spark regardless of its size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import text_of, unpack_row, pack_row, word_count
from courtcast.operators.columns import named
from courtcast.operators.joins import broadcast_if_small, join_null_safe
from courtcast.operators.ordered import with_running_totals, with_row_numbers
from courtcast.sources.parquet import checkpoint_step

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
WeightingFn = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 53


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingFn:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightingFn:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_numbers(sources, [], [F.asc_nulls_last("source")])
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.array(*map(F.lit, weights)), weight_index)
        )

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Settings for allocating ``budget`` times the corpus word count across sources by weight.

    Each source's sampling rate is capped at ``max_rate``. Any shortfall from capped sources is
    redistributed to the others by weight, until no source exceeds its cap. Sources without a
    positive weight are excluded.
    """

    weighing: WeightingFn
    budget: float = 1.0
    max_rate: float = 3.0
    seed: int = 0


def _compute_source_targets(source_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``source``, ``source_size``, ``target`` and ``rate``, allocated by water-filling.

    Sources reach their caps in ascending order of ``limit / weight``. For each source, assuming
    that exactly the preceding sources are capped gives a words-per-weight ratio for the rest. The
    maximum of these ratios is the value that iterative redistribution would converge to.
    """
    sources = mixture.weighing(source_sizes).select(
        "source", "source_size", F.greatest(F.col("weight"), F.lit(0.0)).alias("weight")
    )
    size = F.col("source_size")
    weight = F.col("weight")
    limit = F.col("limit")
    sources = checkpoint_step(
        sources.withColumn("limit", size * float(mixture.max_rate))
    )
    saturation_order = [F.try_divide(limit, weight).asc_nulls_last(), "source"]
    running_totals = with_running_totals(
        sources, [], saturation_order, ["source_size", "weight", "limit"]
    )
    remaining_words = mixture.budget * F.col("source_size_total") - (
        F.col("limit_so_far") - limit
    )
    remaining_weight = F.col("weight_total") - (F.col("weight_so_far") - weight)
    max_ratio = F.max(
        F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
    )
    words_per_weight, n_sources = running_totals.agg(
        F.zeroifnull(max_ratio), F.count("*")
    ).first()

    target = F.least(limit, weight * words_per_weight)
    rate = F.least(
        F.zeroifnull(F.try_divide(target, size)), F.lit(float(mixture.max_rate))
    )
    source_targets = sources.select(
        "source", size, target.alias("target"), rate.alias("rate")
    )
    return broadcast_if_small(source_targets, n_sources)


def _uniform_draw(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _RANDOM_BITS) / float(
        1 << _RANDOM_BITS
    )


def plan_mixture(
    documents: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size`` (in words), ``copies``, ``source_size`` and ``target`` columns to every row.

    A null text has size 0, a null source forms its own group, and a source with no words gets no
    copies. Sampling depends only on the seed, id and text, so it is deterministic across reruns,
    task retries and duplicate rows. Existing columns with these four names are overwritten.
    """
    rows = documents.select(
        pack_row(documents),
        named(source_column).alias("source"),
        word_count(text_of(text_column)).alias("size"),
        _uniform_draw(F.lit(mixture.seed), named(id_column), named(text_column)).alias(
            "draw"
        ),
    )
    source_sizes = checkpoint_step(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    base_copies = F.floor("rate")
    copies = base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("long")
    output_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    rows_with_rates = join_null_safe(
        rows, _compute_source_targets(source_sizes, mixture), ["source"]
    )
    return unpack_row(rows_with_rates, {**output_columns, "copies": copies})


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as often as ``plan_mixture`` says."""
    rows = documents.select(
        pack_row(documents),
        named(id_column).alias("doc_id"),
        named(text_column).alias("text"),
        named(source_column).alias("source"),
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan_mixture(rows, mixture).select("row", exploded_copies).select("row.*")
