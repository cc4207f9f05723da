"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.bounded import salted_join
from shelfline.llm.columns import pack_rows, unpack_rows, word_count
from shelfline.operators.ordering import number_rows
from shelfline.scratch import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (in words), `copies`, `source_size` and `target` columns to each document.

    `weights` is either a mapping from `source` to weight (0 if missing), or a sequence cycled over
    the sources in code point order, nulls last. A budget of `scale` times the corpus size is split
    among the sources by weight. Each target is capped at `max_rate` times the source size, and the
    excess is redistributed to the other sources.

    With rate = target / source_size, a document gets floor(rate) copies, plus one more with
    probability rate - floor(rate). Sampling uses a hash of `seed` and `doc_id` (or the text if the
    ID is null), so reruns and duplicate rows get the same result. A null text has size 0, and a
    source with no words gets no copies.
    """
    # Wrap the join key in a struct, which is never null, to make the join null-safe.
    sized_docs = pack_rows(docs, source=F.struct("source"), size=word_count("text"))
    sources = materialize(
        sized_docs.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("uses")
        )
    )
    targets = _with_targets(_with_weights(sources, weights), scale, max_rate)
    doc_id = F.col("row.doc_id")
    sample_hash = F.xxhash64(
        F.lit(seed), doc_id, F.when(doc_id.isNull(), F.col("row.text"))
    )
    rate = F.col("rate")
    has_extra_copy = F.shiftrightunsigned(sample_hash, 11) / 2.0**53 < rate - F.floor(
        rate
    )
    return unpack_rows(
        salted_join(sized_docs, targets, "source", spread_by=sample_hash),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(F.floor(rate) + has_extra_copy.cast("int")).cast("int"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, unchanged, by the number of `copies` computed by `plan_mix`."""
    wrapped = docs.select("doc_id", "text", "source", F.struct("*").alias("original"))
    plan = plan_mix(wrapped, weights, scale, max_rate, seed)
    repeated = plan.select(
        "original", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return repeated.select("original.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_name = F.col("source.source")
    if isinstance(weights, Mapping):
        named_weights = {
            key: float(value) for key, value in weights.items() if key is not None
        }
        lookup = F.map_from_arrays(
            F.lit(list(named_weights)), F.lit(list(named_weights.values()))
        )
        weight = F.try_element_at(lookup.cast("map<string, double>"), source_name)
        weight = F.when(source_name.isNull(), float(weights.get(None, 0))).otherwise(
            weight
        )
        return sources.withColumn("weight", F.zeroifnull(weight))
    weight_cycle = F.lit([float(weight) for weight in weights])
    numbered = number_rows(sources, [source_name.asc_nulls_last()], "place", after=-1)
    return numbered.withColumn(
        "weight", weight_cycle[F.col("place") % len(weights)]
    ).drop("place")


def _with_targets(sources: DataFrame, scale: float, max_rate: float) -> DataFrame:
    """Add `target` and `rate` by water-filling, redistributing any excess to uncapped sources."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_rate)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    sources, metrics = materialize_with_metrics(sources, size=F.zeroifnull(F.sum(size)))
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        capped_count, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped), sum_if(size, is_capped), sum_if(weight, ~is_capped)
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (scale * metrics["size"] - max_rate * capped_size) / uncapped_weight,
        )
        prev_capped_count = capped_count
    target = F.least(cap, weight * words_per_weight)
    return sources.withColumns(
        {"target": target, "rate": F.zeroifnull(F.try_divide(target, size))}
    )
