"""Resample a corpus so that its sources take target shares.

Each document is repeated a Poisson number of times whose mean is the repetition rate of its
source. The number comes from a hash of the document, so a rerun gives the same corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.columns import stored, unused, without

#: A Poisson count of a higher mean is drawn as a sum of counts of at most this mean each.
LARGEST_MEAN = 16.0
#: Terms of the distribution kept; beyond them the probability is under 1e-17.
TERMS = 80
#: Up to this many sources, their rates are sent to all workers; more are joined by a shuffle.
MOST_SENT = 10_000


def poisson_cdf(mean: Column) -> Column:
    """Array of P(X <= k) for k = 0 .. TERMS."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        total = acc["sum"] + p
        return F.struct(p.alias("p"), total.alias("sum"), F.concat(acc["cdf"], F.array(total)).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda acc: acc["cdf"])


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) fixed by the hash of `parts`."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_rates(docs: DataFrame, source: Column, size: Column, weights: dict[str, float] | None, power: float) -> DataFrame:
    """Per source its mean repetition rate: target share times corpus size over own size.

    Without `weights` the target share is the present share to `power`, rescaled to sum to one.
    """
    sizes = docs.groupBy(source.alias("mix_source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(power))
    else:
        target = F.coalesce(*[F.when(F.col("mix_source") == k, F.lit(float(v))) for k, v in weights.items()], F.lit(0.0))
    sizes = sizes.withColumn("target", target)
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("target").alias("all_target"))
    # One row of totals joins the list of sources.
    rates = sizes.join(F.broadcast(totals)).withColumn(
        "rate", F.coalesce(F.try_divide(F.col("target") * F.col("all_size"), F.col("all_target") * F.col("size")), F.lit(0.0))
    )
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    return rates.select("mix_source", "rate", parts.alias("parts"), poisson_cdf(F.col("rate") / parts).alias("cdf"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    power: float = 0.5,
    source_col: str = "source",
    key_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """The documents resampled to target source shares, in random order, with column `copy`.

    `weights` gives each source its share of the characters (they need not sum to one; a
    source without a weight is left out). Without weights, shares are flattened by `power`:
    1 keeps them, 0 makes all sources equal. The expected size is that of the input.

    `copy` numbers the copies of a document from 1. A null source is a source of its own, a
    null text counts as one character, equal rows are repeated equally often, and an empty
    table stays empty. A column named `copy` is replaced, all others stay.
    """
    docs = without(docs, "copy")
    mix = unused(docs, "mix")
    size = F.greatest(F.length(F.coalesce(F.col(text_col), F.lit(""))), F.lit(1))
    rates = stored(source_rates(docs, F.col(source_col), size, weights, power).select(F.struct("*").alias(mix)))
    if rates.count() <= MOST_SENT:
        rates = F.broadcast(rates)
    of_source = {name: F.col(f"{mix}.{name}") for name in ("mix_source", "parts", "cdf")}
    identity = F.xxhash64(F.lit(seed), F.col(key_col), F.col(text_col))
    count = F.aggregate(
        F.sequence(F.lit(1), of_source["parts"]),
        F.lit(0),
        lambda n, part: n + F.size(F.filter(of_source["cdf"], lambda c: c <= uniform(identity, part))),
    )
    drawn = docs.join(rates, F.col(source_col).eqNullSafe(of_source["mix_source"])).withColumn(mix, count).where(F.col(mix) > 0)
    copies = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(mix))))
    shuffled = copies.withColumn(mix, F.xxhash64(F.lit(seed + 1), identity, "copy")).repartition(mix).sortWithinPartitions(mix)
    return shuffled.select(*[F.col(f"`{c}`") for c in docs.columns], "copy")
