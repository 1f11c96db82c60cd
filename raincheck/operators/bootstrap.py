"""Exact stratified bootstrap resampling for strata of any size."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    floor,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from raincheck.operators.joins import lookup_join
from raincheck.operators.ordering import number_rows
from raincheck.session import get_shuffle_partitions


def bootstrap_means(
    units: DataFrame,
    stratum_cols: Sequence[str],
    unit_cols: Sequence[str],
    num_resamples: int,
    seed: int,
    block_size: int = 1024,
) -> DataFrame:
    """Return the ``mean`` per stratum and ``resample``, sampling each stratum at full size with replacement.

    Each unit has a ``total`` and a ``weight``, and a mean is the ratio of their sums. Strata are split
    into blocks that are resampled in parallel. Every block derives the same allocation of draws from
    the seed, so together the blocks produce an exact multinomial sample.
    """
    numbered = number_rows(units, [*stratum_cols, *unit_cols], "number")
    stratum_ranges = numbered.groupBy(*stratum_cols).agg(
        F.min("number").alias("first"), count("*").alias("size")
    )
    blocks = (
        lookup_join(numbered, stratum_ranges, stratum_cols, sample_from=numbered)
        .withColumn("block", floor((col("number") - col("first")) / block_size))
        # Resampling is CPU-intensive, so set the partition count to stop AQE from coalescing small partitions.
        .repartition(get_shuffle_partitions(units.sparkSession), *stratum_cols, "block")
        .groupBy(*stratum_cols, "size", "block")
        .agg(
            sort_array(collect_list(struct("number", "total", "weight"))).alias("units")
        )
    )
    sampler_udf = _make_block_sampler(num_resamples, block_size)
    sums = sampler_udf(
        xxhash64(lit(seed), *stratum_cols),
        "size",
        "block",
        "units.total",
        "units.weight",
    )
    return (
        blocks.select(*stratum_cols, sums.alias("sums"))
        .select(
            *stratum_cols,
            posexplode(arrays_zip("sums.total", "sums.weight")).alias(
                "resample", "drawn"
            )
        )
        .groupBy(*stratum_cols, "resample")
        .agg((F.sum("drawn.total") / F.sum("drawn.weight")).alias("mean"))
    )


def _make_block_sampler(num_resamples: int, block_size: int) -> Callable[..., Column]:
    """Build the pandas UDF that resamples a block. It is a closure, so executors need only NumPy and pandas."""

    def allocate_draws(seed: int, stratum_size: int, block: int) -> np.ndarray:
        draws = np.full(num_resamples, stratum_size)
        low = 0
        high = -(-stratum_size // block_size)
        while high - low > 1:
            middle = (low + high) // 2
            left_fraction = (
                (middle - low)
                * block_size
                / (min(high * block_size, stratum_size) - low * block_size)
            )
            left_draws = np.random.default_rng([seed, low, high]).binomial(
                draws, left_fraction
            )
            draws, low, high = (
                (left_draws, low, middle)
                if block < middle
                else (draws - left_draws, middle, high)
            )
        return draws

    @pandas_udf("total array<double>, weight array<double>")
    def sample(
        seeds: pd.Series,
        stratum_sizes: pd.Series,
        blocks: pd.Series,
        totals: pd.Series,
        weights: pd.Series,
    ) -> pd.DataFrame:
        sums = []
        for seed, stratum_size, block, *columns in zip(
            seeds, stratum_sizes, blocks, totals, weights
        ):
            seed = int(seed) % 2**64
            resample_ids = np.repeat(
                np.arange(num_resamples), allocate_draws(seed, stratum_size, block)
            )
            sampled_indices = np.random.default_rng([seed, block, block + 1]).integers(
                len(columns[0]), size=len(resample_ids)
            )
            sums.append(
                [
                    np.bincount(resample_ids, values[sampled_indices], num_resamples)
                    for values in columns
                ]
            )
        return pd.DataFrame(sums, columns=["total", "weight"])

    return sample
