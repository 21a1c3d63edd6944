"""Exact k-nearest-neighbour search for a few seed points in a dataset of any size."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmbook.frames import create_empty_df, union_all
from firmbook.operators.numbering import top_per_group
from firmbook.storage.workspace import Scratch

# Seeds are serialised into every task's closure, so limit how many are searched per scan.
SEEDS_PER_SCAN = 10_000

_RESULT_SCHEMA = "seed string, position int, neighbour string, distance double"


def nearest_neighbours(
    points: DataFrame, seeds: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Find the `k` nearest neighbours of each seed, excluding the seed itself.

    Both inputs must have a unique string `key` and the feature columns. The result has `seed`,
    `position`, `neighbour` and Euclidean `distance`. Ties are broken by the smallest key.

    The points are scanned once per chunk of seeds and are not shuffled: each Arrow batch emits
    only its top candidates per seed.
    """
    scratch = Scratch(points.sparkSession, "neighbours")
    seed_rows = map(tuple, scratch.save(seeds.select(key, *features)).toLocalIterator())
    results = [
        scratch.save(_brute_force_search(points, chunk, key, features, k))
        for chunk in batched(seed_rows, SEEDS_PER_SCAN)
    ]
    scratch.keep_only(*results)
    return union_all([create_empty_df(points.sparkSession, _RESULT_SCHEMA), *results])


def _brute_force_search(
    points: DataFrame, seeds: Sequence[tuple], key: str, features: Sequence[str], k: int
) -> DataFrame:
    def find_batch_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(key)
            coordinates = np.array(
                [sorted_batch[feature].to_numpy() for feature in features]
            )
            limit = min(k + 1, len(sorted_batch))
            for seed, *seed_vector in seeds if limit else ():
                distances = np.linalg.norm(
                    coordinates - np.array(seed_vector)[:, None], axis=0
                )
                indices = np.flatnonzero(
                    distances <= np.partition(distances, limit - 1)[limit - 1]
                )
                top_indices = indices[
                    np.argsort(distances[indices], kind="stable")[:limit]
                ]
                yield pa.record_batch(
                    [
                        [seed] * limit,
                        sorted_batch[key].take(top_indices),
                        distances[top_indices],
                    ],
                    names=["seed", "neighbour", "distance"],
                )

    candidates = points.select(key, *features).mapInArrow(
        find_batch_candidates, "seed string, neighbour string, distance double"
    )
    neighbours = candidates.filter("seed != neighbour")
    ranked = top_per_group(neighbours, ["seed"], "distance, neighbour", k, "position")
    return ranked.select("seed", "position", "neighbour", "distance")
