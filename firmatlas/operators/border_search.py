"""Executor-side search of the town adjacency graph, vectorized over a batch of activities.

This module has no firmatlas imports and is shipped with its tasks, so executors do not need the package installed.
"""

import numpy as np
import pyarrow as pa


def nearest_providers(providers: pa.Table, graph: pa.Table) -> pa.Table:
    """Find the nearest provider and its distance in ``hops`` per activity and town, breaking ties by lowest town key.

    ``graph`` has one row per town, with a null ``neighbour_key``, and one per edge. State is stored in flattened
    (activity, town) arrays. The search is a multi-source BFS, so it traverses each edge once per activity.
    """
    towns = np.unique(graph["town_key"])
    edges = graph.drop_null().sort_by("town_key")
    edge_offsets = np.append(
        np.searchsorted(edges["town_key"].to_numpy(), towns), len(edges)
    )
    edge_targets = np.searchsorted(towns, edges["neighbour_key"].to_numpy())
    activities, activity_idx = np.unique(providers["activity_key"], return_inverse=True)
    hops, nearest = np.full(
        (2, len(activities) * len(towns)), [[-1], [np.iinfo(np.int32).max]], np.int32
    )

    frontier = activity_idx * len(towns) + np.searchsorted(
        towns, providers["town_key"].to_numpy()
    )
    depth = 0
    nearest[frontier] = providers["town_key"].to_numpy()
    while len(frontier):
        hops[frontier], depth = depth, depth + 1
        town_idx = frontier % len(towns)
        degrees = np.diff(edge_offsets)[town_idx]
        edge_idx = np.arange(degrees.sum()) + np.repeat(
            edge_offsets[town_idx] - np.cumsum(degrees) + degrees, degrees
        )
        neighbours = np.repeat(frontier - town_idx, degrees) + edge_targets[edge_idx]
        is_unvisited = hops[neighbours] < 0
        np.minimum.at(
            nearest,
            neighbours[is_unvisited],
            np.repeat(nearest[frontier], degrees)[is_unvisited],
        )
        frontier = np.unique(neighbours[is_unvisited])
    return pa.table(
        {
            "activity_key": np.repeat(activities, len(towns)),
            "town_key": np.tile(towns, len(activities)),
            "hops": pa.array(hops, mask=hops < 0),
            "nearest_town_key": pa.array(nearest, mask=hops < 0),
        }
    )
