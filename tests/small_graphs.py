"""Small graphs with known answers, loaded together so that ids overlap across snapshots."""

from __future__ import annotations

from fractions import Fraction as Fr

GRAPHS = {
    "cycle": [(1, 2), (2, 3), (3, 1)],
    "paw": [(1, 2), (2, 3), (3, 1), (3, 4)],
    "mutual": [(1, 2), (2, 1), (2, 3), (3, 2), (1, 3), (3, 1)],
    "messy": [(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 3), (3, 4), (5, 5)],
    "star": [(1, 2), (1, 3), (1, 4)],
    "k4": [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)],
    "pair": [(1, 2)],
    "loop": [(1, 1)],
}

# Per graph, in vertex-id order: in, out, triangles, capacity, lcc.
VERTEX = {
    "cycle": ([1, 1, 1], [1, 1, 1], [1, 1, 1], [1, 1, 1], [1, 1, 1]),
    "paw": ([1, 1, 1, 1], [1, 1, 2, 0], [1, 1, 1, 0], [1, 1, 3, 0], [1, 1, Fr(1, 3), 0]),
    "mutual": ([2, 2, 2], [2, 2, 2], [1, 1, 1], [6, 6, 6], [Fr(1, 6)] * 3),
    "messy": (
        [2, 2, 2, 1, 1],
        [2, 2, 3, 0, 1],
        [1, 1, 1, 0, 0],
        [6, 6, 10, 0, 1],
        [Fr(1, 6), Fr(1, 6), Fr(1, 10), 0, 0],
    ),
    "star": ([0, 1, 1, 1], [3, 0, 0, 0], [0, 0, 0, 0], [3, 0, 0, 0], [0, 0, 0, 0]),
    "k4": ([0, 1, 2, 3], [3, 2, 1, 0], [3, 3, 3, 3], [3, 3, 3, 3], [1, 1, 1, 1]),
    "pair": ([0, 1], [1, 0], [0, 0], [0, 0], [0, 0]),
    "loop": ([1], [1], [0], [1], [0]),
}

# global_cc, average_cc, density
SUMMARY = {
    "cycle": (1, 1, Fr(1, 2)),
    "paw": (Fr(3, 5), Fr(7, 12), Fr(1, 3)),
    "mutual": (Fr(1, 6), Fr(1, 6), 1),
    "messy": (Fr(3, 23), Fr(13, 150), Fr(2, 5)),
    "star": (0, 0, Fr(1, 4)),
    "k4": (1, 1, Fr(1, 2)),
    "pair": (None, 0, Fr(1, 2)),
    "loop": (0, 0, None),
}

PAGERANK = {
    "cycle": [1.0, 1.0, 1.0],
    "paw": [0.863181, 1.044727, 1.228911, 0.863181],
    "mutual": [1.0, 1.0, 1.0],
    "messy": [0.949278, 1.034818, 0.949278, 0.509481, 1.557145],
    "star": [0.824742, 1.058419, 1.058419, 1.058419],
    "k4": [0.533670, 0.684876, 0.975949, 1.805505],
    "pair": [0.701754, 1.298246],
    "loop": [1.0],
}


def edge_rows(names=None):
    rows = []
    for name, edges in GRAPHS.items():
        if names and name not in names:
            continue
        rows.extend((name, int(s), int(d), 100, 1.0) for s, d in edges)
    return rows


def edges_df(spark, names=None):
    return spark.createDataFrame(
        edge_rows(names), "snapshot string, src bigint, dst bigint, value_satoshi bigint, value_usd double"
    )
