"""snapgraph: structural analytics over snapshots of a coin-transfer graph, on Spark.

Every snapshot of the transfer graph (one year or one hour of transfers) is a
directed multigraph.  The library computes, for all snapshots at once and in one
Spark plan each, vertex degrees, PageRank, triangle counts, clustering
coefficients, density, connectivity and the distributions of those metrics, and
it stores them per snapshot so that later jobs can report on them without
recomputing.  The snapshot is a column (``snapshot``), never a driver loop.

Sub-packages:

* ``sources``   - readers and writers: delivered edge files, the consolidated
  tables, the per-snapshot metric store.
* ``functions`` - column expressions (file-name parsing, UTC time parts,
  histogram bins, address normalisation).
* ``operators`` - DataFrame-to-DataFrame graph and table operators.
* ``plans``     - the jobs: compute, report, resume, refresh, and one function
  per named query that reads a folder of tables.
* ``streaming`` - Structured Streaming jobs over the transfer stream.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
