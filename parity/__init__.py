"""parity: move data between databases on Spark and prove that it arrived intact.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources`` read tables, CSV lines, paged API answers, change topics and logs;
* ``functions`` build column expressions (equality, printing, decoding, binding);
* ``operators`` are the relational jobs (diffs, slices, catalogs, change events,
  statement logs, audit trails, translation caches);
* ``sinks`` write CSV, JSON lines and constrained appends;
* ``streaming`` runs the same operators as Structured Streaming queries;
* ``plans`` wires the operators into complete jobs over a folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
