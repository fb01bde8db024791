"""snapmart: daily market-snapshot analytics on Spark.

The library turns landed price snapshots of a crypto-asset API into a clean,
versioned history and a set of reporting tables, and checks those tables
against declarative data-quality rules. Every job is a composition of
DataFrame functions, so Catalyst plans the whole chain and the same code runs
on a laptop session or a large cluster.

Layout:

* ``functions``  column expressions: text casts, exact decimal arithmetic, labels
* ``operators``  reusable DataFrame operators: keep-latest, shares, checks, ...
* ``sources``    readers: warehouse tables, landed API responses, partitions
* ``sinks``      writers: partition overwrite, history append, model publishing
* ``plans``      the jobs and marts, each a function of DataFrames
* ``streaming``  the same jobs kept current from a stream of appended rows
* ``queries``    every job bound to a directory of input tables
* ``plans.building_blocks``  each operator applied on its own to the tables
* ``session``    session settings for large runs

``python -m snapmart --list`` lists the queries; ``python -m snapmart QUERY
TABLES_DIR`` runs one.
"""

__version__ = "0.1.0"
