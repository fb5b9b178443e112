"""Decision-tree classification of categorical tables on Spark.

The package loads and validates tables, profiles and cleans them, encodes
categories, draws reproducible splits and samples, rebalances classes, fits
and tunes MLlib decision trees, scores rows with fitted or stored trees,
explains trees as node tables and keeps a queryable store of runs and models.

Layout:

* ``functions``  -- column expressions: seeded draws, value text, impurity.
* ``sources``    -- readers with declared schemas and schema checks.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- multi-step workflows: training, evaluation, tuning.
* ``streaming``  -- Structured Streaming versions of ingest and scoring.
* ``jobs``       -- ready-made jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
