"""panelforge: statistical indicator panels on Spark.

Wide statistical extracts (one column per year) are landed, turned into long
observations, pivoted into one row per geography and year, joined into marts,
stored by full replacement or by idempotent merge, and analysed -- all as
Spark DataFrame plans, so the same code runs on a laptop and on a cluster.

Package layout:

* ``functions``  -- column expressions and period-label rules.
* ``operators``  -- general DataFrame -> DataFrame operators (reshape, pivot,
  align, sort, checks).
* ``sources``    -- reading extracts, landing them, and table sinks
  (replace, partitioned, clustered, merge).
* ``plans``      -- the dataset specs, declared schemas and the models built
  from the operators (load, staging, marts, analyses, reports).
* ``jobs``       -- runnable jobs over a folder of delivered extracts.
* ``series``     -- statistics of single series: missing years, breaks, regressions.
* ``streaming``  -- the continuously maintained hours panel.
"""

__version__ = "0.1.0"
