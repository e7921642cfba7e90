"""onboardkit: onboarding and A/B experiment analytics on Spark.

The package turns three raw extracts of a payments product (onboarding
records, a user dimension and the transaction log) into a per-user metrics
table -- resolved customer segment, experiment arm, drop, activation, setup
and a computed 30-day usage habit -- and reports funnel, segment, experiment,
cohort and data-quality views of it.

Layout:

* ``functions``  -- Column-level building blocks (date parsing, arms, rates,
  statistics).
* ``sources``    -- readers and writers for the raw extracts and the stored
  metrics table.
* ``operators``  -- DataFrame -> DataFrame steps (dedupe, votes, habit,
  reports, audits, cohorts, approximations, incremental upkeep).
* ``plans``      -- end-to-end jobs taking ``(spark, base_dir)``.
* ``streaming``  -- Structured Streaming jobs over the transaction log.
"""

__version__ = "0.1.0"
