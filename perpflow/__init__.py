"""perpflow: Spark jobs for perpetual-futures exchange data.

The package turns raw exchange and contract records (amounts as scaled
integer text, labels as hex bytes) into typed tables, keeps them current
with batch and streaming upserts, and computes the exchange's reports:
daily statistics, leaderboards, market profit and loss, portfolio curves,
liquidation prices and token distributions.

Layout:

* ``functions`` - column expressions (decoders, day buckets, tiers).
* ``sources``   - table specs, readers, the versioned table store, sinks.
* ``operators`` - reusable DataFrame operators (as-of snapshots, upserts,
  running totals, grids, reshaping).
* ``plans``     - the jobs, one function per report or load.
* ``streaming`` - Structured Streaming versions of the loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
