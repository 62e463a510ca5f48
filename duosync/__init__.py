"""duosync: reconcile two copies of a set of tables with Spark DataFrames.

Each table exists on two sides, A and B.  duosync fingerprints the rows of
both copies, classifies every key that differs, resolves the differences under
a per-table policy, builds the new copies of both sides, repairs missing
foreign-key parents, checks the two catalogs for structural drift, reports
row-count gaps and keeps an append-only audit trail.  Every step is a
DataFrame transformation, so Catalyst plans and Spark distributes it.
"""

__version__ = "0.1.0"
