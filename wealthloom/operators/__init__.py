"""DataFrame transformations.

Operators take the raw source tables, including duplicate rows, and process every portfolio,
cohort and report date in one query plan. Most are lazy. Those that call ``materialize``
eagerly write an intermediate result to the shared directory.
"""
