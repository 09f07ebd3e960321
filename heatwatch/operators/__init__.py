"""DataFrame-to-DataFrame operators over canonical readings and hourly metrics.

Every operator takes and returns lazy DataFrames and processes all sites in
one plan: sites (and years) are grouping, window and join keys, never a
driver-side loop.
"""
