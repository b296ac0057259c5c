"""lampworks: leaderboard aggregation jobs on Spark.

Catalog merging, hash-registry upkeep, survivorship, majority votes, ladder
grades and reports, as DataFrame operators and jobs.
"""
