"""DataFrame transformations for history tables.

Many eagerly run a small Spark job to count keys or detect hot keys, and choose their plan from
the result. Pass inputs that are cheap to recompute, such as stored tables.
"""
