"""Determine which table partitions a job must overwrite, and with which rows.

Planning does not modify the table. It returns a `TableChange` for `varve.sources` to publish.
"""
