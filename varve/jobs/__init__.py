"""Ready-made jobs over a bank's lake of accounts, loans, customers, cards and branches.

A job takes a session and the folder that holds the tables as `<table>.parquet`, and returns its
result with dates as text. One that writes tables also takes `out_dir`.
"""
