"""Models that use a replica's history to predict the workload and runtime of its next merge."""
