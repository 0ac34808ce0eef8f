"""Storage layer: partitioned folders, their journals, versioned tables and catalog tables."""
