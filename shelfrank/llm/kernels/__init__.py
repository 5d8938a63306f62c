"""Compute kernels that run on size-bounded Arrow batches within tasks. Spark partitions, joins and sorts the input."""
