"""Array kernels that run inside Spark tasks on size-limited batches."""
