"""DataFrame-to-DataFrame building blocks of the batch and streaming jobs."""
