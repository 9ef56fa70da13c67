"""DataFrame-to-DataFrame building blocks of the rating jobs."""
