"""DataFrame-to-DataFrame building blocks of the provider graph jobs."""
