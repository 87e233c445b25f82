"""DataFrame transformations. Each processes all jobs at once, independent of sources and sinks."""
