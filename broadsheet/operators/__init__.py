"""DataFrame transformations: cleaning, profiling, numbering, sampling, features, metrics."""
