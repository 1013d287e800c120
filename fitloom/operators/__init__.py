"""DataFrame-in, DataFrame-out operators for profiling, splitting, features, images and evaluation."""
