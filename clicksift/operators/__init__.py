"""DataFrame operators: features, ordering, segments, fitting and evaluation."""
