"""DataFrame operators shared by the metrics. None of them processes an unbounded group in a single task."""
