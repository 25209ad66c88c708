"""Generic DataFrame operators: data-quality checks and column profiling."""
