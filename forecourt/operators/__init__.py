"""Generic DataFrame operators: key resolution, top rows per group,
series windows, grouped statistics and data-quality checks.  Each takes
its keys, ordering and parameters as arguments."""
