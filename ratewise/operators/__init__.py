"""DataFrame-level operators: ``DataFrame -> DataFrame`` transformations and reports."""
