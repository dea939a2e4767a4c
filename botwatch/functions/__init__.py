"""Column expressions shared by the jobs: message repair and parsing,
address checks and time arithmetic.  All are native Spark expressions, so
they run inside whole-stage code generation with no Python per row."""
