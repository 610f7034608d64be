"""Column-expression helpers (parsing, dates, rounding); all JVM-side built-ins."""
