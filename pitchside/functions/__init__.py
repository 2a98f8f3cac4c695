"""Column expressions: pure functions from Column to Column, all JVM-side."""
