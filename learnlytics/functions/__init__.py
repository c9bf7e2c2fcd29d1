"""Scalar column functions; all JVM-side built-in expressions."""
