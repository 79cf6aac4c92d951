"""Shared column expressions. All use built-in Spark functions and are evaluated in the JVM."""
