"""Column expressions for parsing and combining scalar values. All of them run in the JVM."""
