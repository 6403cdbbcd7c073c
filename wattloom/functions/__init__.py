"""Column-to-column expressions that are evaluated natively in the JVM."""
