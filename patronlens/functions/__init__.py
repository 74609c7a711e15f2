"""Column expressions for parsing, scoring and segmentation rules. All run inside the JVM."""
