"""Column expressions for text, amounts and timestamps. All of them run inside the JVM."""
