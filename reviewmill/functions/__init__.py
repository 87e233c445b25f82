"""Column expressions for text cleaning, strict JSON and timestamps. All of them run in the JVM."""
