"""Column expressions built only from native Spark functions, so they all run inside the JVM."""
