"""Column expressions. All use built-in Spark functions rather than Python UDFs, so execution stays in the JVM."""
