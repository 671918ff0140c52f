"""Column expressions for amounts, times and JSON documents. All of them run inside the JVM."""
