"""Column expressions. All except the block hash use built-in Spark functions and run in the JVM."""
