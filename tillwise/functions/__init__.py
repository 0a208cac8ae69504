"""Column expressions for money, dates, text and vectors. All are built-in Spark expressions and run in the JVM."""
