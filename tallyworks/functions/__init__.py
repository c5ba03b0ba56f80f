"""Column builders. All of them are built-in Spark expressions and run inside the JVM."""
