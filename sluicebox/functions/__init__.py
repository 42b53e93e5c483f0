"""Column expressions that use only built-in Spark SQL functions and run in the JVM."""
