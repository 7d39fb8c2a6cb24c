"""Column expressions shared by the operators. All use built-in Spark functions and run in the JVM."""
