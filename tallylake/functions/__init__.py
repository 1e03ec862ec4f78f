"""Column expressions. All use Spark built-in functions, so rows are processed entirely in the JVM."""
