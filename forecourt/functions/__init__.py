"""Column expressions for text, time and money. All use Spark built-ins, so rows never leave the JVM."""
