"""Column expressions for money, dates and text. All are Spark built-ins, evaluated in the JVM."""
