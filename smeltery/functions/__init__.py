"""Column expressions for text, timestamps, money and JSON. All run natively in the JVM."""
