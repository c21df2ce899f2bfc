"""Column expressions: text, dates and calendar months. All of them run inside the JVM."""
