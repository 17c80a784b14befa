"""Column expressions for names, times, file names and JSON text. All of them run in the JVM."""
