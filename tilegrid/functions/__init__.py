"""Column expressions for text, colors, grid geometry and markup. All of them run in the JVM."""
