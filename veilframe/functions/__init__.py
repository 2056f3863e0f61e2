"""Column expressions for declared types, seeds, random values and defaults. All run inside the JVM."""
