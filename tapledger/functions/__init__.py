"""Column expressions. All run inside the JVM, under any session time zone or ANSI mode."""
