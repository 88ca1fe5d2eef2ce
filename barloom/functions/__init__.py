"""Column expressions that run entirely in the JVM and work with any session time zone and ANSI setting."""
