"""Column expressions that run entirely in the JVM and work in both batch and streaming queries."""
