"""Column expressions shared by the jobs; all JVM-side except text decoding."""
