"""Column expressions over post text and envelopes; all run inside the JVM."""
