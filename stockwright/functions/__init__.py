"""Column expressions shared by all jobs. They run inside the JVM."""
