"""Column expressions: pure, JVM-side building blocks used inside select/withColumns."""
