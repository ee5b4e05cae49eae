"""Column expressions: native Spark building blocks used by the operators."""
