"""Column expressions shared by all plans. They use built-in Spark functions only."""
