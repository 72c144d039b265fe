"""Column expressions and small Arrow kernels that run on executors."""
