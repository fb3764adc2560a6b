"""Column expressions and their helpers; none of them starts a job."""
