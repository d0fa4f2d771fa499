"""Column expressions shared by the jobs: lenient casts, money sums, formats."""
