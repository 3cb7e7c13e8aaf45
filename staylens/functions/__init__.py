"""Column expressions over raw listing and review fields."""
