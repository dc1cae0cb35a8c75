"""Column expressions for numbers, timestamps, holidays, weather, JSON parsing and error metrics."""
