"""Column -> Column text steps and array/vector helpers."""
