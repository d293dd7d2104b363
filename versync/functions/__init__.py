"""Column expressions shared by the operators: key comparison, Jalali dates, number words."""
