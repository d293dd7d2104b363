"""Set-based operators over versioned source tables, grouped by concern."""
