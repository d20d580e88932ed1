"""Column expressions for pull request addresses, strict JSON and timezone-independent arithmetic."""
