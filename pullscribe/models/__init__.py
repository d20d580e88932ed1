"""Models of request volume, post failures and comment templates, trained on the tables."""
