"""Column expressions for text fields: years, tokens, hashtags and log times."""
