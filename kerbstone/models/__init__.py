"""Statistical models of severity, missing values, trends and text."""
