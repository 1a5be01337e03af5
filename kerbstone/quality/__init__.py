"""Data quality reports that trace inspection findings to rows, columns and data providers."""
