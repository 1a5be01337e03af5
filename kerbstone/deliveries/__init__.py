"""Jobs that process multiple delivery folders of CSV files, where each file has its own header."""
