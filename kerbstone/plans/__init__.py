"""Jobs that build inspection reports and analysis-ready tables from a raw release."""
