"""End-to-end reports built from the operators: portfolio, summary, timeline, publishing."""
