"""Data cleaning and quality checks for the hit and visit logs."""
