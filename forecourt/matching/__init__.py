"""Fuzzy matching for the duplicates and misspellings that the warehouse's exact-match rules miss."""
