"""Relational operators: quality split, group statistics, filters and profiles."""
