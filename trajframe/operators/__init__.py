"""Operators: DataFrame-to-DataFrame functions over the atom table."""
