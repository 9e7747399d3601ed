"""Lazy DataFrame operators: validation, reports, series, layout and more."""
