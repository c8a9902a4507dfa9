"""Column expressions shared by the pipeline. All are built from Spark SQL
built-ins, so they stay inside whole-stage code generation."""
from tarmac.functions.instants import iso_utc_text, parse_instant, utc_date
from tarmac.functions.text import clean_text, sha256_hex, whole_match

__all__ = [
    "clean_text",
    "iso_utc_text",
    "parse_instant",
    "sha256_hex",
    "utc_date",
    "whole_match",
]
