"""Retail business rules and analyses, implemented as DataFrame transformations."""
