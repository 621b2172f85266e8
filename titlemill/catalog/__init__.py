"""Catalog business rules and reports, implemented as DataFrame transformations."""
