"""Operators for preparing training text: fingerprints, filters, de-duplication, mixing, tokens, search, archives."""
