"""Board reports built from the silver layer.

Reports read silver rather than the fact tables, so a quote is included even if its customer record is missing.
"""
