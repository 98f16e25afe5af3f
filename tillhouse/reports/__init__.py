"""Reports over the loaded dimensional models.

Where possible, facts are pre-aggregated by surrogate key before being joined to a dimension. The
joins then process one row per dimension member, regardless of key skew.
"""
