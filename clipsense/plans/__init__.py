"""Query plans: each function takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the input tables (``<root>/<table>.parquet``).
Plans only compose operators; nothing is collected except bounded word lists.
"""
