"""The study's datasets, each defined as a transformation from input DataFrames to an output DataFrame.

This package only broadcasts tables explicitly when their size is bounded by geography and the date range:
at most 100 two-digit state codes, 100,000 five-digit county codes, or one row per state and day. For tables
that grow with the data, such as those with one row per site, the caller selects the join strategy with
:func:`footfall.operators.joins.hint_lookup_join`, as :class:`footfall.study.Study` does.
"""
