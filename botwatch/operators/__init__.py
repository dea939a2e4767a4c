"""DataFrame operators: profiles, windows, rankings, blacklist resolution,
sessions, quality reports and learned limits.  Each takes and returns
DataFrames and leaves the physical plan to Catalyst."""
