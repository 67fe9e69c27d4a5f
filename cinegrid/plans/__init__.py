"""Jobs: each reads the landed tables under a root folder and returns a DataFrame.

A job that the catalog process runs for real also writes its stage output
(partitioned by day, replacing the days it covers) into a fresh folder under
the cluster's shared folder and returns what it reads back.
"""
