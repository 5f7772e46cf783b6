"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, ``trips`` holds cleaned trips with silver or gold column names.
Location-level operators also require ``pulocationid`` and ``dolocationid``, which
``ingest.normalize_raw_trips`` and ``cleaning.to_silver`` pass through.
"""
