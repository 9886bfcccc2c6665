"""Named jobs: each public ``name(spark, root)`` reads the extract under ``root``.

Lower-level builders take DataFrames so they compose inside the nightly
refresh without re-reading.
"""

AS_OF = "2025-12-31"
