"""Named jobs over a folder of landed tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet table per name (``raw_listings.parquet``, ...).  The jobs
only build plans; nothing is collected to the driver.
"""
