"""Named jobs over a folder of raw tables.

Each public function takes ``(spark, bronze_dir)`` and returns a DataFrame;
keyword parameters carry the run date and other knobs.  ``bronze_dir`` is a
folder holding ``bronze_customers``, ``bronze_accounts`` and
``bronze_transactions`` as Parquet.
"""
