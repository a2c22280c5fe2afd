"""End-to-end jobs with the signature ``plan(spark, data_dir, settings) -> DataFrame``.

A plan reads its inputs from ``<data_dir>/<table>.parquet`` and never modifies them. It writes
stores, topics and reports to the output directory in its ``Settings``. A plan that modifies
the store works on a copy there, making it a safe dry run of the job in ``veilspan.jobs``.
"""
