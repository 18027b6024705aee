"""The named analyses: functions of ``(spark, folder)`` returning a DataFrame.

``folder`` holds ``ratings.parquet``, ``movie_lines.parquet`` and ``rating_lines.parquet``.
"""
