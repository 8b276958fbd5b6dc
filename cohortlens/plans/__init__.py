"""Jobs and reports: each public function takes ``(spark, data_dir, ...)`` and
returns a DataFrame, reading the record, intake and model tables of
``data_dir``."""
