"""Readers and writers: Parquet and CSV tables, reports and stored models."""

from cohortlens.sources.models import SegmentModel, load_published_model, load_saved_model, save_model
from cohortlens.sources.schema_check import check_record_schema, require_record_schema
from cohortlens.sources.tables import read_parquet, read_records, read_records_csv, read_table, table_path

__all__ = [
    "SegmentModel",
    "check_record_schema",
    "load_published_model",
    "load_saved_model",
    "read_parquet",
    "read_records",
    "read_records_csv",
    "read_table",
    "require_record_schema",
    "save_model",
    "table_path",
]
