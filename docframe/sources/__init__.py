"""Reading and writing record collections and fetched JSON payloads."""

from docframe.sources.collections import Collection, WriteReport
from docframe.sources.json_files import read_flat_site_documents, read_site_documents, read_site_files, write_site_documents
from docframe.sources.payloads import (
    ACTIVITY_KEYS,
    classify_site_payloads,
    decode_activity_payloads,
    check_activity_payloads,
    parse_site_payloads,
    site_field_counts,
    site_field_damage,
)

__all__ = [
    "ACTIVITY_KEYS",
    "Collection",
    "WriteReport",
    "classify_site_payloads",
    "decode_activity_payloads",
    "check_activity_payloads",
    "parse_site_payloads",
    "read_flat_site_documents",
    "read_site_documents",
    "read_site_files",
    "site_field_counts",
    "site_field_damage",
    "write_site_documents",
]
