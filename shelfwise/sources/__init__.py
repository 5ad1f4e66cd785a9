"""Readers for landed responses and stored catalog tables."""

from shelfwise.sources.catalog import Catalog, CatalogStore, scan_catalog
from shelfwise.sources.landed import decode_responses, read_responses, response_status, usable

__all__ = ["Catalog", "CatalogStore", "scan_catalog", "decode_responses", "read_responses",
           "response_status", "usable"]
