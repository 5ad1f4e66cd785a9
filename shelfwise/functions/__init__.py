"""Column expressions shared by the operators: namespaced ids and label slugs."""

from shelfwise.functions.keys import native_id, namespaced, site_of
from shelfwise.functions.slugs import ascii_slug, slug_column

__all__ = ["native_id", "namespaced", "site_of", "ascii_slug", "slug_column"]
