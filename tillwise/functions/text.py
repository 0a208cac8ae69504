"""Column expressions for names and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat,
    concat_ws,
    lit,
    lower,
    translate,
    trim,
    when,
)


def unicode_lower(text: Column) -> Column:
    """Lowercase text using the Unicode root locale. Plain ``lower`` depends on the executor JVM's locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def default_email(name: str, domain: str) -> Column:
    """Build an address at ``domain`` from the lowercased name, replacing spaces with dots. A null name gives null."""
    return concat(translate(unicode_lower(col(name)), " ", "."), lit(f"@{domain}"))


def normalize_email(email: str) -> Column:
    """Trim surrounding spaces and lowercase an email address so that equivalent addresses compare equal."""
    return unicode_lower(trim(email))


def qualified_name(category: str, name: str) -> Column:
    """Concatenate category and name with a space, skipping nulls. Return null if both are null."""
    return when(coalesce(category, name).isNotNull(), concat_ws(" ", category, name))
