"""Identifier and quoting helpers for SQL generated from table specs."""

import hashlib
import re


def to_catalog_identifier(text: str) -> str:
    """Sanitize `text` into an identifier valid in any catalog. Altered names get a hash suffix to avoid collisions."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_]{0,99}", text):
        return text
    slug = re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")[:80]
    return f"{slug}_{hashlib.sha256(text.encode()).hexdigest()[:12]}".lstrip("_")


def quote_name(name: str) -> str:
    """Quote `name` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str | None) -> str:
    """Quote `text` as a SQL string literal. `${` is escaped to prevent Spark's variable substitution."""
    if text is None:
        return "NULL"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
