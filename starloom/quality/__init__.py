"""Data quality audits and repairs for issues that the permissive load would otherwise hide."""
