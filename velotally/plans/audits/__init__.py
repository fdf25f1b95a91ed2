"""Data quality queries for sheets and stored records."""
