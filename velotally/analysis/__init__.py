"""Read-only reports built on the operators: audits, race analysis, career stats and estimates."""
