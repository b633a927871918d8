"""The banking pipeline: Silver and Gold models, reports, checks, publishing and queries."""
