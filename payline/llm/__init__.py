"""Operators for preparing text corpora: extraction, scanning, scoring,
deduplication, decontamination and tokenising. Nothing else in the library
depends on this package."""
