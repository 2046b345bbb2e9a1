"""Readers for the landed tables and decoders for raw formats."""
