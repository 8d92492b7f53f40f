"""Readers for the school tables and the raw write feed."""
