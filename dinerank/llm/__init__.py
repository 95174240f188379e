"""Operators for preparing text corpora: filtering, de-duplication, decontamination, packing."""
