"""Packing tokenised documents into fixed-length training sequences."""
