"""Tokenize texts and conversations and pack them into fixed-length training sequences."""
