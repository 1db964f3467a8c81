"""Tokenize text with a pretrained byte-level BPE tokenizer and store the token ids."""
