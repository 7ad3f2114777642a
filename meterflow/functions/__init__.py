"""Column-level functions: payload decoding and encoding, tokens, alert text."""
