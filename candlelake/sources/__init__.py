"""Table readers, venue specs, payload decoding and raw landing."""
