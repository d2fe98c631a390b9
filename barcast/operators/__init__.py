"""DataFrame-to-DataFrame operators over many price series at once."""
