"""DataFrame-to-DataFrame operators; each works on batch tables and, where noted, streams."""
