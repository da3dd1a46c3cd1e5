"""Lead change history, reconstructed from the row versions retained in the source."""
