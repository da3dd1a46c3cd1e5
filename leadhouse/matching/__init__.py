"""Record matching: customer deduplication, repeat enquiry detection and buyer-seller matching."""
