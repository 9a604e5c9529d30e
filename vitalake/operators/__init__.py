"""DataFrame-to-DataFrame operators: cleaning, curation, merging and reports."""
