"""Jobs that evaluate match rules and models, or learn them from the data."""
