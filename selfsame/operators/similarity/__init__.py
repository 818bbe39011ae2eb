"""String similarity joins that avoid an all-pairs comparison."""
