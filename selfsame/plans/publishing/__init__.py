"""Jobs that write and maintain the customer tables."""
