"""Jobs that track changes to customers and logins over time."""
