"""Jobs that cluster customers and records through transitive matches."""
