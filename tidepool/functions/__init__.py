"""Column expressions: payload identity, names, dates and times, JSON documents."""
