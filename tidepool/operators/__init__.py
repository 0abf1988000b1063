"""DataFrame operators: event flattening, keyed writes and ledger transitions."""
