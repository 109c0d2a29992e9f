"""DataFrame transformations for tickets, membership records and member debts."""
