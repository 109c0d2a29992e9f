"""DataFrame transformations for cash book and bank statement ledgers, checks and reports.

Parameter names indicate the expected input:

``cash_book``, ``statement``
    the two source sheets, as raw strings or already typed;
``entries``
    the typed cash book, from ``ledger.prepare_entries``;
``bank``
    the typed statement, from ``ledger.prepare_bank``;
``ledger``
    the annual ledger with its three date columns, from ``ledger.prepare_ledger``;
``condensed``
    that ledger aggregated by category and day, from ``ledger.aggregate_ledger``;
``transfers``
    the two-date ledger, from ``two_date.prepare_transfers``.
"""
