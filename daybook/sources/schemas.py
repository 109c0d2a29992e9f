"""Input table schemas. The sheets store money and dates as manually entered strings."""

from collections.abc import Mapping

_ENTRY_CELLS = {
    "description": "string",
    "counterparty": "string",
    "category": "string",
    "entry_type": "string",
    "amount": "string",
    "incurred": "string",
    "invoiced": "string",
    "processed": "string",
    "pay_method": "string",
    "bank_id": "bigint",
}

ENTRY_CELLS = tuple(_ENTRY_CELLS)

# Column names and types, by table.
SCHEMAS = {
    "cash_book": {"entry_id": "bigint", **_ENTRY_CELLS},
    "cash_book_edits": {
        "edit_id": "bigint",
        "entry_id": "bigint",
        "edited_at": "timestamp_ntz",
        "removed": "boolean",
        **_ENTRY_CELLS,
    },
    "bank_statement": {
        "bank_order": "bigint",
        "bank_id": "bigint",
        "txn_date": "string",
        "txn_description": "string",
        "debit": "string",
        "credit": "string",
        "balance": "string",
    },
    "previous_bills": {"member_id": "string", "payment": "string"},
    "members": {
        "member_id": "string",
        "as_of": "string",
        "affiliated": "string",
        "member_no": "string",
        "surname": "string",
        "other_names": "string",
    },
    "ticket_events": {
        "event_id": "bigint",
        "event_status": "int",
        "price": "decimal(18,2)",
        "ticketed": "int",
        "event_name": "string",
        "event_time": "string",
    },
    "event_options": {
        "event_option_id": "bigint",
        "event_id": "bigint",
        "option_price": "decimal(18,2)",
    },
    "purchases": {
        "purchase_id": "bigint",
        "user_id": "string",
        "event_id": "bigint",
        "event_option_id": "bigint",
        "ticket_status": "int",
        "message": "string",
    },
    "deposits": {"deposit_id": "bigint", "description": "string"},
}

# String columns that hold money amounts and day-first dates, by sheet.
MONEY_CELLS = {
    "cash_book": ("amount",),
    "bank_statement": ("debit", "credit", "balance"),
    "previous_bills": ("payment",),
}
DATE_CELLS = {
    "cash_book": ("incurred", "invoiced", "processed"),
    "bank_statement": ("txn_date",),
    "members": ("as_of",),
}

# Mapping from column name to spreadsheet export header, by table.
SHEET_HEADERS = {
    "cash_book": {
        "entry_id": "Row",
        "description": "Description",
        "counterparty": "with",
        "category": "Category",
        "entry_type": "Type",
        "amount": "Amount",
        "incurred": "Incurred",
        "invoiced": "Invoiced",
        "processed": "Processed",
        "pay_method": "By",
        "bank_id": "bank.ID",
    },
    "bank_statement": {
        "bank_order": "bank_order",
        "bank_id": "bank.ID",
        "txn_date": "Transaction.Date",
        "txn_description": "Transaction.Description",
        "debit": "Debit.Amount",
        "credit": "Credit.Amount",
        "balance": "Balance",
    },
    "previous_bills": {"member_id": "crsid", "payment": "Payment"},
    "members": {
        "member_id": "crsid",
        "as_of": "as.of",
        "affiliated": "Affiliated",
        "member_no": "Member.No",
        "surname": "Surname",
        "other_names": "Other.names",
    },
}

# Table and column names in the ticketing database, where they differ from those used here.
DATABASE_TABLES = {"ticket_events": "events"}
DATABASE_COLUMNS = {
    "ticket_events": {
        "id": "event_id",
        "status": "event_status",
        "name": "event_name",
        "time": "event_time",
    },
    "event_options": {"id": "event_option_id"},
    "purchases": {"id": "purchase_id", "suid": "user_id", "status": "ticket_status"},
    "deposits": {"id": "deposit_id"},
}


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )
