"""Small edge-case datasets for each job's rules, with manually calculated expected results.

All people, payees and card barcodes are synthetic. In the tables, an empty cell represents
null and a leading or trailing underscore represents a space.
"""

import re
from typing import NamedTuple

MONEY, TOTAL = "decimal(18,2)", "decimal(28,2)"


class RuleCase(NamedTuple):
    """Input tables keyed by table name, and the expected schema and rows keyed by job name."""

    tables: dict[str, str]
    results: dict[str, tuple[str, str]]


def cells(table: str) -> list[list[str | None]]:
    """Parse a pipe-delimited table, one row per line, into rows of cells."""
    rows = [line.split("|") for line in table.strip().splitlines()]
    return [
        [re.sub("^_|_$", " ", cell.strip()) or None for cell in row] for row in rows
    ]


def format_typed_columns(data_type: str, names: str) -> str:
    """Return a DDL schema fragment that gives each space-separated column the same type."""
    return ", ".join(f"{name} {data_type}" for name in names.split())


_INACTIVE_MONTH_ROWS = "\n".join(
    f"{2013 + (6 + n) // 12}-{(6 + n) % 12 + 1:02}-01 | 0 | 0 | 0"
    for n in range(48)
    if n != 24
)

BOOKKEEPING_CASE = RuleCase(
    {
        "cash_book": """
            entry_id | category | entry_type | amount | incurred | invoiced | processed | pay_method | bank_id
            1 | Bar        | income      | £100  | 1/7/2015 | 2/7/15 | 3 Jul 2015 | cheque | 1
            2 |            | expenditure | 30    |          | 31/7/2015 |         | cash   |
            3 | Accounting | income      | -5.00 |          |        | 9/8/2015   | Cash   | 2
            4 | Bar        | memo        | 8     | tbc      |        |            | Cash   |
        """,
        "bank_statement": """
            bank_order | bank_id | txn_date | debit | credit | balance
            10 | 1 | 30/6/2015 |    | 60 | 60
            20 | 1 | 2/8/2015  |    | 40 | 100
            30 | 3 | 1/7/2015  | 110|    | -10
            40 |   | 5/8/2015  | 5  |    |
            50 | 3 |           |    | 7  | -20
            60 |   | 6/8/2015  |    | 19 | 0
            70 | 4 | 7/8/2015  | 1  |    | -1
        """,
    },
    {
        "typed_cash_book": (
            f"entry_id bigint, {format_typed_columns('string', 'description counterparty category entry_type')},"
            f"amount {MONEY}, {format_typed_columns('date', 'incurred invoiced processed')}, pay_method string,"
            f"bank_id bigint, delta {MONEY}, paid boolean, arose date, handled date",
            """
            1|||Bar|income|100|2015-07-01|2015-07-02|2015-07-03|cheque|1|100|true|2015-07-01|2015-07-03
            2||||expenditure|30||2015-07-31||cash||-30|true|2015-07-31|2015-07-31
            3|||Accounting|income|-5|||2015-08-09|Cash|2|-5|true|2015-08-09|2015-08-09
            4|||Bar|memo|8||||Cash||0|false||
            """,
        ),
        "last_bank_dates": (
            "bank_id bigint, bank_date date",
            "1|2015-08-02\n3|\n4|2015-08-07",
        ),
        "bank_id_totals": (
            f"bank_id bigint, {format_typed_columns(TOTAL, 'account_transaction bank_transaction')}",
            "1|100|100\n2|-5|\n3||-103\n4||-1",
        ),
        "bank_records_report": (
            "line_no bigint, bank_id bigint, txn_date date, txn_description string,"
            + format_typed_columns(MONEY, "balance account_gain"),
            """
            1 | 1 | 2015-08-02 | | 100 | 40
            2 | 3 | 2015-07-01 | | -10 | -110
            3 |   | 2015-08-05 | |     | -5
            4 |   | 2015-08-06 | | 0   | 19
            5 | 4 | 2015-08-07 | | -1  | -1
            """,
        ),
        "monthly_bank_bridge": (
            "month_start date,"
            + format_typed_columns(
                TOTAL,
                "bank_movement unlinked unknown_id linked book_payments unexplained",
            ),
            """
            2015-06-01 | 60   | 0  | 0    | 60 | 0  | 60
            2015-07-01 | -110 | 0  | -110 | 0  | 0  | 0
            2015-08-01 | 53   | 14 | -1   | 40 | 95 | -55
            """,
        ),
        "statement_continuity_check": (
            f"bank_order bigint, previous_order bigint, txn_date date, balance {MONEY},"
            + format_typed_columns(TOTAL, "expected_balance difference"),
            "60 | 50 | 2015-08-06 | 0 | -1 | 1",
        ),
        "overdraft_spells": (
            f"{format_typed_columns('bigint', 'first_order last_order line_count')}, lowest_balance {MONEY},"
            "started date, ended date",
            "30 | 50 | 2 | -20 | 2015-07-01 | 2015-08-06 \n 70 | 70 | 1 | -1 | 2015-08-07 |",
        ),
        "monthly_cash_flow": (
            f"start date, {format_typed_columns(TOTAL, 'income expenditure net')}",
            f"2015-07-01 | 100 | 30 | 70 \n {_INACTIVE_MONTH_ROWS}",
        ),
    },
)

TERM_BILLS_CASE = RuleCase(
    {
        "cash_book": """
            entry_id | description | entry_type | amount | invoiced | processed | pay_method | bank_id
            1 | College Charges for A Term  | income | 50 |          | 1/1/2016  | transfer | 1
            2 | College Charges for B Term  | income | 70 |          | 1/3/2016  | other    |
            3 | College Charges for C Term. | income | 9  |          | 1/5/2016  | cash     |
            4 | College Charges for D Term  | income | 1  |          |           |          |
            5 |                             | income | 11 |          | 5/1/2016  | bill     |
            6 |                             | income | 12 |          | 1/3/2016  | bill     |
            7 |                             | income | 13 |          | 2/3/2016  | bill     |
            8 |                             | income | -4 | 1/4/2016 | 2/4/2016  | cash     |
            9 | College Charges for E Term  | income | 6  |          | 1/12/2015 | transfer | 2
        """,
        "bank_statement": "bank_order|bank_id|txn_date \n 1|1|5/1/2016 \n 2|1|9/1/2016 \n 3|2|",
    },
    {
        "term_bill_dates": (
            "bill_date date",
            "2015-12-01\n2016-01-05\n2016-01-09\n2016-03-01",
        ),
        "term_bill_reconciliation": (
            f"bill_date date, bill_entries bigint, bill_total {TOTAL}, charged_entries bigint,"
            + format_typed_columns(TOTAL, "charged_total difference"),
            """
            2015-12-01 | 1 | 6  | 0 | 0  | 6
            2016-01-05 | 0 | 0  | 0 | 0  | 0
            2016-01-09 | 1 | 50 | 1 | 11 | 39
            2016-03-01 | 1 | 70 | 1 | 12 | 58
                       | 0 | 0  | 1 | 13 | -13
            """,
        ),
        "ledger_rule_differences": (
            f"entry_id bigint, delta {MONEY}, two_date_delta {TOTAL},"
            f"{format_typed_columns('date', 'accounting_date incurred payment_date transferred')},"
            + format_typed_columns(
                "boolean", "value_differs incurred_differs transfer_differs"
            ),
            """
            1 | 50 | 100 | 2016-01-01 | 2016-01-01 | 2016-01-09 | 2016-01-01 | true  | false | true
            5 | 11 | 11  | 2016-01-05 | 2016-01-05 | 2016-01-05 | 2016-01-09 | false | false | true
            7 | 13 | 13  | 2016-03-02 | 2016-03-02 | 2016-03-02 |            | false | false | true
            8 | -4 | 4   | 2016-04-01 | 2016-04-02 | 2016-04-02 | 2016-04-02 | true  | true  | false
            """,
        ),
    },
)

YEARS_AND_EDITS_CASE = RuleCase(
    {
        "cash_book": """
            entry_id | category | entry_type | amount | incurred | processed | pay_method
            1 | Bar        | income      | 10  | 30/6/2015 | 1/7/2015  | cash
            2 | Bar        | expenditure | 4   | 1/7/2015  | 29/6/2015 | cash
            3 |            | income      | tbc | 1/1/2016  | 9/1/2016  | cash
            4 | Accounting | income      | 99  | 1/1/2016  | 4/1/2016  | cash
            5 | Bar        | income      | 1   | 1/7/2017  |           |
        """,
        "cash_book_edits": """
            edit_id | entry_id | edited_at | removed | category | entry_type | amount | incurred
            2 | 5 | 2017-08-01 | false | Bar | income | 3 | 1/7/2017
            1 | 5 | 2017-08-02 | false | Bar | income | 3 | 1/7/2015
            1 | 5 | 2017-08-02 | false | Bar | income | 3 | 1/7/2015
            3 | 6 | 2017-08-01 | false | Tea |        |   |
            4 | 6 | 2017-08-01 | true  | Bar |        |   |
        """,
    },
    {
        "multi_year_category_accounts": (
            "level string, fiscal_year int, category string, entries bigint,"
            + format_typed_columns(TOTAL, "income expenditure net prior_net"),
            """
            category | 2014 | Bar | 1 | 10 | 0 | 10 |
            category | 2015 | Bar | 1 | 0  | 4 | -4 | 10
            category | 2015 |     | 1 | 0  | 0 | 0  |
            category | 2017 | Bar | 1 | 1  | 0 | 1  |
            year     | 2014 |     | 1 | 10 | 0 | 10 |
            year     | 2015 |     | 2 | 0  | 4 | -4 | 10
            year     | 2017 |     | 1 | 1  | 0 | 1  |
            all      |      |     | 4 | 11 | 4 | 7  |
            """,
        ),
        "monthly_category_crosstab": (
            "fiscal_year int, category string,"
            + format_typed_columns(
                TOTAL, "net_jul net_aug net_sep net_oct net_nov net_dec net_jan net_feb"
            )
            + f", {format_typed_columns(TOTAL, 'net_mar net_apr net_may net_jun net_year')}",
            """
            2014 | Bar |  0|0|0|0|0|0|0|0|0|0|0|10 | 10
            2015 | Bar | -4|0|0|0|0|0|0|0|0|0|0|0  | -4
            2015 |     |  0|0|0|0|0|0|0|0|0|0|0|0  | 0
            2017 | Bar |  1|0|0|0|0|0|0|0|0|0|0|0  | 1
            """,
        ),
        "settlement_lag_percentiles": (
            "fiscal_year int, pay_method string, entries bigint, mean_days double,"
            + format_typed_columns("int", "p50_days p90_days p99_days"),
            "2014 | cash | 1 | 1 | 1 | 1 | 1 \n 2015 | cash | 3 | 3 | 3 | 8 | 8",
        ),
        "restated_accounts": (
            f"fiscal_year int, category string, {format_typed_columns(TOTAL, 'income_before income_after')},"
            + format_typed_columns(
                TOTAL, "expenditure_before expenditure_after net_change"
            ),
            "2015 | Bar | 0 | 3 | 4 | 4 | 3 \n 2017 | Bar | 1 | 0 | 0 | 0 | -1",
        ),
        "cash_book_audit_trail": (
            "edit_id bigint, entry_id bigint, edited_at timestamp_ntz,"
            + format_typed_columns("string", "action column_name old_value new_value"),
            """
            2 | 5 | 2017-08-01 | changed | amount   | 1        | 3
            1 | 5 | 2017-08-02 | changed | incurred | 1/7/2017 | 1/7/2015
            3 | 6 | 2017-08-01 | added   | category |          | Tea
            4 | 6 | 2017-08-01 | removed | category | Tea      |
            """,
        ),
        "general_journal_run": (
            "fiscal_year int, account string, category string, postings bigint,"
            + format_typed_columns(TOTAL, "opening debits credits closing"),
            """
            2014 | result     | Bar        | 1 | 0   | 0   | 10  | -10
            2014 | open_items |            | 2 | 0   | 14  | 0   | 14
            2014 | in_transit |            | 2 | 0   | 4   | 4   | 0
            2014 | cash       |            | 1 | 0   | 0   | 4   | -4
            2015 | result     | Bar        | 1 | -10 | 4   | 0   | -6
            2015 | result     | Accounting | 1 | 0   | 0   | 99  | -99
            2015 | open_items |            | 4 | 14  | 99  | 113 | 0
            2015 | in_transit |            | 4 | 0   | 109 | 109 | 0
            2015 | cash       |            | 2 | -4  | 109 | 0   | 105
            2017 | result     | Bar        | 1 | -6  | 0   | 1   | -7
            2017 | open_items |            | 1 | 0   | 1   | 0   | 1
            """,
        ),
    },
)

_TWELVE_PAYER_ROWS = "\n".join(
    f"{n}|{chr(65 + n)}|Bar|income|5|1/1/2016" for n in range(12)
)

RANKED_PAYERS_CASE = RuleCase(
    {"cash_book": f"""
            entry_id | counterparty | category | entry_type | amount | incurred
            {_TWELVE_PAYER_ROWS}
            20 | L |            | income | 40  | 1/1/2016
            21 | L | Bar        | income | -2  | 1/1/2016
            22 | K | Accounting | income | 500 | 1/1/2016
            23 |   | Bar        | income | 500 | 1/1/2016
        """},
    {
        "top_counterparties": (
            "fiscal_year int, side string, position int, counterparty string, entries bigint,"
            f"total {TOTAL}, share double",
            "2015|expenditure|1|L|1|2|1 \n 2015|income|1|L|2|45|0.45 \n"
            + "\n".join(
                f"2015|income|{n}|{name}|1|5|0.05"
                for n, name in enumerate("ABCDEFGHI", 2)
            ),
        )
    },
)

DUPLICATES_AND_REFUNDS_CASE = RuleCase(
    {
        "cash_book": """
            entry_id | counterparty | entry_type | amount | processed
            1  | Ash  | income | 5  | 1/1/2016
            2  | ASH_ | income | 5  | 8/1/2016
            3  | Ash  | income | 5  | 16/1/2016
            4  | Ash  | income | 5  | 16/1/2016
            5  | Ash  | income | -5 | 15/4/2016
            6  | Ash  | memo   | -5 | 15/4/2016
            7  | ASH_ | income | -5 | 8/4/2016
            8  | Elm  | income | 9  | 1/11/2015
            9  | Elm  | income | 9  | 1/12/2015
            10 | Elm  | income | 9  | 1/1/2016
            11 | Elm  | income | 9  | 20/1/2016
            12 | Elm  | income | 9  | 1/2/2016
            13 | Elm  | income | 9  | 1/4/2016
            14 | Elm  | income | 9  | 1/5/2016
            15 | Elm  | income | 9  | 1/6/2016
        """,
        "bank_statement": """
            bank_order | bank_id | txn_date | credit
            1 |   | 8/1/2016  | 5
            2 |   | 23/1/2016 | 5
            3 |   | 24/1/2016 | 5
            4 | 1 | 8/1/2016  | 5
            5 |   | 8/1/2016  | 0
        """,
    },
    {
        "duplicate_entries": (
            f"entry_id bigint, previous_entry_id bigint, accounting_date date, delta {MONEY},"
            "days_apart int",
            "2|1|2016-01-08|5|7 \n 4|3|2016-01-16|5|0 \n 5|7|2016-04-15|-5|7",
        ),
        "refund_origins": (
            f"entry_id bigint, amount {MONEY}, origin_entry_id bigint, days_after int",
            "5 | -5 | 4 | 90 \n 6 | -5 | | \n 7 | -5 | |",
        ),
        "recurring_payments": (
            f"counterparty string, delta {MONEY}, first_month date, last_month date, months int,"
            "entries bigint",
            "Elm | 9 | 2015-11-01 | 2016-02-01 | 4 | 5",
        ),
        "bank_match_suggestions": (
            f"bank_order bigint, txn_date date, account_gain {MONEY}, candidates bigint,"
            "entry_id bigint, gap_days int",
            "1|2016-01-08|5|2|2|0 \n 2|2016-01-23|5|2|3|7 \n 3|2016-01-24|5|0||",
        ),
    },
)

LARGE_AMOUNTS_CASE = RuleCase(
    {"cash_book": """
            entry_id | entry_type | amount | incurred
            1 | income      | 100     | 30/6/2015
            2 | income      | 100     | 1/7/2015
            3 | income      | 200     | 1/7/2015
            4 | income      | 200     | 1/7/2015
            5 | income      | 200     | 2/7/2015
            6 | income      | 200     | 1/7/2016
            7 | income      | 500     | 4/7/2015
            8 | income      | 500.01  | 5/7/2015
            9 | expenditure | 2299.99 | 3/7/2015
        """},
    {
        "amount_outliers": (
            f"entry_id bigint, side string, category string, {format_typed_columns(MONEY, 'amount q1 q3')}",
            "8 | income | | 500.01 | 100 | 200",
        ),
        "audit_sample": (
            f"entry_id bigint, accounting_date date, delta {MONEY}, cumulative {TOTAL},"
            "hits bigint",
            """
            4 | 2015-07-01 | 200      | 500     | 1
            9 | 2015-07-03 | -2299.99 | 2999.99 | 2
            8 | 2015-07-05 | 500.01   | 4000    | 1
            """,
        ),
    },
)

_EMPTY_COLUMN_PROFILE_ROWS = "\n".join(
    f"{table}|{column}|{row_count}|{row_count}|0|0||{unparseable_count}"
    for table, row_count, unparseable_count, columns in [
        ("cash_book", 0, "", "description counterparty category entry_type pay_method"),
        ("cash_book", 0, 0, "amount incurred invoiced processed"),
        ("bank_statement", 0, "", "txn_description"),
        ("bank_statement", 0, 0, "txn_date debit credit balance"),
        ("members", 5, "", "member_id affiliated member_no surname other_names"),
    ]
    for column in columns.split()
)

UNRECONCILED_CASE = RuleCase(
    {
        "cash_book": """
            entry_id | entry_type | amount | processed | bank_id
            1 | income | 5 | 1/1/2016 |
            2 | income | 5 | 1/1/2016 |
            3 | income | 6 | 1/1/2016 |
            4 | income | 8 | 1/1/2016 | 7
        """,
        "cash_book_edits": """
            edit_id | entry_id | edited_at | removed | entry_type | amount | processed | bank_id
            1 | 3 | 2017-08-01 | false | income | 9 | 1/1/2016 |
            2 | 4 | 2017-08-01 | true  |        |   |          | 40
        """,
        "bank_statement": """
            bank_order | txn_date | credit | balance
            10 | 3/1/2016 | 9    | 9
            20 | 2/1/2016 | 5    | 14
            30 | 02.01.16 | 5.00 | £14
        """,
    },
    {
        "books_update_run": (
            f"{format_typed_columns('bigint', 'entry_id last_edit_id bank_id linked_order')}, category string,"
            f"delta {MONEY}, paid boolean,"
            + format_typed_columns(
                "date", "accounting_date processed_date payment_date"
            ),
            """
            1 |   | 42 | 20 | | 5 | true  | 2016-01-01 | 2016-01-01 | 2016-01-02
            2 |   |    |    | | 5 | false | 2016-01-01 | 2016-01-01 |
            3 | 1 | 41 | 10 | | 9 | true  | 2016-01-01 | 2016-01-01 | 2016-01-03
            """,
        )
    },
)

FREE_TEXT_CASE = RuleCase(
    {
        "ticket_events": """
            event_id | event_status | price | event_name | event_time
            1 | 1 | 10 | Formal Hall | 2017-01-01 19:00:00
            2 | 1 | 20 | Pub Supper  | 2017-01-01 19:00:00
        """,
        "purchases": """
            purchase_id | user_id | event_id | ticket_status | message
            1 | aa | 1 | 0 | VAB12
            2 | aa | 1 | 0 | vab12
            3 | aa | 2 | 0 | VAB12
            4 | aa | 2 | 0 |
        """,
        "deposits": "deposit_id|description \n 1|ticket type: a<br> \n 2|Ticket Type: b \n 3|",
        "cash_book": """
            entry_id | description | entry_type | amount | processed | pay_method
            1 | College Charges for Spring Term | memo | 1 | 1/3/2015 | other
            2 | College Charges for Summer Term | memo | 1 | 1/7/2015 | other
            3 | | income | 7 | 1/2/2015 | bill
            4 | | income | 8 | 1/4/2015 | bill
        """,
    },
    {
        "pattern_change_impact": (
            "result string, row_id bigint, old_value string, new_value string",
            """
            deductible  | 2 | true       | false
            deductible  | 3 | false      | true
            deductible  | 4 | false      |
            ticket_type | 2 | NA         | b
            transferred | 3 | 2015-03-01 | 2015-07-01
            """,
        )
    },
)
