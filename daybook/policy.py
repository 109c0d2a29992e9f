"""The society's bookkeeping rules and the default dates for jobs."""

from datetime import date
from typing import NamedTuple

from daybook.period import Period

# Categories for transfers between the society's own accounts.
INTERNAL_CATEGORIES = ("Accounting", "Cash Accounting")

# Payment methods that settle an entry without a line on the bank statement.
SETTLED_OUTSIDE_BANK = ("cash", "other", "bill")

# Status codes of the ticketing database. Cancelled events have status -1.
EVENT_LIVE = 0
EVENT_CONFIRMED = 1
BILLABLE_TICKET_STATUSES = (0, 2)

# Names of the events whose meals can be paid by card barcode.
DINNER_PATTERN = "[Ff]ormal Hall|Society (Annual )?[dD]inner|^(Society )?Annual Dinner$|^Society.*[dD]inner$|Society Burns Night Supper"

# A dietary note that would otherwise be matched as a barcode.
NOT_A_BARCODE_PATTERN = "[Vv]egan|VEGAN"

# Any character except a Unicode letter, digit, combining mark or underscore.
WORD_BREAK = r"[^\p{L}\p{Nd}\p{M}_]"

# A card barcode: a whole word consisting of v or V followed by four letters or digits.
BARCODE_PATTERN = rf"(?:^|{WORD_BREAK})([vV][\p{{L}}\p{{Nd}}]{{4}})(?:{WORD_BREAK}|\z)"

# The ticket type field of a deposit. Fields end in <br> and contain no control characters.
TICKET_TYPE_PATTERN = r"ticket type: (\P{Cc}+?)<br>"

# The description of a cash book entry that is itself a term bill.
TERM_BILL_PATTERN = "^College Charges for .+ Term$"


class Patterns(NamedTuple):
    """Java regular expressions for parsing free text. Each can match anywhere in a string.

    The ticket type is extracted from the first capture group of its pattern.
    """

    barcode: str = BARCODE_PATTERN
    not_a_barcode: str = NOT_A_BARCODE_PATTERN
    dinner: str = DINNER_PATTERN
    ticket_type: str = TICKET_TYPE_PATTERN
    term_bill: str = TERM_BILL_PATTERN


# Proposed patterns: stricter for barcodes, looser for dinners and ticket types, two billing terms.
PROPOSED_PATTERNS = Patterns(
    barcode="(^|[^A-Za-z0-9])V[A-Z0-9]{4}([^A-Za-z0-9]|$)",
    dinner="[Ff]ormal [Hh]all|FORMAL HALL|[Dd]inner|Supper",
    ticket_type="[Tt]icket [Tt]ype: ([^<]+)",
    term_bill="^College Charges for (Autumn|Summer) Term$",
)

# Default reporting dates.
ANNUAL_YEAR = Period.fiscal_year(2015)
TWO_DATE_YEAR = Period.fiscal_year(2014)
BUDGET_YEAR = Period.fiscal_year(2016)
FIRST_YEAR_ON_RECORD = 2013
LAST_YEAR_ON_RECORD = 2016
YEARS_ON_RECORD = Period.fiscal_years(FIRST_YEAR_ON_RECORD, LAST_YEAR_ON_RECORD)

# The default billing term and the events excluded from its deductions.
BILLING_PERIOD = Period(date(2016, 12, 6), date(2017, 3, 25))
EXCLUDED_EVENTS = (346, 347)
