"""Generate small edge-case tables with ties, nulls, hot keys, extreme IDs and boundary dates.

All names and texts are synthetic, and many values are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TEXTS = [
    None,
    "",
    "Tea",
    " tea ",
    "TEA",
    'tab\there, "quoted", back\\slash',
    "two\nlines and a\rreturn",
    "#1 Ünïcödé 🎉",
    "College Charges for Term",
]
SPELLINGS = ["Ash & Co", "ash  & co ", "Ash & C", "Ash  C"]
NAMES = [None, "", *SPELLINGS, "Birch", "Birh", "Éa🎉", "Ea🎉", "x"]
INTERNAL = ["Accounting", "Cash Accounting"]
CATEGORIES = [None, "Events", "EVENTS", "Misc. items", "description", *INTERNAL]
METHODS = [
    None,
    "transfer",
    "cheque",
    "cheque",
    "cash",
    "Cash",
    "bill",
    "bill",
    "other",
]
AMOUNTS = [
    "£15.00",
    "15",
    "-£15.00",
    "£ 40.005",
    "£1,200.50",
    ".5",
    "7.",
    "£0.00",
    "+£25",
]
BAD_AMOUNTS = [None, "", "tbc", "(£15.00)", "1e3", "1.2.3", "£99999999999999999"]
BAD_DATES = [
    None,
    None,
    None,
    "",
    "31/2/2016",
    "2015-11-23",
    "1/7/69",
    "1/7/68",
    "1/7/0215",
]
DATE_LAYOUTS = ["%d/%m/%Y", "%d/%m/%Y", "%d.%m.%y", "%d %B %Y", "%d-%b-%y", " %d%m%Y "]
BOUNDARIES = [date(2014, 7, 1), date(2015, 1, 1), date(2015, 7, 1), date(2016, 7, 1)]
MEMBERS = [None, "", "guest", "Guest ", *[f"m{i}" for i in range(40)]]
MESSAGES = [
    None,
    "",
    "VB123",
    "card vb123.",
    "vegan",
    "VeVEGANgan",
    "VeganV9X8Y",
    "card_VB123",
    "éVB123",
    "𝒜VB123",
    "VB123́",
    "🎉voilà\n",
    "V12345 and VC456",
]
EVENT_NAMES = [
    None,
    "Formal Hall",
    "Annual Dinner",
    "Society\nwinter dinner",
    "Society spring dinner",
    "Quiz",
]
EVENT_TIMES = [
    None,
    "0000-00-00 00:00:00",
    "2016-12-05 23:59:59",
    "2016-12-06 00:00:00",
    "2017-02-10 19:30:00",
    "2017-02-30 19:30:00",
    "2017-03-24 23:59:59",
    "2017-03-25 00:00:00",
    "2015-07-01 12:00:00",
]
DEPOSITS = [
    None,
    "",
    "ticket type: manual<br>",
    "ticket type: <br>note: x<br>",
    "ticket type: <br>",
    "ticket type: man\nual<br>ticket type:  manual <br>",
    "Ticket type: manual<br>",
    "ticket type: 🎉 é<br> ",
]
EVENT_PRICES = [
    None,
    Decimal("0.00"),
    Decimal("9.50"),
    Decimal("12.00"),
    Decimal("30.00"),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from ``seed``."""
    rng = random.Random(seed)
    entry_ids = _random_ids(rng, 600)
    edits = [
        {
            **_random_cash_book_entry(rng),
            "edit_id": edit_id,
            "entry_id": _random_skewed_value(
                rng, entry_ids[0], [*entry_ids[:60], 1, 2, 3]
            ),
            "edited_at": datetime(2017, 7, rng.randint(1, 3)),
            "removed": rng.random() < 0.25,
        }
        for edit_id in _random_ids(rng, 150)
    ]
    return {
        "cash_book": [
            {**_random_cash_book_entry(rng), "entry_id": entry_id}
            for entry_id in entry_ids
        ],
        "cash_book_edits": edits + edits[:40],
        "bank_statement": [
            {**_random_statement_line(rng), "bank_order": order}
            for order in _random_ids(rng, 400)
        ],
        "previous_bills": [_random_payment(rng) for _ in range(150)],
        "members": [
            row
            for _ in range(110)
            for row in [_random_member_snapshot(rng)] * rng.choice([1, 1, 2])
        ],
        "ticket_events": [_random_event(rng, event_id) for event_id in range(320, 380)],
        "event_options": [
            {
                "event_option_id": option_id,
                "event_id": rng.choice([None, *range(340, 350)]),
                "option_price": rng.choice(EVENT_PRICES),
            }
            for option_id in range(12)
        ],
        "purchases": [
            _random_purchase(rng, purchase_id) for purchase_id in _random_ids(rng, 900)
        ],
        "deposits": [
            {"deposit_id": i, "description": text} for i, text in enumerate(DEPOSITS)
        ],
    }


def _random_ids(rng: random.Random, count: int) -> list[int]:
    ids = [-(2**62), 2**62, *rng.sample(range(10, 10**11), count - 2)]
    rng.shuffle(ids)
    return ids


def _random_skewed_value(rng: random.Random, hot_value, other_values):
    """Return ``hot_value`` with probability 1/3, otherwise sample from ``other_values``."""
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_amount(rng: random.Random, bad: float = 0.08) -> str | None:
    return rng.choice(BAD_AMOUNTS if rng.random() < bad else AMOUNTS)


def _random_date(rng: random.Random, bad: float) -> str | None:
    if rng.random() < bad:
        return rng.choice(BAD_DATES)
    max_offset_days = rng.choice([1, 8, 120])
    day = rng.choice(BOUNDARIES) + timedelta(
        rng.randint(-max_offset_days, max_offset_days)
    )
    return day.strftime(rng.choice(DATE_LAYOUTS))


def _random_cash_book_entry(rng: random.Random) -> dict:
    is_bill = rng.random() < 0.01
    entry = {
        "description": (
            "College Charges for Lent Term" if is_bill else rng.choice(TEXTS)
        ),
        "counterparty": rng.choice(NAMES),
        "category": rng.choice(CATEGORIES),
        "entry_type": rng.choice(
            ["income", "expenditure"] * 5 + ["memo", "Income", None]
        ),
        "amount": _random_amount(rng),
        "incurred": _random_date(rng, bad=0.3),
        "invoiced": _random_date(rng, bad=0.7),
        "processed": _random_date(rng, bad=0.3),
        "pay_method": rng.choice(METHODS),
        "bank_id": _random_skewed_value(rng, None, [7] * 40 + list(range(120))),
    }
    if rng.random() < 0.25:
        entry.update(
            description="Tea", counterparty="Birch", amount="15", entry_type="income"
        )
    return entry


def _random_statement_line(rng: random.Random) -> dict:
    debit, credit = rng.sample(
        [_random_amount(rng), rng.choice([None] * 9 + ["£0.00"])], 2
    )
    line = {
        "bank_id": _random_skewed_value(
            rng, None, [7] * 8 + [8] * 25 + list(range(10, 130))
        ),
        "txn_date": _random_date(rng, bad=0.06),
        "txn_description": rng.choice(TEXTS),
        "debit": debit,
        "credit": credit,
        "balance": _random_skewed_value(rng, "-£3", [_random_amount(rng, bad=0.2)]),
    }
    if rng.random() < 0.15:
        line |= {"txn_date": "2/7/2015", "txn_description": None, "credit": "£15"}
    return line


def _random_payment(rng: random.Random) -> dict:
    valid_amounts = [
        "-£10.005",
        "-£0.015",
        "-£0.004",
        "-£1,020.50",
        "£10.005",
        "-3.33335",
    ]
    member_id = _random_skewed_value(rng, "guest", [*MEMBERS, "stranger"])
    is_bad = member_id != "guest" and rng.random() < 0.05
    return {
        "member_id": member_id,
        "payment": rng.choice(BAD_AMOUNTS if is_bad else valid_amounts),
    }


def _random_member_snapshot(rng: random.Random) -> dict:
    member_id = _random_skewed_value(rng, "guest", MEMBERS)
    snapshot_dates = ["1/7/2015", "6/12/2016", "06.12.16", "10 Feb 2017"]
    return {
        "member_id": member_id,
        "as_of": rng.choice(
            snapshot_dates if member_id == "guest" else snapshot_dates * 3 + ["?"]
        ),
        "affiliated": rng.choice(["Yes", "Yes", "Yes", "No", "yes", None]),
        "member_no": rng.choice([None, str(rng.randrange(60))]),
        "surname": rng.choice([None, 'O"Hara, Jr']),
        "other_names": rng.choice([None, " Zoë "]),
    }


def _random_event(rng: random.Random, event_id: int) -> dict:
    is_typical = event_id in range(344, 349)
    return {
        "event_id": event_id,
        "event_status": 1 if is_typical else rng.choice([1, 1, 0, -1, None]),
        "price": EVENT_PRICES[-1] if is_typical else rng.choice(EVENT_PRICES),
        "ticketed": rng.choice([0, 1, None]),
        "event_name": "Formal Hall" if is_typical else rng.choice(EVENT_NAMES),
        "event_time": "2017-02-10 19:30:00" if is_typical else rng.choice(EVENT_TIMES),
    }


def _random_purchase(rng: random.Random, purchase_id: int) -> dict:
    return {
        "purchase_id": purchase_id,
        "user_id": _random_skewed_value(rng, "guest", [*MEMBERS, "stranger"]),
        "event_id": _random_skewed_value(rng, 345, [None, *range(315, 380)]),
        "event_option_id": _random_skewed_value(rng, None, range(14)),
        "ticket_status": rng.choice([0, 0, 2, 1, None]),
        "message": rng.choice(MESSAGES),
    }
