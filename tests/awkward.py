"""Generators for a small archive with a high proportion of edge cases.

Values fall on rule thresholds, and timestamps collide and span midnight and a DST transition. The
data is skewed: one card, customer, merchant and partition each hold about a third of the rows.
All data, including the corrupt lines and messages, is synthetic.
"""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta, timezone

from swipelake.schemas import TRANSACTION_SCHEMA
from tests.samples import NAN, timestamp_at, make_message, make_transaction

CARDS = ["C1"] * 6 + [
    "C2",
    "C3",
    "C4",
    "C5",
    "C6",
    "C7",
    "c1",
    " C1",
    "",
    "Ç8",
    "\U0001f4b3",
    "U1",
]
MERCHANTS = ["Corner Shop"] * 4 + [
    "corner shop",
    " Padded ",
    'Quote "Bar", Ltd.',
    "Back\\slash\\",
    "Émile’s",
    "Long " + "x" * 3000,
    "",
    None,
]
CURRENCIES = ["EUR", "EUR", "EUR", "JPY", "USD", "usd", "", None]
AMOUNTS = [0.01, 1.0, 5.0, 5.0, 5.0, 5.01, 20.0, 20.0, 37.45, 1000.0, 1000.01, 4321.99]
BAD_AMOUNTS = [None, NAN, 0.0, -5.0, 9.9e11]
SCORES = [0.0, 0.2, 0.3, 0.39, 0.4, 0.7, 0.8, 0.9, 0.97, 1.0, 1.2, -1.0, None]
DAYS = [
    -31,
    -29,
    -22,
    -16,
    -15,
    -4,
    -3,
    -2,
    -1,
    0,
    2,
    8,
    9,
    9,
    10,
    12,
    13,
    14,
    14,
    15,
    18,
    23,
    24,
]
SECONDS = [0, 0, 1, 59, 60, 61, 120, 300, 600, 3600, 7200, 7260, 25200, 86340, 86399]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2024",
    "2024-03",
    "2024-02-30T10:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00",
    "2024-03-01T10:00:00.1234567Z",
    "2024-03-01T10:00:00 UTC",
    "01/03/2024 10:00",
]
BAD_MESSAGES = [
    None,
    b"",
    b" ",
    b"null",
    b"17",
    b"[]",
    b'[{"is_high_risk": 1}]',
    b"{}",
    b"ping",
    b"\xfe\xff",
    b'{"is_high_risk": 1',
    b'{"is_high_risk": 1} and more',
    b'{"is_high_risk": 1, "merchant": "\xff"}',
    b'{"is_high_risk": 1}',
    b'{"is_high_risk": 1.0}',
    b'{"is_high_risk": "1"}',
    b'{"is_high_risk": true}',
    b'{"IS_HIGH_RISK": 1, "inner": {"is_high_risk": 1}}',
    b'{"is_high_risk": 1, "card_id": 7, "transaction_id": true, "amount": "5"}',
]


def generate_edge_case_feeds() -> dict[str, list[dict]]:
    rng = random.Random(7)
    transactions = [_random_transaction(rng) for _ in range(900)]
    transactions += rng.sample(transactions, 60)
    return {
        "raw_transactions": transactions,
        "raw_csv_lines": _generate_csv_lines(rng),
        "topic_messages": _generate_messages(rng),
        "unscored_transactions": [
            _random_transaction(rng)
            | {"anomaly_draw": rng.choice([0.0, 0.0999, 0.1, 0.5, None])}
            for _ in range(300)
        ],
        "transaction_corrections": _generate_corrections(rng),
        "chargebacks": _generate_chargebacks(rng, transactions),
        "card_updates": _generate_card_updates(rng),
        "merchants": [
            {"merchant": "Corner Shop", "category": "grocery"},
            {"merchant": "Émile’s", "category": "dining"},
            {"merchant": " Padded ", "category": None},
            {"merchant": "", "category": "unknown"},
            {"merchant": "Never Visited", "category": "travel"},
        ],
        "multi_currency_transactions": [
            _random_transaction(rng) | {"currency": rng.choice([*CURRENCIES, "BRL"])}
            for _ in range(300)
        ],
        "exchange_rates": _generate_exchange_rates(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return timestamp_at(
        days=rng.choice(DAYS),
        seconds=rng.choice(SECONDS),
        microseconds=rng.choice([0, 0, 0, 1]),
    )


def _random_transaction_id(rng: random.Random) -> str | None:
    return (
        rng.choice([None, "", "T0"])
        if rng.random() < 0.1
        else f"T{rng.randrange(1200)}"
    )


def _random_timestamp_string(rng: random.Random, event_time: datetime) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(BAD_TIMES)
    naive = event_time.replace(tzinfo=None)
    tz = timezone(timedelta(minutes=rng.choice([-300, 330, 0])))
    variants = [
        event_time.astimezone(tz).isoformat(),
        str(naive),
        f" {naive.isoformat()}Z ",
    ]
    if event_time.timestamp() % 86400 == 0:
        variants.append(str(event_time.date()))
    return rng.choice(variants)


def _random_transaction(rng: random.Random, event_time: datetime | None = None) -> dict:
    event_time = event_time or _random_timestamp(rng)
    card = rng.choice(CARDS)
    cardholders = {
        "C1": ["U1"],
        "C2": ["U1", "U2"],
        "C3": ["U2", "U3"],
        "C4": ["U3"],
        "U1": ["C1"],
    }
    return make_transaction(
        _random_transaction_id(rng),
        card_id=card if rng.random() > 0.02 else None,
        customer_id=rng.choice(cardholders.get(card, [f"U-{card}"]) * 4 + ["", None]),
        merchant=rng.choice(MERCHANTS),
        amount=rng.choice(BAD_AMOUNTS if rng.random() < 0.04 else AMOUNTS),
        currency=rng.choice(["USD", "USD", "usd", None]),
        country=rng.choice(["US", "US", "us", "DE", "", None]),
        channel=rng.choice(["POS", "POS", "ONLINE", "online", "MOBILE", None]),
        event_time_utc=_random_timestamp_string(rng, event_time),
        is_high_risk=rng.choice([0, 0, 0, 1, 1, 2, -1, None]),
        risk_score=rng.choice(SCORES),
        landed_at=event_time + timedelta(hours=rng.choice([-1, 0, 1, 12, 24, 25, 200])),
    )


def _format_csv_line(row: dict, columns: list[str]) -> str:
    cells = [row.get(name, "extra") for name in columns]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        "NaN" if cell != cell else cell for cell in cells
    )
    return buffer.getvalue()


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    header = TRANSACTION_SCHEMA.names

    def make_csv(columns: list[str], num_rows: int) -> list[str]:
        return [
            ",".join(columns),
            *(
                _format_csv_line(_random_transaction(rng), columns)
                for _ in range(num_rows)
            ),
        ]

    valid_line = _format_csv_line(make_transaction(), header)
    edge_case_lines = [
        "",
        "   ",
        ",".join(header),
        "TOTAL 17",
        valid_line,
        valid_line,
        valid_line + ",surplus,cells",
        valid_line.replace("10.0", "ten"),
        valid_line.replace("10.0", '"1.234,50"'),
        valid_line.replace("10.0", "1e3").replace(",0,0.0", ",1.0,high"),
        valid_line.replace("T1", '""'),
        valid_line.replace("Corner Shop", '"cut off, here'),
        valid_line.rsplit(",", 2)[0],
        *(
            valid_line.replace("10.0", amount)
            for amount in ("12d", "12f", "0x1p3", "Inf", "inf", " 7")
        ),
        valid_line.replace(",0,0.0", ", 1,0.5f"),
        valid_line + ",x" * 21_000,
    ]
    files = {
        "big.csv": make_csv(header, 200) + edge_case_lines,
        "odd name + 100%=#1.csv": make_csv(header, 20),
        "reordered.csv": make_csv(header[::-1], 20),
        "other columns.csv": make_csv(["terminal", *header[:-1], "amount"], 20),
        "no amount.csv": make_csv([name for name in header if name != "amount"], 5),
        "only header.csv": make_csv(header, 0),
        "no header.csv": [valid_line, *make_csv(header, 3)],
        "blank first line.csv": ["", *make_csv(header, 3)],
        "first line lost.csv": [None, *make_csv(header, 3)],
        "types.csv": [
            'a,,"c,d",e,f',
            "1,2147483648,1.5,2024-03-01,",
            "+2,3,NaN,2024-03-01 10:00:00",
        ],
    }
    files["resent.csv"] = files["resent again.csv"] = files["odd name + 100%=#1.csv"]
    files["resent backwards.csv"] = [
        files["resent.csv"][0],
        *files["resent.csv"][:0:-1],
    ]
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "landed_at": timestamp_at(days=day),
        }
        for day, (name, lines) in enumerate(sorted(files.items()))
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    events = [(_random_timestamp(rng), value) for value in BAD_MESSAGES * 2]
    for _ in range(900):
        event_time = _random_timestamp(rng)
        row = _random_transaction(rng, event_time)
        if row["amount"] is not None and math.isnan(row["amount"]):
            row["amount"] = "12.50 USD"
        for _ in range(rng.choice([1] * 9 + [2])):
            delay = rng.choice([0, 0, 1, 300, 600, 601, 3 * 86400, -2 * 86400])
            events.append((event_time + timedelta(seconds=delay), row))
    offsets = {0: 0, 1: 2**20 - 40, 2: 3_000_000_000, 3: 5}
    messages = []
    for msg_time, value in sorted(events, key=lambda event: event[0]):
        partition = rng.choice([0, 0, 1, 2, 3])
        offsets[partition] += rng.choice([1] * 20 + [2, 5, 3_000_000])
        messages.append(
            make_message(offsets[partition], value, msg_time.astimezone(UTC), partition)
        )
    return messages


def _generate_corrections(rng: random.Random) -> list[dict]:
    change_types = ["UPSERT", "UPSERT", "UPSERT", "DELETE", "upsert", None]
    corrections = [
        _random_transaction(rng)
        | {
            "correction_id": correction_id,
            "changed_at": timestamp_at(days=rng.randrange(3)),
            "change_type": rng.choice(change_types),
        }
        for correction_id in rng.sample(range(1000), 250)
    ]
    return corrections + corrections[:10]


def _generate_chargebacks(rng: random.Random, transactions: list[dict]) -> list[dict]:
    other_reasons = ["DUPLICATE", "fraud", None]
    disputes = [
        (_random_transaction_id(rng), rng.choice(other_reasons)) for _ in range(300)
    ]
    disputes += [
        (row["transaction_id"], "FRAUD")
        for row in transactions
        if row["channel"] == "ONLINE" and row["amount"] == 5.0
    ]
    chargebacks = [
        {
            "chargeback_id": chargeback_id,
            "transaction_id": transaction_id,
            "card_id": rng.choice(["C1", "C6", "C99", None]),
            "reported_at": _random_timestamp(rng) + timedelta(days=rng.choice([0, 14])),
            "reason": reason,
        }
        for chargeback_id, (transaction_id, reason) in enumerate(disputes)
    ]
    return chargebacks + chargebacks[-10:]


def _generate_card_updates(rng: random.Random) -> list[dict]:
    return [
        {
            "update_id": update_id,
            "card_id": rng.choice([*CARDS[:-3], "C99"]),
            "changed_at": _random_timestamp(rng),
            "customer_id": rng.choice(["U1"] * 5 + [None]),
            "home_country": rng.choice(["US"] * 5 + [None]),
            "credit_limit": rng.choice([500.0] * 5 + [None]),
            "card_status": rng.choice(
                ["ACTIVE", "BLOCKED", "CLOSED", "CLOSED", "closed", None]
            ),
        }
        for update_id in rng.sample(range(1000), 150)
    ]


def _generate_exchange_rates(rng: random.Random) -> list[dict]:
    rates = [
        {
            "rate_id": rate_id,
            "currency": rng.choice(CURRENCIES),
            "rate_date": rng.choice(
                [None, *(timestamp_at(days=day).date() for day in DAYS[2:-3:2])]
            ),
            "usd_per_unit": rng.choice(
                [rng.uniform(0.01, 2)] * 9 + [None, 0, -1, NAN, math.inf]
            ),
            "published_at": timestamp_at(days=rng.randrange(2)),
        }
        for rate_id in rng.sample(range(1000), 90)
    ]
    return rates + rates[:5]
