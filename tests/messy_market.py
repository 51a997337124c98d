"""Small synthetic marketplace dataset with exaggerated dirty data, ties and skew. Malformed text is intentional."""

import random
from datetime import datetime, timedelta

from starloom.schemas import RAW_ORDERS
from starloom.sources.delimited import HEADER

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "9",
    "10",
    "É",
    "\N{GRINNING FACE}",
    "\N{HALFWIDTH KATAKANA LETTER A}",
    "#1",
    "NULL",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        " ",
        "not-a-date",
        "2024",
        "2023-1-2 10:00:00",
        "2023-02-30 10:00:00",
        " 2023-05-05 10:00:00",
    ),
    *(
        "2023-05-05",
        "2023-05-05T10:00:00",
        "2023-05-05 10:00:00.250",
        "2023-05-05 24:00:00",
        "2023-05-05 10:00:00\n",
    ),
    *("2024-03-10 02:30:00", "2024-12-31 23:59:59", "2024-02-29 00:00:00"),
]
TOWNS = [
    None,
    "",
    "Alva",
    "alva",
    " ÁLVA ",
    "a\u0301lva",
    "bela\tvista",
    "Bela  Vista",
    "a,b",
    r"\N",
]
SCORES = [None, 0.0, 1.0, 2.5, 4.0, 5.0, 7.0]
STATES = [None, "", "AA", "BB", "CC"]
POINTS = [
    (None, 1.0),
    (0.0, 0.0),
    (95.0, 10.0),
    (10.0, 179.99),
    (10.0, -179.99),
    (89.99, 0.0),
    (89.99, 180.0),
]
EDGE_CASE_LINES = [
    "",
    " ",
    "\t",
    ",",
    "short",
    '"open',
    HEADER,
    "," * 22,
    "," * 30,
    '"a"b' + "," * 22,
    '"\\N",""' + "," * 21,
]
EDGE_CASE_NUMBERS = [
    "",
    r"\N",
    " 1.5 ",
    "+2e3",
    ".5",
    "5.",
    "1d",
    "NaN",
    "Infinity",
    "0x10",
    "\t1",
    '"9,9"',
    '"7"',
    "$9",
]


def generate_messy_tables(seed=0):
    """Return the rows of the four input tables in random order, keyed by table name."""
    rng = random.Random(seed)
    raw_rows = _items(rng, 600)
    tables = {
        "raw_orders": raw_rows,
        "prior_orders": rng.sample(raw_rows, 200) + _items(rng, 60),
        "order_feed": _generate_messages(rng),
        "extract_lines": _generate_lines(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _items(
    rng, count, start=datetime(2022, 11, 1), step=timedelta(hours=37), steps=500
):
    def random_id(prefix, cardinality):
        """Return an ID from a skewed distribution in which a third of the rows share one hot key."""
        return rng.choices(
            [
                f"{prefix}0",
                f"{prefix}{rng.randrange(cardinality)}",
                rng.choice(EDGE_CASE_IDS),
            ],
            [33, 57, 10],
        )[0]

    def random_amount():
        return rng.choices(
            [
                rng.randrange(1, 9999) / 100,
                rng.choice([None, 0.0, -3.5, 0.125, -0.125, 1e6]),
            ],
            [4, 1],
        )[0]

    def random_point():
        return (
            rng.choice(POINTS)
            if rng.random() < 0.3
            else (rng.randrange(30) / 17, rng.randrange(30) / 13)
        )

    rows = []
    while len(rows) < count:
        timestamp = (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.2
            else str(start + step * rng.randrange(steps))
        )
        values = [
            *(
                random_id("o", 150),
                timestamp,
                random_id("u", 300),
                random_id("c", 300),
                random_id("p", 50),
            ),
            *(
                rng.choice([None, "", "casa", "jogos", "livros", "moda"]),
                rng.choice([None, "", "home", 'the "toys"']),
            ),
            *(
                random_id("s", 90),
                random_amount(),
                random_amount(),
                random_amount(),
                random_amount(),
                rng.choice(SCORES),
            ),
            *(
                *random_point(),
                rng.choice(TOWNS),
                rng.choice(STATES),
                rng.choice(TOWNS),
                rng.choice(STATES),
            ),
            *(*random_point(), rng.choice(TOWNS), rng.choice(STATES)),
        ]
        rows += [dict(zip(RAW_ORDERS.names, values))] * rng.choice([1, 1, 1, 2, 3])
    return rows


def _generate_messages(rng):
    dst_transition_day = datetime(2025, 3, 9)
    items = _items(
        rng,
        300,
        start=dst_transition_day - timedelta(days=3),
        step=timedelta(minutes=30),
        steps=160,
    )
    messages = [
        {
            "feed_id": feed_id,
            "sent_at": dst_transition_day + timedelta(minutes=50 * rng.randrange(6)),
            **row,
        }
        for feed_id, row in enumerate(items)
    ]
    return messages + rng.sample(messages, 60) + messages[:1] * 100


def _generate_lines(rng):
    def format_field(value):
        if isinstance(value, float):
            return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.1 else repr(value)
        text = r"\N" if value is None else value.replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    def generate_body():
        return EDGE_CASE_LINES + [
            ",".join(map(format_field, row.values())) for row in _items(rng, 60)
        ]

    files = {
        "plain.csv": [HEADER, *generate_body()],
        "_with mark: é*%.csv.gz": ["\N{BYTE ORDER MARK}" + HEADER, *generate_body()],
        "starts_empty.csv": generate_body(),
        "headless.csv": generate_body()[::-1],
        "": [HEADER],
    }
    return [
        {"file_name": name, "line_no": 3 * position + len(name), "line_text": text}
        for name, lines in files.items()
        for position, text in enumerate(lines)
    ]
