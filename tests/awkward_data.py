"""Small edge-case datasets for every table.

All data is synthetic, including the malformed JSON and CSV. Timestamps span a daylight saving time
transition and fall on midnight and window boundaries. The data is skewed: one author, one tag, one
text and one group of duplicates each account for a large share of the rows.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

START = datetime(2025, 3, 8, 23, 30)

STOP = [
    "the",
    "and",
    "not",
    "i",
    "this",
    "co",
    "co.",
    "inc",
    "inc.",
    ".x.",
    "no-one",
    "",
    "the",
]
STOP += ["And", "best", "a b", "(", "b_d"]
POSITIVE = [
    "good",
    "love",
    "great",
    "best",
    "cow",
    "odd",
    "well-made",
    "Fine",
    "nice ",
    "good",
]
POSITIVE += ["go-od", "it's", "back\\slash"]
NEGATIVE = [
    "bad",
    "awful",
    "odd",
    "inch",
    "run-down",
    "; bad",
    "tristeé",
    "Fine",
    "bad2",
]
KEYWORDS = [
    "rain",
    " Rain ",
    "#sun",
    "rain  sun",
    "",
    "#",
    "rai",
    "x_1",
    "kelvin",
    "rain",
    "never",
]
KEYWORDS += ["it's", "${sun}"]

TEXTS = [
    None,
    "",
    "!!!",
    " \t\n",
    "the",
    "the the",
    "the\tthe",
    "the \n the",
    "  I LOVE\tthis café!! \U0001f600 co cow inch\n",
    "acme inc rocks",
    "good\nday",
    "good\r\nthe\rbad\x0band\x0cgood",
    "not good the",
    "co-op inc",
    "no-one axe ax taxi",
    "odd odd bad",
    "well-made but run-down, run-down RAIN",
    "Kelvin rainy good bad İ",
    "#b x #a #b #café in#side ##twice #",
    'it\'s "quoted", (bracketed) back\\slash\x00',
    "the\ngood and bad\n the",
    "rain " + "good bad filler " * 2000 + "awful",
]
_WORDS = "good love great bad awful odd the and rain sun x_1 well-made run-down".split()
_COOCCURRING_WORDS = [
    "love tea",
    "tea cake",
    "cake scone",
    "scone jam",
    "awful mud",
    "mud slush",
]
_TAGS = ["a", "A", "b", "c", "Été", "été", "ｚ", "\U0001d41a", "sun", "", None]
_OFFSET_SECONDS = [
    0,
    1,
    2,
    4,
    5,
    6,
    599,
    600,
    601,
    1200,
    1799,
    1800,
    1801,
    2400,
    3001,
    9000,
    10800,
    12600,
]
_OFFSET_SECONDS += [86400, 88199, 88200, 88800, 260000]


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(TEXTS[:-1])
    return " ".join(rng.choices(_WORDS, k=rng.randint(1, 6)))


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(seconds=rng.choice(_OFFSET_SECONDS))


def _make_posts(rng: random.Random) -> list[tuple]:
    contents = [(text, ["a", "b"]) for text in TEXTS]
    contents += [(text, None) for text in _COOCCURRING_WORDS * 5]
    contents += [
        (_random_text(rng), rng.choices(_TAGS, k=rng.randint(0, 4))) for _ in range(250)
    ]
    contents += [("good", [f"chain{i}", f"chain{i + 1}"]) for i in range(25)] * 2
    rows = []
    for index, (text, tags) in enumerate(contents):
        # A repeated ID represents an edit. IDs are spaced out to span several partitions.
        post_id = rng.choice([index, index, rng.randint(50, 90)]) * 3_000_000 - 10**8
        created_at = _random_timestamp(rng)
        delay = timedelta(
            seconds=rng.choice([-5, 0, 59, 60, 90000]), microseconds=index
        )
        author = rng.choice([7, 7, 8, rng.randint(10, 40)])
        lang = rng.choice(["en", "EN", "und", None])
        rows.append((post_id, created_at, created_at + delay, author, lang, text, tags))
    duplicate_post = (
        1,
        START,
        START + timedelta(seconds=60),
        9,
        "en",
        "awful rain #a",
        ["a", "b", "a"],
    )
    rows += rng.sample(rows, 20) + [duplicate_post] * 120
    rng.shuffle(rows)
    return rows


def _make_notices(rng: random.Random, posts: list[tuple]) -> list[tuple]:
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    time_offsets = [timedelta(0), day, -day, day + microsecond, -day - microsecond]
    rows = [
        (
            post[2] + rng.choice(time_offsets),
            rng.choice(["delete"] * 4 + ["scrub_geo"]),
            post[0],
            1,
            None,
        )
        for post in rng.sample(posts, 60)
    ]
    rows += [(START, "delete", post_id, None, 3) for post_id in (None, 404, 404)]
    rows += [(START, kind, 2, None, 5) for kind in ("DELETE", "stall", "other")]
    rows += [
        (START, "limit", None, None, n_missed)
        for n_missed in (None, -3, 0, 2**31 - 1, 2**31 - 1)
    ]
    rows += [
        (START, "scrub_geo", post_id, 7, None)
        for post_id in (None, 5 * 10**7, 2 * 10**8)
    ]
    rows += [(START, "scrub_geo", 1, author, None) for author in (None, 9, 9)]
    rows.append((START - 9 * day, "stall", None, None, None))
    return [(i, *row) for i, row in enumerate(rows)]


def _make_records(rng: random.Random) -> list[tuple]:
    values = TEXTS + [_random_text(rng) for _ in range(150)]
    messages = [
        (_random_timestamp(rng) + timedelta(microseconds=rng.randint(0, 1)), text)
        for text in values
    ]
    messages += [
        (_random_timestamp(rng) + timedelta(microseconds=rng.randint(0, 1)), "hot")
        for _ in range(60)
    ]
    messages += [(START, f"flood {i % 10}") for i in range(70)]
    rng.shuffle(messages)
    rows, offset = [], 65_500
    for published_at, text in messages:
        offset += rng.choice([1] * 20 + [2, 7, 200_000])
        partition, key = rng.choice([0] * 8 + [1]), rng.choice(["0", None])
        rows.append((offset, partition, published_at, key, text))
    keys = ["0", "1", "40", "x", "-3", "9" * 19, "0", "2"]
    rows += [
        (i, 2, START + timedelta(days=2, seconds=i), key, "")
        for i, key in enumerate(keys)
    ]
    rows += rng.sample(rows, 30) + [(5, 9, START - timedelta(hours=1), None, None)]
    rng.shuffle(rows)
    return rows


PAYLOADS = {
    "ok": [
        '{"id":9007199254740993,"lang":"en","text":"Good day"}',
        ' {"text":"the \\ud83d\\ude00 \\u0062ad\\n","user":{"id":"x"},"lang":"\\u0065n","id":-1} ',
        '{"id":9223372036854775807,"lang":"en","text":""}',
        '{"id":-9223372036854775808,"lang":"en","text":"the the"}',
        json.dumps({"id": 0, "lang": "en", "text": TEXTS[-1]}),
    ],
    "malformed": [
        None,
        "",
        "null",
        "7",
        '"text"',
        "{bad",
        '[{"id":1,"lang":"en","text":"t"}]',
        "{'id':1,'lang':'en','text':'t'}",
        '{"id":1,"lang":"en","text":"t"',
        '{"id":01,"lang":"en","text":"t"}',
    ],
    "not_english": [
        "{}",
        '{"id":"x","lang":"EN"}',
        '{"id":1,"lang":null,"text":"t"}',
        '{"id":1,"lang":["en"],"text":"t"}',
        '{"id":1,"Lang":"en","text":"t","user":{"lang":"en"}}',
    ],
    "bad_id": [
        '{"lang":"en","user":{"id":1}}',
        *(
            f'{{"id":{literal},"lang":"en","text":"t"}}'
            for literal in (
                "null",
                '"5"',
                "5.0",
                "1e3",
                "true",
                "[5]",
                "9223372036854775808",
            )
        ),
    ],
    "bad_text": [
        '{"id":3,"lang":"en"}',
        *(
            f'{{"id":3,"lang":"en","text":{literal}}}'
            for literal in ("null", "6", '["t"]', "{}")
        ),
    ],
}

CSV_LINES = [
    "1,plain,0.5,0.25,4,5,positive",
    '2," quoted, with\r\na break ",1e-2,.5,+4,-5,negative',
    '3,"",0,1.,0,0, spaced ',
    "4,,0.0,0.0,1,0,positive",
    "",
    "id,text,ratio_pos_words,ratio_neg_words,no_words,no_chars,label",
    "(5,tuple,0.0,0.0,positive)",
    "x,bad,0.1",
    "6,extra,0.1,0.2,3,4,positive,more",
    "7,extra,0.1,0.2,3,4,positive,",
    "8, ,NaN,Infinity,0,1,negative",
    "9,big,1e999,0.5f,2147483648,4.0,negative",
    "9223372036854775808,big,0x1p3,1_0,1,1,negative",
    "10,unlabelled,0.1,0.2,3,4,",
    "#11,comment,0.1,0.2,3,4,positive",
    "12,back\\,0.1,0.2,3,4,positive",
]


def _make_training_rows(rng: random.Random) -> list[tuple]:
    ratios = (
        [0.0] * 8
        + [0.1, 0.25, 0.5, 1.0] * 3
        + [-0.0, None, math.nan, math.inf, -math.inf]
    )
    rows = []
    for row_id in range(400):
        pos, neg = rng.choice(ratios), rng.choice(ratios)
        rule_label = "positive" if (pos or 0) >= (neg or 0) else "negative"
        label = rng.choice([rule_label] * 20 + ["Positive", "", None])
        sizes = rng.choice([None, 0, 2, 2, 10, 10, 9]), rng.choice([row_id, 3, 3])
        rows.append(
            (
                row_id - 5,
                rng.choice([None, 4]),
                _random_text(rng),
                pos,
                neg,
                *sizes,
                label,
            )
        )
    return rows


SAVED_FILES = [
    ("_1741476599999", "(7, ,NaN,NaN,negative)\n(9,a\r\nb ,0.25,8.0E-4,positive)\n"),
    ("_1741476599999", "(7, ,NaN,NaN,negative)\n(7, ,NaN,NaN,negative)"),
    (
        "_1741478400000",
        "(3,cut,0.(0,,NaN,NaN,negative)\n...\n(x4,a,0.0,0.0,positive)\n",
    ),
    ("_1741478405000", "(1,a,n/a,0.0,positive)\n(1,a,0.0,0.0)\n(1,a,0.0,0.0,null)\n"),
    ("_0", "(1,a,1.0,0.0,positive)\n" * 50),
    ("_000", "(1,a,1.0,0.0,positive)\n"),
    ("_5", ""),
    ("_5", None),
    *(
        (name, "(1,a,1.0,0.0,positive)\n")
        for name in (None, "_", "5", "_5.old", "_" + "1" * 14)
    ),
]


def _make_tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    posts = _make_posts(rng)
    payloads = [payload for group in PAYLOADS.values() for payload in group] * 2
    return {
        "feed_posts": posts,
        "feed_notices": _make_notices(rng, posts),
        "topic_records": _make_records(rng),
        "json_records": [(i, START, payload) for i, payload in enumerate(payloads)],
        "training_lines": list(enumerate(CSV_LINES * 2)),
        "training_rows": _make_training_rows(rng),
        "saved_score_files": [
            (i, folder, "part-00000", content)
            for i, (folder, content) in enumerate(SAVED_FILES)
        ],
        "stop_words": list(enumerate(STOP, start=1)),
        "positive_words": list(enumerate(POSITIVE, start=1)),
        "negative_words": list(enumerate(NEGATIVE, start=1)),
        "track_keywords": list(enumerate(KEYWORDS, start=1)),
    }


TABLES = _make_tables()
