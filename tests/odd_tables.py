"""Small tables sampled from edge-case values, so that nulls, duplicates and ties are frequent.

All texts, replies and dump lines are synthetic, and many are deliberately malformed.
"""

import json
from datetime import UTC, date, datetime
from random import Random

from moodmill.schemas import PLATFORMS
from tests.support import POLARITIES, START, at, make_dump_lines

ENTITIES = [
    "Abc",
    "Abc",
    "abc",
    "Abc ",
    "Bank Abc",
    "Éco",
    "a.c|xyz",
    "Xyz+",
    "*bad",
    "(open",
    "",
    None,
]
POST_IDS = [*(f"p{i}" for i in range(25)), "P1", "007", "7", "", None]
WORDS = [
    *POLARITIES,
    "BAGUS",
    "Buruk",
    "ÉLOK",
    "buruk2x",
    "bagusnya",
    "e\u0301lok",
    "kartu",
    "antre",
    "biaya",
    "猫",
    "мило",
    "abc",
    "ABC",
    "bank abc",
    "ÉCO",
    "a-c",
    "xyzz",
    "*bad",
    "@ann",
    "@Bob_1",
    "me@cy",
    "@ann@dee",
    "#bagus",
    "😡",
    '"',
    "\\",
    "\\u00C9",
    "\x7f",
    "\x00",
    "\x1b",
    "{text}",
    "%s",
]
SEPARATORS = [
    " ",
    " ",
    " ",
    ". ",
    "! ",
    "?",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2028",
    "-",
    ", ",
]
_MIDNIGHT = int(START.timestamp())
POST_TIMES = [
    *(_MIDNIGHT + day * 86_400 + second for day in range(-8, 12) for second in (-1, 0)),
    None,
    0,
    -1,
    2**62,
    -(2**63),
    253_402_300_799,
    253_402_300_800,
    -62_135_596_800,
    -62_135_596_801,
]
SCRAPE_TIMES = [
    datetime(2023, 12, 31, 23, 59, 59, 999_999, UTC),
    *(datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2, 3, 4)),
    datetime(2024, 1, 31, 20, tzinfo=UTC),
]
EXTRACT_REPLIES = [
    *(
        json.dumps({"sentiment": label, "score": score})
        for label in (
            "positif",
            "negatif",
            "netral",
            "positif",
            "negatif",
            " Netral ",
            "",
            3,
            None,
        )
        for score in (0.9, -0.5, 0.2, -0.2, 1, 0, 1.5, "0.7", "0,7", "70%", True, None)
    ),
    '{"score": 5e-1, "detail": {"sentiment": "netral"}}',
    '{"Sentiment": "positif"}',
    '{"sentiment": "posi',
    "{}",
    "[]",
    '{"sentiment": "positif"} and more',
    "{'sentiment': 'positif'}",
    '[{"sentiment": "positif"}]',
    "null",
    "",
    None,
]
CLASSIFY_REPLIES = [
    "Sentimen: positif\nSkor: 0.8",
    "**NEGATIF** -0,75",
    "netral (15%)",
    "kepositifan 3",
    "1. Bukan netral, negatif",
    "positif--.5",
    "skor 1.",
    "",
    None,
]
DUMP_FOLDERS = [
    "posts/twitter/d1",
    "posts/twitter/d2",
    "posts/tiktok/d1",
    "posts_old/twitter/d1",
    "Posts/x/d",
]
HUMAN_LABELS = [
    "positif",
    "negatif",
    "netral",
    "Positif",
    "negatif ",
    "\tnetral",
    "ragu",
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table except the lexicon."""
    rng = Random(seed)
    texts = [None, "", *(_text(rng) for _ in range(70))]
    return {
        **{
            f"{name}_posts": _with_duplicates(
                rng, [_random_post(rng, texts) for _ in range(300)]
            )
            for name in PLATFORMS
        },
        "reporting_periods": _with_duplicates(
            rng, [_random_period(rng) for _ in range(50)]
        ),
        "model_calls": _with_duplicates(rng, [_call(rng, i) for i in range(900)]),
        "post_labels": [_random_label(rng, i) for i in range(300)],
        "bucket_lines": [
            line
            for bucket in ("landing", "archive")
            for prefix in DUMP_FOLDERS
            for line in make_dump_lines(
                *(_random_line(rng, texts) for _ in range(60)),
                path=f"{prefix}/a.json",
                bucket=bucket,
            )
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _text(rng: Random) -> str:
    return "".join(
        rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(rng.randint(1, 14))
    )


def _random_post(rng: Random, texts: list[str | None]) -> dict:
    author = {
        "id": rng.choice([None, "é", "😡", "￮", *(f"a{i}" for i in range(60))]),
        "username": rng.choice([None, "ann", "ANN", "bob_1", "cy", "eve"]),
        "followers": rng.choice([None, 0, 2**40]),
    }
    return {
        "post_id": rng.choice(POST_IDS),
        "text": rng.choice(texts),
        "entity": rng.choice(ENTITIES),
        "keyword": rng.choice(["k", "k", "", None]),
        "search_term": rng.choice(["s", None]),
        "author": rng.choice([author, author, author, None]),
        "post_timestamp": rng.choice(POST_TIMES),
        "scraped_at": rng.choice(SCRAPE_TIMES),
    }


def _random_period(rng: Random) -> dict:
    dates = [None, date(2099, 12, 31), *(date(2024, 1, day) for day in range(8, 24, 2))]
    start_index = rng.randrange(len(dates))
    end_date = dates[(start_index + rng.choice([0, 0, 1, 2, -1])) % len(dates)]
    entity = rng.choice([*ENTITIES[:3], *ENTITIES[4:], "Unposted"])
    return {"entity": entity, "date_from": dates[start_index], "date_to": end_date}


def _call(rng: Random, index: int) -> dict:
    step = rng.choice(["classify", "extract", "extract"])
    return {
        "call_id": index * 7919 % 1009 - 100,
        "request_id": rng.randrange(150),
        "worker_id": rng.randrange(3),
        "platform": rng.choice(["facebook", "facebook", "tiktok"]),
        "post_id": rng.choice([*POST_IDS, "gone"]),
        "entity": rng.choice(["Abc", "abc", "", None]),
        "prompt_kind": rng.choice(["overall", "overall", "entity"]),
        "step": step,
        "attempt": rng.choice([0, 1, 1, 1, 2, 2, 3, 7]),
        "requested_at": at(
            60 * rng.randrange(-30, 30)
            + rng.choice([0, 0, 0.000_001, 0.001, 0.001_001, 59.999])
        ),
        "latency_ms": rng.choice([None, *range(0, 900, 37)]),
        "status_code": rng.choice([*[200] * 11, 429, 429, 500, 599, 600, 400, None]),
        "throttled_secs": rng.choice([0, 5]),
        "prompt_tokens": rng.choice([None, 40, 2**31 - 1]),
        "reply_tokens": rng.choice([None, 9]),
        "reply": rng.choice(
            CLASSIFY_REPLIES if step == "classify" else EXTRACT_REPLIES
        ),
    }


def _random_label(rng: Random, label_id: int) -> dict:
    return {
        "label_id": label_id,
        "platform": rng.choice(["facebook", "tiktok"]),
        "post_id": rng.choice([*POST_IDS[:-1], "gone"]),
        "entity": rng.choice(["Abc", "abc", "", "*bad", None]),
        "overall_label": rng.choice(HUMAN_LABELS),
        "entity_label": rng.choice(HUMAN_LABELS),
        "labeled_at": rng.choice(SCRAPE_TIMES),
    }


def _random_line(rng: Random, texts: list[str | None]) -> str:
    row = _random_post(rng, texts)
    row["scrape_timestamp"] = int(row.pop("scraped_at").timestamp())
    edge_case_overrides = [
        {"post_id": 7},
        {"post_id": 7.5},
        {"text": True},
        {"entity": ["Abc"]},
        {"author": "ann"},
        {"media": [{}]},
        {"author": {"id": 9_300_000_000_000_017_961}},
        {"author": {"id": "a1", "followers": "many"}},
        {"post_timestamp": "1"},
        {"post_timestamp": 1.0},
        {"post_timestamp": 2**63},
        {"scrape_timestamp": None},
    ]
    line = json.dumps(
        row | rng.choice([{}] * 20 + edge_case_overrides),
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        [
            *[line] * 25,
            f" {line}\r",
            line[:-5],
            line + "x",
            line + line,
            "",
            "  ",
            "\t",
            "[]",
            "{}",
        ]
    )
