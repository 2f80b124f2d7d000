"""A small synthetic catalog of edge-case rows, with recommendation requests against it."""

import math
import random
from datetime import date, datetime

from tests.support import write_tables

WORDS = "space war love story night city river ghost ÉTÉ straße Москва カタカナ r2_d2 1984 the of".split()
GENRES = [
    {"id": "drama", "name": "Drama"},
    {"id": "scifi", "name": "Science Fiction"},
    {"id": None, "name": "Odd"},
    None,
]
EDGE_CASE_OVERVIEWS = [
    "",
    " \n ",
    "the of a",
    None,
    'a "quoted", back\\slashed\r\nline \\" end\\',
    "\xa0padded\ttext ",
    "cafe\u0301 o'neil well-known 🎬",
    "x" * 800,
    "\n\n".join(" ".join(WORDS * 3) for _ in range(4)),
]


def make_title_rows() -> list[dict]:
    """Build title rows. A third share the same title and text features; some ids repeat with different values."""
    rng = random.Random(7)
    rows = []
    for row_no in range(150):
        row = {
            "row_no": row_no,
            "id": rng.choice(rows)["id"] if row_no % 25 == 24 else 1000 - 7 * row_no,
            "show_type": rng.choice(["movie"] * 10 + ["series"] * 10 + ["Movie", None]),
            "title": rng.choice([f"Title {row_no}"] * 12 + ["TITLE 1", "", None]),
            "overview": " ".join(rng.choices(WORDS, k=rng.randint(1, 6))),
            "genres": rng.choice(
                [None, [], rng.sample(GENRES, 1), rng.sample(GENRES, 2)]
            ),
            "cast_members": rng.choice(
                [None, [], ["Ann Lee", None], ["Bo Wu, Jr.", "Ann Lee"]]
            ),
            "directors": rng.choice([None, ["Cy O'Neil"]]),
            "episode_count": rng.choice(
                [8.0, 8.0, 10.0, 16.0, 24.0, 400.0] * 3 + [None, math.nan, math.inf]
            ),
            "season_count": float(rng.randint(1, 3)),
        }
        if row_no % 3 == 0:
            row |= {
                "title": "Copy",
                "overview": "space war",
                "genres": GENRES[:1],
                "cast_members": None,
                "directors": [],
            }
        elif row_no % 4 == 1:
            row |= {
                "overview": EDGE_CASE_OVERVIEWS[row_no // 8 % 9],
                "genres": None,
                "cast_members": [],
                "directors": None,
            }
        rows.append(row)
    rng.shuffle(rows)
    return rows


def make_request_rows() -> list[dict]:
    rng = random.Random(11)
    return [
        {
            "request_id": request_id,
            "received_at": datetime(2024, 10, 1),
            "content_type": rng.choice(["movie", "show"] * 5 + ["series", None]),
            "title": rng.choice(
                [f"title {rng.randrange(150)}"] * 4
                + ["COPY", "COPY", " Copy", "", None]
            ),
            "genres": rng.choice([None] * 5 + ["[{'id': drama, 'name': Drama}]", "[]"]),
            "overview": rng.choice(
                [None] * 5 + ["", "unheard words", "Space LOVE москва"]
            ),
            "episode_count": rng.choice([None, "8", " 1e1 ", "about 8", "NaN", "-3"]),
            "season_count": rng.choice([None, "2", ""]),
            "shown_titles": rng.choice(
                [None, [], ["Copy", None, "Copy"], ["Title 2", "Title 4", "copy"]]
            ),
            "feedback": rng.choice(
                [None, "\xa0 ", "unheard", "more ghost story", "love the city"]
            ),
        }
        for request_id in range(120)
    ]


def write(output_dir) -> str:
    """Write the edge-case tables to ``output_dir``. Only movies have a registered model run."""
    return write_tables(
        output_dir,
        titles=make_title_rows(),
        rec_requests=make_request_rows(),
        stop_words=[{"word": "the"}, {"word": "of"}],
        most_popular=[
            {"show_title": title, "extraction_date": date(2024, 10, day)}
            for title, day in [
                ("Title 2", 8),
                ("Title 10", 8),
                ("Title 14", 8),
                (None, 8),
                ("Copy", 1),
            ]
        ],
        model_runs=[{"job_id": "a", "content_type": "movie", "model_path": "models/a"}],
        run_metrics=[{"job_id": "a", "content_type": "movie", "metric_name": "MAP@K"}],
    )
