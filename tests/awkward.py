"""Small synthetic input tables with edge-case rows and skewed keys."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sluicebox.sources.lines import RATING_HEADER, SURVEY_HEADER
from sluicebox.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "",
    " a",
    "A",
    "a,b",
    'q"q',
    "é",
    "e\u0301",
    "NA",
    "x\ny",
    "+",
    "\uff5e",
    "\U0001f600",
]

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write ``rows`` to Parquet as the input table ``name``."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_path(str(data_dir), name)
    )


def _make_survey_responses(rng: random.Random) -> list[tuple]:
    salaries = [
        "1,20,000",
        " 55 ",
        "6.5e+04",
        "-5",
        "0.5",
        ".25",
        "7.",
        "+8",
        "3000000000",
    ]
    salaries += ["45k", "72 000", "1.2.3", "1f", "0x1p3", "1e999", "5\n", "\t5"]
    salaries += ["\u0661\u06621", "9" * 90, None, "", "NA", "0.00", "NaN"]
    periods = ["Weekly", "MONTHLY", "Yearly", "weekly ", "Hourly", "NA", "", None]
    countries = [
        *EDGE_CASE_NAMES,
        None,
        "Total",
        "#1",
        "back\\slash",
        "b ",
        *["Hot"] * 8,
    ]
    countries += ["\0x"]
    return [
        (
            i,
            rng.choice(countries),
            None,
            rng.choice(salaries),
            rng.choice(periods),
            'a,"b"\r\n\\',
        )
        for i in range(300)
    ]


def _ratings(rng: random.Random, count: int, cold_start_ids: list[str]) -> list[tuple]:
    users = (
        [f"u{i}" for i in range(30)]
        + EDGE_CASE_NAMES
        + [None]
        + ["shared"] * 20
        + cold_start_ids
    )
    businesses = (
        [f"b{i}" for i in range(25)]
        + EDGE_CASE_NAMES
        + [None]
        + ["hot"] * 18
        + cold_start_ids
    )
    stars = [1.0, 2.0, 3.0, 4.0, 5.0] * 8 + [0.0, -2.0, 0.1, None, NAN, INF]
    return [
        (rng.choice(users), rng.choice(businesses), rng.choice(stars))
        for _ in range(count)
    ]


def _make_train_ratings(rng: random.Random) -> list[tuple]:
    # Every rater of "flat" averages 10 / 3: zero variance, but not exactly representable as a double.
    zero_variance_ratings = [
        (f"u{i}", "flat", stars) for i in range(7) for stars in (3.0, 3.0, 4.0)
    ]
    return [
        *_ratings(rng, 1100, []),
        *zero_variance_ratings,
        ("lone", "lonely", 2.0),
        ("u1", "huge", 1e5),
    ]


def _make_test_ratings(rng: random.Random) -> list[tuple]:
    return [
        *_ratings(rng, 400, ["new"] * 9),
        ("lone", "b1", 3.0),
        ("new", "lonely", 1.0),
    ]


def _make_review_words(rng: random.Random) -> list[tuple]:
    words = [
        *EDGE_CASE_NAMES,
        None,
        "10",
        "2",
        "null",
        *(f"w{i}" for i in range(25)),
        *["the"] * 20,
    ]
    review_ids = [*(f"r{i}" for i in range(150)), "", None, "r,1", *["hot"] * 70]
    itemset_rows = [(f"r{i}", word) for i in range(12) for word in ("p", "q", "r", "s")]
    return [
        (rng.choice(review_ids), rng.choice(words)) for _ in range(1800)
    ] + itemset_rows


def _make_documents(rng: random.Random) -> list[tuple]:
    topics = [["a", "b", "c", "the", "the"], ["x", "y", "the", "", "A"]]
    topics += [["\U0001f600", "\uff5e", "a"]]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=rng.randint(1, 25)))
        for _ in range(70)
    ]
    texts += [
        None,
        "",
        "   ",
        " a",
        "a  b ",
        "a\tb\u00a0c",
        "a\r\nb",
        "\ufeffa",
        *["x y the"] * 30,
    ]
    return [(7 * i - 50, text) for i, text in enumerate(texts)]


def _make_centroids() -> list[tuple]:
    duplicate_centroids = [
        (cluster, term, 2.0) for cluster in (9, 4) for term in ("a", "b", "unused")
    ]
    return [
        *duplicate_centroids,
        (-1, "x", 1.5),
        (-1, "", 1.0),
        (2**40, "\uff5e", 3.0),
        (5, "far", 99.0),
    ]


def _make_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [[rng.gauss(i % 3, 1) for _ in range(64)] for i in range(40)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([value] + [1.0] * 63 for value in (None, NAN, INF)),
    ]
    all_vectors = [*vectors, *[vectors[0]] * 25, *invalid_vectors]
    return [(i, vector, i % 3 or None) for i, vector in enumerate(all_vectors)]


def _make_posts(rng: random.Random) -> list[tuple]:
    phrases = ["Anime", "#MANGA", "tv-books", "tv2", "e_books", "cartoons\n"]
    phrases += [
        "boo\u212as",
        "\u017ftv",
        "\U0001d49canime",
        "tv\U0001d49c",
        "\U0001f600tv",
    ]
    phrases += ["#a#b", "##c", "&#x", "#1", "#1_é"]
    tags = [*EDGE_CASE_NAMES, None, *(f"t{i}" for i in range(900)), *["hot"] * 450]
    start = datetime(2024, 3, 4, 22, tzinfo=UTC)
    rows = []
    for i in range(500):
        received_at = start + timedelta(
            seconds=400 * i + rng.choice([0, 0, 9.999999, -90_000])
        )
        delay = rng.choice([1, 5, 3600, 3600.000001, 200_000, -500_000, None])
        created_at = None if delay is None else received_at - timedelta(seconds=delay)
        text = rng.choice([None, "", *[" ".join(rng.choices(phrases, k=3))] * 8])
        hashtags = rng.choice([None, [], *[rng.choices(tags, k=rng.randint(1, 8))] * 6])
        post_id = 2**60 + rng.choice([0, i, i])
        lang = rng.choice(["en", "en", "en", "EN", "", None])
        rows.append(
            (3 * i - 100, post_id, created_at, received_at, lang, text, hashtags)
        )
    rng.shuffle(rows)
    return rows


def _make_line_rows(lines: list[str]) -> list[tuple]:
    return [(10 + 2 * i, f"file{i // 50}", line) for i, line in enumerate(lines)]


def _make_survey_lines() -> list[tuple]:
    valid_lines = [
        "1,A,b,5,Weekly,NA",
        '"2","a,b","","""",c\\, x ',
        "3,,,,,",
        f"{'9' * 18},a,b,c,d,e",
    ]
    valid_lines += ['4,a,b,c,d,"' + '""x' * 9000 + '"', "5,a,b,c,d,e\n", valid_lines[0]]
    malformed_lines = [
        "",
        "1,a",
        "1,a,b,c,d,e,f",
        '1,a,b,c,d,"e',
        '1,a"b,c,d,e,f',
        '1,"a"b,c,d,e,f',
    ]
    malformed_lines += ["x,a,b,c,d,e", ",a,b,c,d,e", " 1,a,b,c,d,e"]
    malformed_lines += [f"{'9' * 19},a,b,c,d,e", "\u0661,a,b,c,d,e"]
    return _make_line_rows(
        [
            SURVEY_HEADER,
            *valid_lines,
            SURVEY_HEADER,
            *malformed_lines,
            SURVEY_HEADER.lower(),
        ]
    )


def _make_rating_lines(rng: random.Random) -> list[tuple]:
    stars = [
        "1",
        "2",
        "3.0",
        "5",
        " 4 ",
        "0",
        "-1",
        "3.5e0",
        "NA",
        "NaN",
        "",
        "4,5",
        "4f",
        "1e999",
    ]
    lines = [
        f"u{rng.randrange(34)},b{rng.randrange(28)},{rng.choice(stars)}"
        for _ in range(250)
    ]
    leading_lines = [
        RATING_HEADER,
        "u2,b2,1e300",
        "",
        ",b1,3",
        "u1;b1;3",
        '"u1",b1,2',
        "shared,new,4",
    ]
    return _make_line_rows(
        [*leading_lines, *lines, RATING_HEADER, "u2,b2,3", "u1,huge,1", "u2,huge,2"]
    )


def _make_basket_lines(rng: random.Random) -> list[tuple]:
    words = ["the", "w1", "w2", "p", "q", "fresh", "NA", " a", 'q"q']
    lines = [f"r{rng.randrange(100, 200)},{rng.choice(words)}" for _ in range(400)]
    # Add enough baskets to raise the support threshold, so that some itemsets become infrequent.
    lines += [f"n{i},the" for i in range(1100)] + ["", "r1", "r1,", ",w", "r1,a,b"]
    rng.shuffle(lines)
    return _make_line_rows(lines)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write every input table to ``data_dir`` and return the directory path."""
    rng = random.Random(7)
    watched_itemsets = [
        [],
        [None],
        ["the"],
        ["w1", "the", "w1", None],
        ["the", "w1"],
        [""],
        ["absent", "p"],
    ]
    watched_itemsets += [
        ["s", "r", "q", "p"],
        ["\U0001f600", "\uff5e"],
        [f"w{i}" for i in range(25)],
    ]
    rows_by_table = {
        "survey_responses": _make_survey_responses(rng),
        "train_ratings": _make_train_ratings(rng),
        "test_ratings": _make_test_ratings(rng),
        "review_words": _make_review_words(rng),
        "watched_itemsets": list(enumerate(watched_itemsets)),
        "review_texts": _make_documents(rng),
        "start_centroids": _make_centroids(),
        "embeddings": _make_embeddings(rng),
        "posts": _make_posts(rng),
        "survey_lines": _make_survey_lines(),
        "rating_lines": _make_rating_lines(rng),
        "basket_lines": _make_basket_lines(rng),
    }
    for name, rows in rows_by_table.items():
        write_table(data_dir, name, rows)
    return str(data_dir)
