"""Small edge-case tables. All names, texts and malformed lines are synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "text": pa.string(),
    "bool": pa.bool_(),
    "time": pa.timestamp("us"),
    "texts": pa.list_(pa.string()),
    "floats": pa.list_(pa.float32()),
}
_COLUMNS = {
    "feed_lines": "line_id long, feed text, line_text text, sent_at time, received_at time, drop_no int",
    "device_types": "device_type text, type_group text, alarm_above double",
    "car_brands": "brand text, market_tier text",
    "car_messages": """message_id long, topic text, partition_no int, msg_offset long, msg_key text, msg_value text,
        received_at time""",
    "car_facts": """fact_id long, listing text, op text, changed_at time, committed_at time, writer text, brand text,
        build_year int, engine_cc int, power_kw int, length_mm int, seats int, price int, car_model text""",
    "members": """member_id long, handle text, member_role text, readers long, rating double, past_works int,
        tag_list texts, blocked_handles texts, blocked_ads texts""",
    "campaigns": """campaign_id long, advertiser_id long, ad_name text, bid_cents int, deposit_cents long,
        tag_list texts, min_readers long, min_ability double, blocked_handles texts, search_phrase text""",
    "articles": """article_id long, author_id long, submitted_at time, tag_list texts, max_ads int, body text,
        sentiment int, token_labels texts""",
    "claims": """claim_id long, article_id long, reformer_id long, campaign_id long, claimed_at time,
        submitted_at time, passed bool""",
    "ad_events": """event_id long, campaign_id long, claim_id long, reader_id long, kind text, occurred_at time,
        received_at time""",
    "word_vectors": """word text, in_vec floats, out_vec floats, is_function_word bool, relation_name text,
        related_word text""",
    "game_frames": """episode_id long, frame_no int, played_at time, agent_version int, state_id long, screen floats,
        action_no int, reward int, game_over bool""",
    "embeddings": "vec_id long, embedding floats, label int",
}
MAX_INT = 2**31 - 1


def at(minutes: float = 0, days: int = 0, micros: int = 0) -> datetime:
    """Return a timestamp offset from 2024-03-10 01:30, 30 minutes before DST starts in North America."""
    return datetime(2024, 3, 10, 1, 30) + timedelta(
        days=days, minutes=minutes, microseconds=micros
    )


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every table as Parquet and return the directory path. Tables omitted from `rows` are written empty."""
    for table_name, columns in _COLUMNS.items():
        schema = pa.schema(
            (column, _TYPES[type_name])
            for column, type_name in map(str.split, columns.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
        )
    return str(folder)


def feed_lines() -> list[tuple]:
    word_lines = [
        ("   ", at(500), 0),
        ("no time", None, 0),
        ("a  b ", at(0), 2),
        ("", at(1), 2),
        (" a", at(30, micros=999), 2),
        ("closed", at(14, micros=59_999_999), 3),
        ("half open", at(15), 3),
        ("on the mark", at(20), 3),
        ("A a\tb a b é é \U0001f600 ￮", at(31), 3),
        ("", at(65), 7),
        ("long gone", at(0), 8),
        ("a " * 3000, at(66), 8),
        ("  ", at(900), 9),
    ]
    signals = [
        "1",
        "+4",
        ".5",
        "5.",
        "25E-1",
        "-3.5",
        "2.2",
        "10",
        "10.000001",
        "1e999",
        "NaN",
        "Infinity",
        "",
        ".",
    ]
    signals += ["7d", "0x1p3", "1_0", "٣", "12\u0085"]
    dates = [
        "2024-02-30",
        "2023-13-05",
        "2024-3-0",
        "1900-0-0",
        "2999-99-99",
        "1899-1-1",
        "3000-1-1",
        "2024-001-1",
    ]
    dates += ["2024-02", "2024-1-1 ", "", "٢٠٢٤-1-1"]
    readings = [["d1", "phone", signal, "2024-1-1"] for signal in signals] + [
        ["d2", "car", "11", day] for day in dates
    ]
    readings += [["", "", "12", "2024-1-1"], ["d3", "Phone", " 3 ", "2024-1-1"]]
    readings += [["d4", "kite", "1", "2024-1-1", "x", ""], ["d5", "car", "1"], [""]]
    readings += [["d1", "car", "6", "2024-1-1"]] * 25
    people = [
        "amy,30",
        "bob,x",
        "cy",
        "",
        "   ",
        ",",
        '"Lee, Jo",007',
        '"",+5',
        " pad , 5",
        "big,2147483648",
    ]
    people += [
        "name,age",
        "low,-2147483648,extra",
        "#hash,1",
        '"back\\",2',
        "digits,٣",
        'quoted,"41"',
    ]
    people += ["amy,30", "half,31.5", "\t", "\f"]

    lines = [("words", text, sent_at, drop_no) for text, sent_at, drop_no in word_lines]
    for feed, separator in [("device_file", "\t"), ("device_socket", " ")]:
        for n, fields in enumerate(readings):
            lines.append(
                (feed, separator.join(fields), at(n) if n % 9 else None, n // 30)
            )
    lines += [("people_csv", text, None, 0) for text in people]
    return [
        (n, feed, text, sent_at, at(n / 12), drop_no)
        for n, (feed, text, sent_at, drop_no) in enumerate(lines)
    ]


def device_types() -> list[tuple]:
    return [("phone", "mobile", 4.0)] * 2 + [
        ("car", None, None),
        (None, "x", 1.0),
        ("idle", "y", 0.0),
    ]


def car_request(brand: object = "Alfa", **overrides) -> str:
    features = {
        "build_year": 2020,
        "engine_cc": 1000,
        "power_kw": 50,
        "length_mm": 4000,
        "seats": 4,
        "price": 900,
    }
    return json.dumps({"brand": brand, **features, **overrides})


def car_messages() -> list[tuple]:
    valid_json = car_request()
    values = [
        valid_json,
        valid_json,
        car_request(price=5),
        car_request(seats=5),
        car_request(seats=2),
        car_request(seats=9),
    ]
    values += [
        car_request(brand)
        for brand in ["Beta", "Idle", "ALFA", "Alfa ", "", "Zeta", None, 7, ["Alfa"]]
    ]
    values += [
        car_request(price=price)
        for price in ["900", 900.0, None, MAX_INT, MAX_INT + 1, -MAX_INT - 1, True]
    ]
    values += [
        car_request(note={"brand": 1, "price": "x"}),
        f" {valid_json}\n",
        valid_json.replace("900", "9e2"),
        valid_json[:-1],
    ]
    values += [
        f"{valid_json} x",
        f"{valid_json}]",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        "{}",
        "null",
        "",
        None,
    ]
    # Synthetic JSON injection attempts that close the object early and spoof the end-of-message marker.
    values += [f'{valid_json},{{"_end":{marker}}}]' for marker in ("true", '"true"')]
    keys = ["new", "new", "new", "L1", "R1", None]
    rows = [
        (n, "cars_web", 0, n, keys[n % 6], value, at(n // 3))
        for n, value in enumerate(values)
    ]
    extra_topic_keys = [("cars_dealer", key) for key in (None, "R1", "gone")] + [
        ("cars_test", "t"),
        ("CARS_WEB", "t"),
    ]
    return rows + [
        (100 + n, topic, 1, n, key, valid_json, at(0))
        for n, (topic, key) in enumerate(extra_topic_keys)
    ]


def car_facts() -> list[tuple]:
    rows = []

    def add_fact(
        listing,
        day,
        op="update",
        writer="sync-1.3",
        brand="Alfa",
        seats=4,
        model="A",
        price=100,
        commit_delay_days=0,
    ):
        attributes = (
            [None] * 8
            if op == "delete"
            else [brand, 2020, 1000, 50, 4000, seats, price, model]
        )
        changed_at = datetime(2024, 3, day)
        rows.append(
            (
                len(rows) + 1,
                listing,
                op,
                changed_at,
                changed_at + timedelta(days=commit_delay_days),
                writer,
                *attributes,
            )
        )

    for n, (seats, model) in enumerate(
        [(4, "A")] * 6 + [(5, "B")] * 4 + [(5, "A"), (2, "a"), (2, "B")]
    ):
        add_fact(f"L{n}", 1 + 2 * n, seats=seats, model=model, price=MAX_INT)
    for n, seats in enumerate([4, 4, 5, 5, 2, 9]):
        add_fact(f"R{n}", 20, writer="review", seats=seats)
    add_fact("only", 3, brand="Beta", model="C")
    add_fact("gone", 2)
    add_fact("gone", 14, "delete")
    add_fact("gone", 5, commit_delay_days=20)
    add_fact("back", 4, "delete")
    add_fact("back", 15)
    add_fact("tie", 6, "delete")
    add_fact("tie", 6, price=None)
    add_fact("falsely deleted", 7)
    add_fact("falsely deleted", 8, "delete", "sync-1.4")
    add_fact("invented", 8, writer="sync-1.4", brand="Zeta")
    add_fact("overpriced", 7, model=None)
    add_fact("overpriced", 9, writer="sync-1.4", price=10_000, brand=None)
    return rows + rows[::3]


def members() -> list[tuple]:
    return [
        (
            1,
            "ann",
            "author",
            1000,
            9.0,
            None,
            [" Food", "food", None, ""],
            ["rex", None],
            ["ad-2"],
        ),
        (2, "bea", "author", None, None, None, None, None, [None]),
        (3, "cat", "author", 2**62, 0.0, None, ["\tcars"], [], None),
        (4, "rex", "reformer", None, 5.0, 500, None, None, None),
        (5, "sam", "reformer", 10, 10.0, 0, [], None, ["ad-1"]),
        (6, "tom", "reformer", None, None, None, None, None, None),
        (7, "Ann", "editor", 5000, 7.0, -20, None, None, None),
        (8, "uma", "reformer", None, 4.999, 100, None, None, None),
        (9, "val", "author", 999, -1.0, None, None, None, None),
    ]


def campaigns() -> list[tuple]:
    return [
        (1, 1, "ad-1", 1000, 1, ["FOOD", "cars "], 1000, 5.0, None, "W1 w2, w1!"),
        (
            2,
            1,
            "ad-2",
            MAX_INT,
            None,
            ["food", "food"],
            None,
            None,
            ["sam", None],
            "...",
        ),
        (3, 2, "ad-3", 1000, None, ["cars"], 2**62 + 1, -2.0, ["bea"], None),
        (4, 3, "ad-4", 0, 10**9, None, -5, 0.5, [], "the"),
        (5, 4, "ad-5", 7, 5, [None, " ", "food"], None, 9.0, ["ANN"], "unheard straße"),
    ]


def claims() -> list[tuple]:
    rng, rows = random.Random(1), []
    for claim_id in range(1, 150):
        claimed_at = at(rng.randrange(8) * 10)
        submitted_at = rng.choice(
            [
                None,
                claimed_at,
                claimed_at + timedelta(hours=2),
                claimed_at + timedelta(microseconds=1),
            ]
        )
        article_id = rng.choice([1, rng.randrange(1, 18), 999])
        passed = rng.choice([True, True, True, False, None])
        rows.append(
            (
                claim_id,
                article_id,
                rng.randrange(1, 11),
                rng.randrange(1, 7),
                claimed_at,
                submitted_at,
                passed,
            )
        )
    return rows


def ad_events() -> list[tuple]:
    rng, rows = random.Random(2), []
    for event_id in range(1, 900):
        occurred_at = at(
            rng.choice([0, 30, 60, 61]),
            rng.choice([0, 0, 1, 9]),
            rng.choice([0, 0, 1, 1999]),
        )
        campaign_id = rng.choice([None, 1, 1, 2, 3, 5, 6])
        claim_id = rng.choice([None, 5, rng.randrange(1, 160)])
        kind = rng.choice(["view"] * 12 + ["click", "click", "share", "View"])
        received_at = occurred_at + timedelta(days=rng.choice([0, 0, 12]))
        rows.append(
            (
                event_id,
                campaign_id,
                claim_id,
                rng.choice([None, 1, 2]),
                kind,
                occurred_at,
                received_at,
            )
        )
    return rows + rows[::7] + rows[:1] * 400


def articles() -> list[tuple]:
    rng = random.Random(3)
    topics = [[f"w{a}{b}" for b in "abcdefgh"] for a in "xyz"]
    bodies = [
        None,
        "",
        "12 — !",
        "Solo",
        "the the the",
        "Straße ÉCOLE école w1w2 漢字。\U0001d4b3y",
    ]
    bodies += ["unknown words only"]
    bodies += [
        "$1,234.567 ¥5 $,1 $12,34 $1.5 ￥9 $007",
        "2024-02-30 2024-1-2-2024-3-4 12024-1-1 2024-1-123 0000-1-1",
    ]
    for n in range(45):
        bodies.append(
            " ".join(
                rng.choices(
                    ["the", "of", "rare", *topics[n % 3]], k=rng.randrange(2, 60)
                )
            )
        )
    bodies += [bodies[-1], bodies[-1].upper(), "wxa the " * 900]

    def make_token_labels(n: int, body: str | None) -> list | None:
        aligned_labels = [
            "PER" if word == "wxa" else None if word == "of" else "O"
            for word in (body or "").split()
        ]
        return [None, aligned_labels, aligned_labels, aligned_labels + ["O"]][n % 4]

    def make_article(n: int, body: str | None) -> tuple:
        author_id = [1, 2, 3, 4, 9, 77][n % 6]
        tags = [None, [], ["Cars", "food "], ["cars"]][n % 4]
        max_ads = [None, 0, 1, 2, 9, -1][n // 2 % 6]
        sentiment = [1, 0, 0, 1, 0, None, 2][n % 7]
        return (
            n,
            author_id,
            at(days=n // 4),
            tags,
            max_ads,
            body,
            sentiment,
            make_token_labels(n, body),
        )

    return [make_article(n, body) for n, body in enumerate(bodies, 1)]


def word_vectors() -> list[tuple]:
    words = ["the", "of", "solo", "école", "unused", "zero", "twin", "Twin"]
    words += [f"w{a}{b}" for a in "xyz" for b in "abcdefg"]
    vectors = dict(
        zip(
            words,
            np.random.default_rng(4)
            .normal(0, 0.3, (len(words), 2, 24))
            .astype(np.float32),
        )
    )
    vectors["zero"][:] = vectors["wzg"][:] = 0
    vectors["twin"], vectors["Twin"] = vectors["wxa"], 2 * vectors["wxa"]
    related_words = {
        "wxa": "wya",
        "wxb": "wyb",
        "wxc": "absent",
        "zero": "wyd",
        "wxe": "zero",
        "wxf": "wxa",
    }
    relations = {
        word: ("pairing", related_word) for word, related_word in related_words.items()
    }
    relations |= {"wza": ("lonely", "wzb"), "wzc": ("lonely", None)}
    relations |= {"wzd": ("lost", "absent"), "wze": ("lost", "zero")}
    return [
        (
            word,
            *vectors[word].tolist(),
            word in ("the", "of"),
            *relations.get(word, (None, None)),
        )
        for word in words
    ]


def game_frames() -> list[tuple]:
    rng, rows = random.Random(5), []
    episode_frames = [
        range(-2, 9),
        [0, 1, 3, 4],
        [7],
        [MAX_INT - 3, MAX_INT - 2, MAX_INT - 1, MAX_INT],
        range(3690, 3740),
    ]
    episode_frames += [
        [0, 3715, 3716, 7431, 7432, 20_000],
        *(range(rng.randrange(1, 30)) for _ in range(20)),
    ]
    for episode, frame_numbers in enumerate(episode_frames):
        for frame in frame_numbers:
            state = rng.choice([1, rng.randrange(12)])
            played_at = at(days=rng.choice([0, 2, 3, 9]), micros=rng.randrange(2))
            reward = rng.choice([None, 0, 0, 1, -3, 10])
            screen = [state / 8, state % 3, 1.0, -state / 4]
            version = rng.randrange(3)
            action = rng.randrange(4)
            game_over = rng.random() < 0.1
            rows.append(
                (
                    episode,
                    frame,
                    played_at,
                    version,
                    state,
                    screen,
                    action,
                    reward,
                    game_over,
                )
            )
    return rows + rows[::5]


def embeddings() -> list[tuple]:
    labels = [-7, 3, 500, 3, None, -7, 500]
    vectors = np.random.default_rng(6).normal(size=(70, 64))
    vectors[:, 0] = 1
    rows = [
        (n, (vector + n % 7 * np.eye(64)[1]).tolist(), labels[n % 7])
        for n, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 63,
        [0.0] * 65,
        *(
            [invalid_value] + [0.0] * 63
            for invalid_value in (None, float("nan"), float("-inf"))
        ),
    ]
    return rows + [(101 + n, vector, 9) for n, vector in enumerate(invalid_vectors)]


def build_all_tables() -> dict[str, list[tuple]]:
    builders = [
        feed_lines,
        device_types,
        car_messages,
        car_facts,
        members,
        campaigns,
        claims,
        ad_events,
    ]
    builders += [articles, word_vectors, game_frames, embeddings]
    brands = [("Alfa", "budget"), ("Beta", None), ("Idle", "luxury")]
    return {"car_brands": brands} | {
        builder.__name__: builder() for builder in builders
    }
