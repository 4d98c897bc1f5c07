"""Small input tables covering edge cases. All names, lines and scores are synthetic."""

from datetime import datetime
from itertools import product
from random import Random

from tests.support import write_rows

NAN = float("nan")

NAMES = (
    "Abel, Mr. Tom",
    "Abel, Mrs. Ann",
    " Abel , Miss. Eve",
    "\u00a0Abel\t,\u2003Master\u00a0. Kit",
    "ABEL, MR. TOM",
    "Birch, Mlle. Zoe",
    "Birch, Ms. Ida",
    "Birch, Mme. Una",
    "Crane, the Countess. of (Lu)",
    "Crane, Dona. Ola",
    "Ren\u00e9, Dr. Al",
    "Rene\u0301, Rev. Bo",
    "No comma. At all",
    "Dove, Mr without period",
    "Dove, Jr, Mr. Ed",
    "St. Elm, Mr. Hal",
    ",.",
    "",
    "Fen, \U0001d410. Astral",
    "Fen, \uff31. Wide",
    "Gale, Mr.\nBroken",
    "Long" * 3000 + ", Mr. " + '"x"' * 3000,
    "Hart, Ageless. Ned",
)
TICKETS = (
    "1001",
    "1001",
    "1001 ",
    "LINE",
    "LINE 7",
    "PC 17",
    "p.c./ 17",
    "C.A.\t33",
    "A/5 21",
    "\u00a0STON\u2009 2. 31",
    "./ 5",
    "",
    " ",
    "W.\u00a09",
)
SEXES = ("male", "male", "male", "female", "female", "Male", " female", "FEMALE x", "")
AGES = (
    None,
    NAN,
    0.0,
    0.5,
    5.0,
    5.5,
    12.0,
    15.0,
    17.0,
    18.0,
    19.0,
    35.0,
    60.0,
    60.5,
    100.0,
    101.0,
)
FARES = (None, NAN, 0.0, 7.25, 7.25, 8.05, 31.0, 512.33)
CABINS = (None, None, None, "", "C85", "c1", "F G73", " A1", "\U0001d4001")
PORTS = (None, "S", "S", "C", "Q", "s", "", "X")

HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)

# Raw CSV lines, most deliberately malformed, with the expected validation status of each in a labelled file.
LINE_CASES = (
    ('1,1,2,"Abel, Mr. Tom ""T""",male,30.5,0,0,PC 1,7,C1,S', "accepted"),
    ('"2","0","3","A",female,"","1","0"," 9 ",,"",""\r', "accepted"),
    ("0000000000000000000000003,01,003,#B,male,007.50,0,0,1,0,,", "accepted"),
    ('9223372036854775807,0,1,"""",male,,2147483647,0,1,,,Q', "accepted"),
    ('4,0,1,"' + 'long, ""name"" ' * 4000 + '",male,1,0,0,1,1,,S', "accepted"),
    ("5,0,1,Back\\slash\rinside,male,1,0,0,1,1,,S\r\r", "accepted"),
    (None, "skipped"),
    ("", "skipped"),
    ("\r", "skipped"),
    (" ", "shape"),
    ("6,0,1,Abel, Mr. Tom,male,1,0,0,1,1,,S", "shape"),
    ("6,0,1,A,male,1,0,0,1,1,", "shape"),
    ('6,0,1,"A,male,1,0,0,1,1,,S', "shape"),
    ('6,0,1,A "B",male,1,0,0,1,1,,S', "shape"),
    ('6,0,1,"A" ,male,1,0,0,1,1,,S', "shape"),
    ('6,0,1,A,male,1,0,0,1,1,,"S""', "shape"),
    ("6,,1,A,male,1,0,0,1,1,,S", "missing"),
    ('x,7,1,"",male,1,0,0,1,1,,S', "missing"),
    (HEADER, "number"),
    ("\ufeff6,0,1,A,male,1,0,0,1,1,,S", "number"),
    ("9223372036854775808,0,1,A,male,1,0,0,1,1,,S", "number"),
    ("6,0,1,A,male,1,2147483648,0,1,1,,S", "number"),
    ("6,-1,1,A,male,1,0,0,1,1,,S", "number"),
    ("6,0,1,A,male,1e1,0,0,1,1,,S", "number"),
    ("6,0,1,A,male,.5,0,0,1,1,,S", "number"),
    ("6,2,1,A,male,1,0,0,1,5.,,S", "number"),
    ("6,0, 1,A,male,1,0,0,1,1,,S", "number"),
    ("6,0,\u0661,A,male,1,0,0,1,1,,S", "number"),
    ("6,2,1,A,male,1,0,0,1,1,,S", "range"),
    ("6,0,0,A,male,1,0,0,1,1,,S", "range"),
    ("6,0,4,A,male,1,0,0,1,1,,S", "range"),
)

TRAIN_IDS = range(1, 151)
TEST_IDS = range(201, 261)


def make_timestamp(day: int) -> datetime:
    return datetime(2024, 3, day)


def _random_passenger_details(rng: Random, names) -> tuple:
    choice = rng.choice
    name = choice(names)
    age = None if "Ageless" in name else choice(AGES)
    ticket = "HOT 1" if rng.random() < 1 / 3 else choice(TICKETS)
    family_counts = choice((0, 0, 1, 3, 9)), choice((0, 0, 1, 2))
    return (
        choice((1, 2, 3)),
        name,
        choice(SEXES),
        age,
        *family_counts,
        ticket,
        choice(FARES),
        choice(CABINS),
        choice(PORTS),
    )


def _make_manifest_lines(rng: Random) -> list[tuple]:
    rows = [
        ("odd.csv", line_no, True, text, make_timestamp(2), make_timestamp(3))
        for line_no, (text, _) in enumerate(LINE_CASES, start=2)
    ]
    rows += [
        (
            "only_header.csv",
            1,
            True,
            LINE_CASES[0][0],
            make_timestamp(1),
            make_timestamp(1),
        )
    ]
    for (name, labelled), export_day in zip(
        product(("a", "B", "\u00e9"), (True, False)), (4, 4, 4, 5, 3, 5)
    ):
        for line_no in range(1, 25):
            label = [str(rng.randrange(2))] if labelled else []
            fields = [
                str(rng.choice((1, 7, 8, 201, 202, 900, 901))),
                *label,
                rng.choice("123"),
                '"Ivy, Mr. J"',
            ]
            text = ",".join(
                [*fields, rng.choice(SEXES), rng.choice(("", "20")), "0,0,77,,,S"]
            )
            rows.append(
                (
                    f"{name}_{labelled}.csv",
                    line_no,
                    labelled,
                    text,
                    make_timestamp(export_day),
                    make_timestamp(20 - export_day),
                )
            )
    rows.append(
        (
            "same.csv",
            2,
            True,
            "150,1,1,Same,male,,0,0,5,,,",
            make_timestamp(9),
            make_timestamp(9),
        )
    )
    return rows + rows[::3]


def _random_probability(rng: Random) -> float | None:
    return rng.choice(
        (None, NAN, 0.0, 0.5, 0.5, 1.0, *[rng.randrange(1025) / 1024] * 12)
    )


def _make_heldout_scores(rng: Random, labels: dict[int, int]) -> list[tuple]:
    models = ("linear", "bagged", "boost_a", "boost_b", "kernel", "Linear")
    rows = [
        (passenger_id, model, seed, passenger_id % 5, _random_probability(rng))
        for model, seed, passenger_id in product(models, (42, -7), (*TRAIN_IDS, 999))
    ]
    survivor_ids = [passenger_id for passenger_id, label in labels.items() if label]
    non_survivor_id = next(
        passenger_id for passenger_id, label in labels.items() if not label
    )
    rows += [
        (passenger_id, "constant", 42, passenger_id % 3, 0.25)
        for passenger_id in TRAIN_IDS
    ]
    rows += [
        (p, model, 1, p % 5, p / 256) for model, p in product(models, survivor_ids)
    ]
    rows += [
        (p, model, 2, p % 5, p / 256)
        for model, p in product(models, [*survivor_ids, non_survivor_id])
    ]
    return rows + rows[::7] + [(1, "failed", 42, 0, None)]


def _make_test_scores(rng: Random) -> list[tuple]:
    runs = ("main", "alt_a", "alt_b", "Main", "", "../up \u00e9=" + "x" * 300)
    choice = rng.choice
    rows = [
        (
            choice((*TEST_IDS, 1, 999)),
            choice(runs),
            choice((0, 1)),
            _random_probability(rng),
            make_timestamp(choice((1, 2, 3))),
        )
        for _ in range(900)
    ]
    boundary_scores = zip(TEST_IDS, (0.85, 0.15, 0.8, 0.2, 0.9, 0.1, 0.5, 0.35, 0.57))
    rows += [
        (p, run, seed, proba, make_timestamp(9))
        for (p, proba), run, seed in product(boundary_scores, runs[:3], (0, 1))
    ]
    return rows + rows[::5] + [(201, "failed", 0, None, make_timestamp(1))]


def _make_submissions(rng: Random) -> list[tuple]:
    rows = [
        ("whole", passenger_id, int(i < 22)) for i, passenger_id in enumerate(TEST_IDS)
    ]
    rows += [
        (
            set_name,
            rng.choice((*TEST_IDS, None, 999)),
            rng.choice((0, 0, 0, 1, 1, None, -1, 2)),
        )
        for set_name in ("noisy", "Noisy", "\U0001d410", "\uff31")
        for _ in range(70)
    ]
    return rows + [
        ("no_votes", None, 1),
        ("no_votes", 201, 0),
        ("no_votes", 201, 1),
        ("stranger", 555, 1),
    ]


def _make_experiments(rng: Random) -> list[tuple]:
    numeric = (None, [], ["age"], ["age", "age", None], ["fare", "age"], ["Age"])
    categorical = (None, ["sex"], ["sex", "age"])
    smoothing = (
        None,
        None,
        {"k_surname": None, "k_ticket": None},
        {"k_surname": 3, "k_ticket": None},
    )
    return [
        (
            exp_id,
            exp_id % 4 if exp_id < 40 else exp_id,
            rng.choice((None, "same")),
            rng.choice((None, 1, 1, 1, 2, exp_id, 777)),
        )
        + (rng.choice(numeric), rng.choice(categorical), rng.choice(smoothing))
        for exp_id in range(1, 43)
    ]


def _make_fold_results(rng: Random) -> list[tuple]:
    seeds = (42, 7, 21, 99, 123, 0, 1, 2, 3, 4, 55)
    rows = []
    for exp_id in (*range(1, 42), 777):
        base_accuracy = (
            0.8 if exp_id < 3 else rng.choice((0.8, 0.8005, 0.801, 0.803, 0.79))
        )
        for seed, fold in product(
            seeds[: 11 if exp_id < 3 else rng.choice((2, 5, 10, 11))], range(5)
        ):
            rows.append(
                (
                    exp_id,
                    seed,
                    fold,
                    base_accuracy - (0.01 if seed < 5 and exp_id % 3 == 0 else 0),
                    make_timestamp(2),
                )
            )
            if exp_id > 30:
                rows.append(
                    (
                        exp_id,
                        seed,
                        fold,
                        rng.choice((None, NAN, 0.7, 0.9)),
                        make_timestamp(rng.randint(1, 3)),
                    )
                )
    return [row for row in rows if row[:3] != (5, 7, 4)] + rows[:40]


def write_edge_case_tables(data_dir) -> None:
    rng = Random(5)
    train_rows = [
        (passenger_id, rng.randrange(2), *_random_passenger_details(rng, NAMES))
        for passenger_id in TRAIN_IDS[:-1]
    ]
    train_rows.append((150, 1, 1, "Same", "male", NAN, 0, 0, "5", None, None, None))
    tables = {
        "passengers_train": train_rows,
        "passengers_test": [
            (
                passenger_id,
                *_random_passenger_details(
                    rng, (*NAMES, "New, Unseen. A", "New, Unseen. B")
                ),
            )
            for passenger_id in TEST_IDS
        ],
        "saved_folds": [
            (passenger_id, rng.choice((0, 1, 2, 4)))
            for passenger_id in (*TRAIN_IDS[20:], 201, 999)
        ],
        "baseline_predictions": [
            (passenger_id, rng.randrange(2)) for passenger_id in (*TEST_IDS[5:], 999)
        ],
        "ports": [
            ("C", "Cove"),
            ("Q", "Quay"),
            ("S", "Sound"),
            ("Z", "Nobody's"),
            ("1", "Not a class"),
        ],
        "manifest_lines": _make_manifest_lines(rng),
        "heldout_scores": _make_heldout_scores(
            rng, {row[0]: row[1] for row in train_rows}
        ),
        "test_scores": _make_test_scores(rng),
        "submissions": _make_submissions(rng),
        "experiments": _make_experiments(rng),
        "fold_results": _make_fold_results(rng),
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_rows(data_dir, table_name, rows[part::2], part)
