"""A small shop dataset in which nearly every row is an edge case. All data, including corrupted text, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.queries.shop import SCHEMAS

NAN, INF = math.nan, math.inf
MEMBERS = ["hot"] * 6 + [
    "12",
    "012",
    "12.0",
    "12 ",
    "",
    None,
    "é",
    "e\u0301",
    "😀",
    "\uffee",
    "a",
    "b",
    "c",
]
OPERATING_SYSTEMS = (
    ["Velto"] * 4 + ["Quorix"] * 3 + ["velto", " Velto", "", None, "true", "Zuvé", "1"]
)
COUNTRIES = ["Marovel"] * 4 + [
    "Tarsk, Upper",
    'New "Free" Ombry',
    "",
    None,
    "NaN",
    "null",
]
PATHS = [
    "/",
    "/a",
    "",
    None,
    " /a ",
    '/q?"x",\\y\n\tz',
    "a\r\nb",
    "\r",
    '""',
    "\\N",
    "#x",
    "\\",
    "/" + "long" * 2_000,
]
EDGE_CASE_MODEL_NAME = "A/b=c %20 {é}* "
MODELS = (
    ["buyer_core"] * 4
    + ["buyer_promo"] * 2
    + [EDGE_CASE_MODEL_NAME, "", "007", "unconfigured"]
)
METRIC_TEXTS = [
    '{"accuracy": 0.5, "precision": 0.03125, "recall": 0.00015, "f1": 0.12345}',
    '{"accuracy": 0.75, "precision": 1, "recall": 1e-1, "f1": 0}',
    '{"accuracy": "NaN", "precision": "0.9", "recall": null, "f1": true}',
    '{"accuracy": -1, "Accuracy": 0.9, "f1": {"f1": 1}, "a.b": 0.9}',
    '{"accuracy": 0.9} trailing',
    '{"accuracy": 0.9',
    "{'accuracy': 0.9}",
    '[{"accuracy": 0.9}]',
    "",
]
EDGE_CASE_LINES = [
    "",
    " ",
    "null",
    '{"X": ["Velto", true, "Marovel", 3], "y": 1}\r',
    ' { "y" : -0.5 , "z" : [1, {"y": 2}], "X" : [ null , null , null , null ] } ',
    '{"X": ["Vel\\u0074o", false, "a\\"b\\\\c\\n", -7], "y": 1.999}',
    '{"X": ["Velto", true, "Marovel", 3], "y": 1e0}',
    '{"X": ["Velto", true, "Marovel", 3], "y": -1}',
    '{"X": ["Velto", true, "Marovel", 3], "y": 1e30}',
    '{"X": ["Velto", true, "Marovel", 3], "y": "1"}',
    '{"X": ["Velto", true, "Marovel", 3], "y": true}',
    '{"X": ["Velto", "true", "Marovel", 3], "y": 1}',
    '{"X": ["Velto", 1, "Marovel", 3], "y": 1}',
    '{"X": [7, true, "Marovel", 3], "y": 1}',
    '{"X": [["Velto"], true, {}, 3], "y": 1}',
    '{"X": ["Velto", true, "Marovel", "3"], "y": 1}',
    '{"X": ["Velto", true, "Marovel", 3.5], "y": 1}',
    '{"x": ["Velto", true, "Marovel", 3], "Y": 1}',
    '{"X": {"0": "Velto"}, "y": 1}',
    '{"X": ["Velto", true, "Marovel", 3], "y": 1} x',
    '{"X": ["Velto", true, "Marovel", 3], "y": 1},{"seal": 1}]',
    '[{"X": ["Velto", true, "Marovel", 3], "y": 1}]',
    '{"X": ["Velto", true, "Marovel", 3], "y": 1',
]
REPORTS = [
    "",
    "no marker, only Anomaly_Info\n",
    'h\r\nanomaly_info {\r\n  key: "os"\r\n  distance: 0.25\r\n  threshold: 1\r\n  note: "it\'s \\ é 😀\t"\r\n}\r\n',
    'anomaly_info { key: "" distance: -1 distance: 2 threshold: 3. }anomaly_infoanomaly_info { key: "cut',
    'anomaly_info {\n  key: "two\nlines"\n  distance: .5\n  threshold: 1e-3\n}\n',
]
EXPLANATIONS = [
    None,
    '{"attributions":{"os":0.25,"is_mobile":-1,"country":0,"pageviews":1e-3},"paths":10}',
    '{"attributions":{"os":"0.5","OS":1,"country":null,"pageviews":-0.5}}',
    '{"attributions":{"os":0.5}',
    '{"attributions":{"os":0.5}}}',
    '{"attributions":[1],"os":1}',
    '{"attributions":"{\\"os\\":1}"}',
    "😀",
    "\uffee",
]
ENDPOINTS = [
    "projects/1/e/7",
    "h://x/projects/1/e/7//",
    "projects/",
    "Projects/1",
    "projects/projects/2 ",
    None,
]
FILE_NAMES = ["test_a.jsonl"] * 4 + [
    "test_",
    "test_ é+%41.gz",
    "test_/../x",
    "Test_b",
    "testXc",
    "_test_d",
    "",
]

ALL_METRICS = ["accuracy", "precision", "recall", "f1"]
STRICT_THRESHOLDS = '{"os": 0.1, "is_mobile": 0, "country": 0.25, "pageviews": 0.01}'
MALFORMED_THRESHOLDS = (
    '{"os": "0.1", "OS": 0.1, "country": null, "is_mobile": true, "pageviews": 1e-2}'
)
CONFIGS = [
    (
        "buyer_core",
        "10",
        2,
        7,
        3_600,
        "batch",
        ALL_METRICS,
        "accuracy",
        0.5,
        True,
        True,
        0.5,
        7,
        0.0,
        STRICT_THRESHOLDS,
        STRICT_THRESHOLDS,
        STRICT_THRESHOLDS,
    ),
    (
        "buyer_promo",
        "9",
        0,
        14,
        60,
        "x",
        ["f1", None, "f1"],
        "a.b",
        0.5,
        False,
        True,
        1,
        -1,
        0.2,
        MALFORMED_THRESHOLDS,
        MALFORMED_THRESHOLDS,
        MALFORMED_THRESHOLDS,
    ),
    (
        EDGE_CASE_MODEL_NAME,
        "1",
        30,
        30,
        0,
        "",
        [],
        "recall",
        0.0,
        True,
        False,
        0.0,
        168,
        0.0,
        "[1]",
        STRICT_THRESHOLDS,
        STRICT_THRESHOLDS,
    ),
    (
        "",
        "x",
        7,
        8,
        -5,
        "batch",
        ["Recall"],
        "f1",
        -1.0,
        True,
        True,
        2.0,
        0,
        -1.0,
        STRICT_THRESHOLDS,
        "{",
        None,
    ),
    (
        "007",
        "404",
        1,
        0,
        60,
        "batch",
        ALL_METRICS,
        "precision",
        2.0,
        False,
        False,
        -1.0,
        None,
        0.3,
        None,
        STRICT_THRESHOLDS,
        "{} {}",
    ),
    (
        "backwards",
        "1",
        -1,
        -1,
        60,
        "batch",
        ALL_METRICS,
        "f1",
        0.1,
        True,
        True,
        None,
        1,
        0.1,
        None,
        STRICT_THRESHOLDS,
        STRICT_THRESHOLDS,
    ),
    (
        "no versions",
        None,
        1,
        1,
        60,
        "batch",
        ALL_METRICS,
        "f1",
        0.1,
        True,
        True,
        None,
        1,
        0.1,
        None,
        None,
        None,
    ),
]

DEPTH_TREE = {
    "feature": "pageviews",
    "at_most": 4.5,
    "if_null": "yes",
    "yes": -1,
    "no": 1.5,
}
DEVICE_TREE = {
    "feature": "is_mobile",
    "if_null": "no",
    "yes": DEPTH_TREE,
    "no": 0.3,
    "comment": None,
}
OS_TREE = {
    "feature": "os",
    "among": ["Velto", ""],
    "if_null": "no",
    "yes": DEVICE_TREE,
    "no": -0.4,
}
MISCASED_IF_NULL_TREE = {
    "feature": "country",
    "among": ["NaN"],
    "if_null": "Yes",
    "yes": 1,
    "no": 0,
}
MODEL_FILES = [
    ("buyer_core", "Model.txt", "not it"),
    (
        "buyer_core",
        "my model:1.pkl",
        json.dumps({"bias": -2, "trees": [OS_TREE, DEPTH_TREE, 0.25]}, indent=1),
    ),
    ("buyer_core", "older_model", json.dumps({"bias": 9, "trees": []})),
    ("buyer_promo", "../pickle", json.dumps({"bias": 0, "trees": []})),
    (EDGE_CASE_MODEL_NAME, "model", json.dumps({"bias": -1, "trees": [DEVICE_TREE]})),
    ("", "a.pkl", '{"bias": 1, "trees": ['),
    ("", "model", json.dumps({"bias": 0, "trees": []})),
    (
        "007",
        "model",
        json.dumps({"bias": 0, "trees": [{"feature": "age", "yes": 1, "no": 0}]}),
    ),
    (
        "no versions",
        "joblib",
        json.dumps({"bias": 0, "trees": [MISCASED_IF_NULL_TREE]}),
    ),
    ("unconfigured", "model", json.dumps({"bias": 0, "trees": []})),
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every shop table as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl).toNullable())
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_date() -> date:
        return date(2016, 8, 10) - timedelta(
            days=pick([0, 1, 1, 2, 2, 2, 3, 5, 6, 7, 8, 14, 21])
        )

    def random_timestamp() -> datetime:
        """Return a timestamp that is usually on, or one microsecond from, a time boundary used by a rule."""
        hours = pick([0, 0, 0, 0, 1, 6, 12, rng.uniform(0, 24)])
        return datetime(*random_date().timetuple()[:3]) + timedelta(
            hours=hours, microseconds=pick([0, 0, 0, 0, -1, 1])
        )

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    def random_features() -> tuple:
        return (
            pick(OPERATING_SYSTEMS),
            pick([True, False, None]),
            pick(COUNTRIES),
            pick([None, -3, 0, 1, 1, 2, 5, 9, 17, 40]),
        )

    def random_monitored_features() -> tuple:
        return (
            *random_features(),
            pick([None, NAN, INF, -INF, 0.0, -0.0, -1.5, rng.uniform(0, 99)]),
            pick(PATHS),
        )

    def random_label() -> float | None:
        return pick([0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 0.5, 2.0, NAN, None])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_visit(visit_id: int) -> tuple:
        date_str = random_date().strftime(
            pick(["%Y%m%d"] * 8 + ["%Y-%m-%d", "%Y%m%dx", "%Y%m"])
        )
        return (
            visit_id,
            pick(MEMBERS),
            maybe_null(date_str),
            maybe_null(random_timestamp()),
            *random_monitored_features(),
        )

    def make_request(request_id: int) -> tuple:
        size = pick([0, 1, 1, 2, 5])
        logged_at = random_timestamp()
        instances = [
            maybe_null(
                (pick(MEMBERS), *random_features()[:3], pick([None, 1, 2, 9, 90]))
            )
            for _ in range(size)
        ]
        scores = [
            pick([0.0, 0.1, 0.3, 1.0, 1.5, -0.1, NAN, None, rng.random()])
            for _ in range(pick([size] * 6 + [1]))
        ]
        endpoint = pick(ENDPOINTS)
        received_at = datetime(*logged_at.timetuple()[:3]) + timedelta(
            hours=25, microseconds=pick([-1, -1, 0, 10**11])
        )
        return (
            request_id,
            logged_at,
            received_at,
            endpoint,
            pick(MODELS),
            pick(["1", None]),
            maybe_null(instances),
            maybe_null(scores),
        )

    def make_prediction() -> tuple:
        name = pick(MODELS)
        window_sec = pick(
            [86_400] * 5 + [0, 1, -86_400, 21_600, 86_401, 259_200, 10**9]
        )
        model_fields = pick(["1", "2", "10", "99"]), name, f"id-{name}"
        backfilled_fields = random_label(), pick(EXPLANATIONS), maybe_null('"old"')
        return (
            pick(MEMBERS),
            random_label(),
            random_timestamp(),
            window_sec,
            "batch",
            *model_fields,
            *backfilled_fields,
        )

    def make_model_version(name: str, version_id: str) -> tuple:
        def random_weights(categories: list) -> list:
            return [
                maybe_null((pick(categories), maybe_null(rng.uniform(-2, 2))))
                for _ in range(pick([0, 8, 8, 12]))
            ]

        model_fields = (
            f"models/{name}@{version_id}",
            f"id-{name}",
            version_id,
            name,
            datetime(2016, 7, pick([1, 2])),
        )
        return (
            *model_fields,
            rng.uniform(-4, -2),
            random_weights(OPERATING_SYSTEMS),
            random_weights(COUNTRIES),
            -0.5,
            rng.uniform(0.1, 0.3),
        )

    def make_json_line() -> str:
        return json.dumps({"X": random_features(), "y": pick([0, 0, 1, 0.7, 1.7, 2])})

    def make_metrics_row() -> tuple:
        name = pick(MODELS)
        return (
            f"id-{name}",
            pick(["1", "9", "10", "77"]),
            name,
            datetime(2016, 7, pick([1, 2])),
            pick(METRIC_TEXTS),
        )

    lines = EDGE_CASE_LINES * 4 + [make_json_line() for _ in range(150)]
    registered_models = [*dict.fromkeys(MODELS), "backwards"]
    return {
        "visits": add_duplicates([make_visit(visit_id) for visit_id in range(-5, 400)]),
        "training_rows": add_duplicates(
            [
                (row_id, pick(MEMBERS), *random_monitored_features(), random_label())
                for row_id in range(200)
            ]
        ),
        "test_lines": [
            (pick(FILE_NAMES), line_number, text)
            for line_number, text in enumerate(lines, start=1)
        ],
        "prediction_log": add_duplicates([make_prediction() for _ in range(500)]),
        "outcomes": add_duplicates(
            [
                (
                    row_id,
                    pick(MEMBERS),
                    maybe_null(random_date()),
                    maybe_null(random_timestamp()),
                    random_timestamp(),
                    random_label(),
                )
                for row_id in range(-3, 150)
            ]
        ),
        "endpoint_requests": add_duplicates(
            [make_request(request_id) for request_id in range(-3, 250)]
        ),
        "explanations": add_duplicates(
            [
                (
                    pick(MEMBERS),
                    pick(MODELS),
                    date(2016, 8, pick([7, 8, 8])),
                    pick(EXPLANATIONS),
                )
                for _ in range(150)
            ]
        ),
        "anomaly_files": [
            (
                f"../{pick(['a', 'é', '_b'])}/{index}",
                pick(MODELS),
                date(2016, 8, pick([7, 8])),
                text,
            )
            for index, text in enumerate(REPORTS * 4)
        ],
        "model_versions": [
            make_model_version(name, version_id)
            for name in registered_models
            for version_id in ("1", "9", "10", "x", "٤٤")
        ],
        "model_files": MODEL_FILES,
        "model_configs": CONFIGS,
        "train_metrics": add_duplicates([make_metrics_row() for _ in range(40)]),
        "oos_metric_history": add_duplicates(
            [
                (*make_metrics_row()[:4], *rng.choices(METRIC_TEXTS[:5], k=2))
                for _ in range(120)
            ]
        ),
    }
