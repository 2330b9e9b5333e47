"""Small test tables of edge-case rows. All text is synthetic and deliberately malformed."""

import random
from datetime import datetime, timedelta

STOP_WORDS = ["the", "not", "is", "don't", "back\\slash"]

_TEXT_FRAGMENTS = (
    "good GOOD Good! bad BAD, the The not is don't well-made café 很好 👍 !!! -- 10/10 skies dying "
    "relational yyyy the\tend is\nnot \t \x0b\x0c a\r\nb no\xa0break K İ '' \\ null"
).split(" ") + [""]
_STEMS = [
    "good",
    "bad",
    "Book",
    "ÉCLAIR",
    "很好",
    "👍",
    "a",
    "excel",
    "terribl",
    "",
    "x\ty",
    "\r",
]
_SENTIMENT_CODES = [
    "1",
    "2",
    "2",
    "1",
    "3",
    "+2",
    "-1",
    "",
    "two",
    "2.0",
    " 1",
    "99999999999",
]

# Hash buckets for the tokens good, book, bad, a, excel, terribl and the empty token.
_KNOWN_BUCKETS = (36168, 10393, 47956, 26467, 11896, 35282, 43372)

_START = datetime(2022, 3, 31, 23, 30)


def build_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "export_files": _make_export_files(rng),
        "review_lines": _make_review_lines(rng),
        "reviews": _make_reviews(rng),
        "prepared_reviews": _make_prepared_reviews(rng),
        "scored_reviews": _make_scored_reviews(rng),
        "model_runs": _make_model_runs(),
        "linear_model": [
            {"bucket": bucket, "idf": rng.uniform(1, 5), "weight": rng.uniform(-1, 1)}
            for bucket in _KNOWN_BUCKETS
        ],
        "stop_words": [{"word": word} for word in STOP_WORDS],
    }


def _random_string(rng: random.Random, alphabet: list[str]) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(0, 6)))


def _make_export_files(rng: random.Random) -> list[dict]:
    alphabet = ['"', ",", "\\", " ", "a", "\r", "\n", "\r\n", "\t", "é", "#"]

    def random_record() -> str:
        fields = (
            rng.choice(_SENTIMENT_CODES),
            _random_string(rng, alphabet),
            _random_string(rng, alphabet),
        )
        return ",".join('"' + field.replace('"', '""') + '"' for field in fields)

    contents = [
        "".join(random_record() + rng.choice(["\n", "\r\n"]) for _ in range(8))
        + rng.choice(["", random_record()])
        for _ in range(20)
    ]
    contents += ["", contents[0], '"","",""']
    return [
        {"export_id": i, "origin": "train", "content": c}
        for i, c in enumerate(contents)
    ]


def _make_review_lines(rng: random.Random) -> list[dict]:
    def random_field() -> str:
        if rng.random() < 0.5:
            return _random_string(rng, [" ", "good ", "\t", "Bad", "the "])
        return '"' + _random_string(rng, ['\\"', ",", " ", "good ", "é"]) + '"'

    def random_record() -> str:
        return ",".join(
            [
                rng.choice(_SENTIMENT_CODES),
                *(random_field() for _ in range(rng.choice([1, 2, 2, 2, 3]))),
            ]
        )

    quoting_edge_cases = [
        '2,title,"',
        '2,"',
        '1,title,"cut \\" off, here',
        '2,"\\"",kept',
        '2,quote,"\\""',
        '1,cut,"\\"',
    ]
    files = [
        [
            "Sentiment,Title,Text",
            "",
            " \t",
            *quoting_edge_cases,
            *(random_record() for _ in range(150)),
        ],
        ["2,opens with,a review", "Sentiment,Title,Text", *["1,same,line"] * 60],
        ["Sentiment,Title,Text"],
    ]
    return [
        {
            "line_id": 1000 * file_id + line_no,
            "file_id": file_id,
            "line_no": line_no,
            "line": line,
        }
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_reviews(rng: random.Random) -> list[dict]:
    def random_text(max_fragments: int) -> str | None:
        return (
            " ".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
            if rng.random() < 0.9
            else None
        )

    rows = []
    for review_id in range(-20, 130):
        posted_at = _START + timedelta(hours=rng.choice([0, 1, 50, 2500]))
        delay = timedelta(hours=rng.choice([0, 24]), microseconds=rng.choice([0, 1]))
        rows.append(
            {
                "review_id": review_id,
                "product_id": rng.choice([1, 1, 1, 2, -3, None]),
                "sentiment": rng.choice([1, 1, 1, 2, 2, 2, 0, 5, None]),
                "title": random_text(2),
                "text": random_text(12),
                "posted_at": posted_at if rng.random() < 0.9 else None,
                "received_at": posted_at + delay,
            }
        )
    rows[0] |= {
        "sentiment": 2,
        "title": "long",
        "text": " ".join(rng.choices(_TEXT_FRAGMENTS, k=20_000)),
    }
    return rows + [rows[25]] * 70 + rows[30:40]


def _make_prepared_reviews(rng: random.Random) -> list[dict]:
    texts = ["", " ", "\t ", " good", "good ", "good  bad"] * 3
    texts += [" ".join(rng.choices(_STEMS, k=rng.randint(1, 9))) for _ in range(100)]
    texts += [f"good rare{i} rare{i}" for i in range(15)]
    return [
        {
            "row_id": i - 30,
            "split": ("train", "valid", "train", "test")[i % 7 % 4],
            "text": text,
            "label": int(rng.random() < (0.8 if "good" in text else 0.3)),
            "sentiment": 1,
            "labeled_sentiment": rng.choice(["Negative", None]),
        }
        for i, text in enumerate(texts)
    ]


def _make_scored_reviews(rng: random.Random) -> list[dict]:
    score_samplers = {
        1: lambda label: (-(margin := rng.gauss(label, 1)), margin),
        2: lambda label: (float(rng.randint(0, 2)), float(rng.randint(0, 2))),
        3: lambda label: (1.0, 1.0),
        4: lambda label: (0.0, rng.choice([0.0, -0.0, 1e-300, -1e300])),
        5: lambda label: (-500 * rng.random(), -500 * rng.random()),
        6: lambda label: (0.0, float(label)),
        7: lambda label: (0.0, float(label)),
        8: lambda label: (0.0, rng.random()),
        9: lambda label: (0.0, rng.random()),
        99: lambda label: (rng.random(), rng.random()),
    }
    rows = []
    for run_id, sample_scores in score_samplers.items():
        for review_id in rng.sample(range(-20, 140), 120):
            label = {8: 0, 9: 1}.get(run_id, review_id % 2)
            raw_neg, raw_pos = sample_scores(label)
            nullable_fields = {
                "label": label,
                "raw_neg": raw_neg,
                "raw_pos": raw_pos,
                "prediction": int(raw_pos > raw_neg),
            }
            scored_at = _START + timedelta(hours=rng.choice([0, 1, 50]))
            row = {"run_id": run_id, "review_id": review_id, "scored_at": scored_at}
            rows.append(
                row
                | {
                    name: value
                    for name, value in nullable_fields.items()
                    if rng.random() < 0.95
                }
            )
    return rows + [rows[3]] * 500 + rows[100:200]


def _make_model_runs() -> list[dict]:
    svm_params = {
        "reg_param": 0.05,
        "max_iter": 5,
        "tol": 1e-4,
        "fit_intercept": False,
        "standardization": True,
    }
    return [
        {"run_id": 1, "experiment_id": 1, "model": "svm", "trial": 0, **svm_params},
        {"run_id": 2, "experiment_id": 1, "model": "decision_tree"},
        {"run_id": 3, "experiment_id": 1, "model": "random_forest"},
        {"run_id": 4, "experiment_id": 2, "model": "svm", "trial": 0, **svm_params},
        {"run_id": 5, "experiment_id": 2, "model": "naive_bayes"},
        {"run_id": 6, "experiment_id": 1, "model": "svm", "trial": 2, **svm_params},
        {
            "run_id": 7,
            "experiment_id": 1,
            "model": "svm",
            "trial": 1,
            **svm_params,
            "tol": None,
        },
        {"run_id": 8, "experiment_id": 3, "model": "svm", "trial": 0, **svm_params},
        {"run_id": 9, "experiment_id": 3, "model": "svm", "trial": 1, **svm_params},
        {"run_id": 10, "experiment_id": 1, "model": "svm", "trial": 3, **svm_params},
    ]
